"""Table access and the declared schemas of the wholesale and hotel tables.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers of files that carry
no schema (delimited text, XML) use the declared schemas below rather than inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMERS_SCHEMA = (
    "customer_id bigint, customer_name string, bill_to_customer_id bigint, customer_category_id bigint, "
    "buying_group_id bigint, primary_contact_person_id bigint, alternate_contact_person_id bigint, "
    "delivery_method_id bigint, delivery_city_id bigint, postal_city_id bigint, credit_limit decimal(18,2), "
    "account_opened_date date, standard_discount_percentage decimal(18,3), is_statement_sent boolean, "
    "is_on_credit_hold boolean, payment_days int, phone_number string, fax_number string, delivery_run string, "
    "run_position string, website_url string, delivery_address_line1 string, delivery_address_line2 string, "
    "delivery_postal_code string, delivery_location binary, postal_address_line1 string, "
    "postal_address_line2 string, postal_postal_code string, last_edited_by bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz"
)

INVOICE_LINES_SCHEMA = (
    "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, description string, "
    "package_type_id bigint, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
    "tax_amount decimal(18,2), extended_price decimal(18,2), last_edited_when timestamp_ntz"
)

STOCK_ITEMS_SCHEMA = (
    "stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint, unit_package_id bigint, "
    "outer_package_id bigint, brand string, size string, lead_time_days int, quantity_per_outer int, "
    "is_chiller_stock boolean, barcode string, tax_rate decimal(18,3), unit_price decimal(18,2), "
    "recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), search_details string, "
    "custom_fields string, last_edited_by bigint, valid_from timestamp_ntz"
)

BOOKINGS_SCHEMA = (
    "booking_id bigint, create_date date, begin_date date, end_date date, guest_id bigint, room_id bigint, "
    "service_id bigint, services array<struct<booking_service_id:bigint,service_id:bigint>>, "
    "created_at timestamp_ntz"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one table of a data folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder (one snapshot: each is read once)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def one_row_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per key, with ``columns`` (default: all). Valid where rows equal in the key are copies.

    The needed columns are projected first and then made distinct: a hash aggregate on the projected
    columns that combines map-side, so a key held by many rows is reduced before the shuffle.
    """
    cols = list(columns) or list(df.columns)
    if key not in cols:
        cols = [key, *cols]
    return df.select(*cols).distinct()


def customers_once(customers: DataFrame, *columns: str) -> DataFrame:
    """One row per customer id (repeated customer rows are copies)."""
    return one_row_per_key(customers, "customer_id", *columns)


def employees(people: DataFrame) -> DataFrame:
    """Hotel employees: the people flagged as employees."""
    return people.where(F.col("is_employee"))


def codes_of_type(ref_codes: DataFrame, code_type: str) -> DataFrame:
    return ref_codes.where(F.col("code_type") == F.lit(code_type))
