"""What hotel bookings cost at the tariffs in force on each date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.tables import one_row_per_key


def booking_charges(bookings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per booking: nights, lodging and extras charged, and how many of these had no valid tariff.

    A night costs the tariff of the booking's service on that date; each extra service that of the begin date. Tariffs
    include both their dates and stay valid without an end date; those of one service do not overlap.
    Nights are multiplied, not listed: each stay meets its service's tariffs as one short list, and adds
    the days it shares with each. Repeated bookings count once.
    """
    stays = one_row_per_key(bookings, "booking_id", "begin_date", "end_date", "service_id", "services")
    nights = F.greatest(F.coalesce(F.date_diff("end_date", "begin_date"), F.lit(0)), F.lit(0))
    lodging = F.struct(F.col("service_id").alias("service"), nights.alias("days"), F.lit(True).alias("lodging"))
    extras = F.transform(
        F.coalesce("services", F.array()), lambda s: F.struct(s["service_id"].alias("service"), F.lit(1).alias("days"), F.lit(False).alias("lodging"))
    )
    charges = stays.select("booking_id", "begin_date", F.inline(F.concat(F.array(lodging), extras)))

    prices = tariffs.groupBy(F.col("service_id").alias("service")).agg(F.collect_list(F.struct("begin_date", "end_date", "price")).alias("tariffs"))
    after = F.date_add("begin_date", F.col("days"))

    def shared_days(tariff: Column) -> Column:
        last = F.least(after, F.date_add(tariff["end_date"], 1))
        return F.greatest(F.date_diff(last, F.greatest("begin_date", tariff["begin_date"])), F.lit(0))

    valid = F.when(F.col("begin_date").isNotNull(), F.col("tariffs"))
    money = F.aggregate(
        F.transform(valid, lambda t: (t["price"] * shared_days(t)).cast("decimal(19,4)")),
        F.lit(0).cast("decimal(19,4)"),
        lambda total, part: (total + part).cast("decimal(19,4)"),
    )
    priced = F.aggregate(F.transform(valid, shared_days), F.lit(0), lambda total, part: total + part)
    costs = charges.join(prices, "service", "left").select("booking_id", "days", "lodging", money.alias("money"), F.coalesce(priced, F.lit(0)).alias("priced"))

    def charged(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("money"))), F.lit(0)).cast("decimal(19,4)")

    return costs.groupBy("booking_id").agg(
        F.sum(F.when(F.col("lodging"), F.col("days")).otherwise(0)).alias("nights"),
        charged(F.col("lodging")).alias("lodging_charge"),
        charged(~F.col("lodging")).alias("extras_charge"),
        F.sum(F.col("days") - F.col("priced")).alias("unpriced"),
    )
