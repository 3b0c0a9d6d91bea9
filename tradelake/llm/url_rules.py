"""Web addresses judged by rules on their host and path.

An address is expanded into every pair of a host suffix (the host and the domains above it) and a path prefix
that ends in a slash. Their digests meet those of the rules on a short prefix, so the join compares few bytes;
the full digest and the rest of the rule's path confirm a meeting, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of a digest that two expressions must share to be compared in full.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def occurrences(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.substr(path, F.lit(1), F.length(path) - F.length(F.substring_index(path, "/", -1)))


def hashed(frame: DataFrame, expression: Column) -> DataFrame:
    """The frame with the ``digest`` of an expression and its ``short`` beginning."""
    return frame.withColumn("digest", F.sha2(expression.cast("binary"), 256)).withColumn(
        "short", F.substring("digest", 1, SHORT)
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The verdict on the address of every row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where the
    address's path starts with the rule's; so ``/`` does not fit an address that ends after its host, and an
    empty path fits all. The longest rule that fits wins; of equally long ones the one with the longer host,
    then the one whose verdict sorts last (``block`` after ``allow``). Returns one row per input row: the id, ``host``, ``path``, the ``rule`` as host and path, and
    ``verdict``; where no rule fits, ``rule`` is null and the verdict ``otherwise``. Rules with a missing part
    or an empty host are ignored.
    """
    given = rules.select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict")
    ).where("rule_host <> '' AND rule_path IS NOT NULL AND verdict IS NOT NULL")
    labels, slashes = given.agg(F.max(occurrences(F.col("rule_host"), ".")), F.max(occurrences(F.col("rule_path"), "/"))).first()
    given = hashed(given, F.concat("rule_host", folder(F.col("rule_path"))))

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))

    def each(most: int | None, text: str, sign: str, first: int) -> Column:
        """Numbers from ``first`` to the occurrences of a sign, no more than any rule has."""
        return F.explode(F.sequence(F.lit(first), first + F.least(occurrences(F.col(text), sign), F.lit(most or 0))))

    expressions = (
        judged.select("host", "path")
        .where("host <> ''")
        .distinct()
        .select("host", "path", each(labels, "host", ".", 1).alias("labels"))
        .select("host", "path", F.expr("substring_index(host, '.', -labels)").alias("suffix"), each(slashes, "path", "/", 0).alias("slashes"))
        .withColumn("prefix", F.expr("if(slashes = 0, '', concat(substring_index(path, '/', slashes), '/'))"))
    )
    met = hashed(expressions, F.concat("suffix", "prefix")).alias("own").join(given.alias("rule"), "short")
    fits = met.where(F.col("own.digest") == F.col("rule.digest")).where(F.startswith("path", "rule_path"))
    order = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("size"),
        F.length("rule_host").alias("host_size"),
        "verdict",
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    decided = fits.groupBy(F.col("host").alias("own_host"), F.col("path").alias("own_path")).agg(F.max(order).alias("best"))
    return judged.join(decided, (F.col("host") == F.col("own_host")) & (F.col("path") == F.col("own_path")), "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
