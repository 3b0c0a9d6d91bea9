"""Text expressions: comparison keys, labels, quoting and keyword sorting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(c: Column) -> Column:
    """Comparison key for names: case ignored and trailing blanks dropped. NULL stays NULL.

    Names compare this way in joins, matches and uniqueness checks, the way a case-insensitive
    collation with trailing-blank padding compares them.
    """
    return F.lower(F.rtrim(c))


def like_escape(text: str) -> str:
    """Escape LIKE wildcards so a search word matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ci(c: Column, word: str) -> Column:
    return c.ilike(f"%{like_escape(word)}%")


def starts_with_ci(c: Column, prefix: str) -> Column:
    return c.ilike(f"{like_escape(prefix)}%")


def branch_label(name: Column) -> Column:
    """Branch part of a group customer name: the name without its first 15 characters and its last.

    With n the length without trailing blanks, the label is the n - 16 characters from character 16;
    '' when that is not positive, NULL for a NULL name.
    """
    n = F.length(F.rtrim(name)) - F.lit(16)
    return F.when(name.isNull(), F.lit(None).cast("string")).when(n <= 0, F.lit("")).otherwise(
        F.substring(name, F.lit(16), n)
    )


def quote_label(name: Column, max_length: int = 128) -> Column:
    """Bracket-quote a name for use as a column label; ']' is doubled, too-long names give NULL."""
    return F.when(
        F.length(name) <= max_length,
        F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]")),
    )


def sort_delimited(text: Column, separator: str = ",") -> Column:
    """Sort the separated tokens of a text and write the separator after every token.

    Empty tokens are kept, nothing is trimmed or deduplicated, NULL counts as ''. Tokens sort in
    culture-aware order (ICU root collation): case ignored first with lower case before upper case,
    digits before letters compared character by character, Latin before Cyrillic.
    """
    tokens = F.split(F.coalesce(text, F.lit("")), F.lit(separator), -1)
    collated = F.transform(tokens, lambda t: F.collate(t, "UNICODE"))
    return F.concat(F.array_join(F.array_sort(collated), separator), F.lit(separator)).cast("string")
