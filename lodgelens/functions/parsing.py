"""Parsing of the raw scraper text fields.

All casts are ``try_cast``: bad input becomes NULL instead of failing the job,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Host response time labels and their rank: quicker answers rank higher.
RESPONSE_TIME_RANKS = {
    "within an hour": 4,
    "within a few hours": 3,
    "within a day": 2,
    "a few days or more": 1,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a number truncated toward zero: '97.5' -> 97.

    NULL for text that is not a number, NaN, infinities and values outside the
    32-bit range. Going through double is needed because a direct
    ``try_cast('97.5' AS INT)`` is NULL.
    """
    return _col(c).try_cast("double").try_cast("int")


def parse_money(c: Column | str) -> Column:
    """All digits of a money text read as an int: '$1,250.00' -> 125000, '$85' -> 85.

    The decimal point and sign are dropped with every other non-digit, so
    prices with two decimals come out in cents. NULL when the text is NULL,
    holds no digit, or its digits exceed 2147483647.
    """
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("int")


def parse_percent(c: Column | str) -> Column:
    """'90%' -> 90, '97.5%' -> 97, 'N/A' -> NULL."""
    return lenient_int(F.regexp_replace(_col(c), "%", ""))


def parse_flag(c: Column | str, true_value: str = "t") -> Column:
    """True only for exactly ``true_value``; anything else, NULL included, is false."""
    return _col(c).eqNullSafe(F.lit(true_value))


def encode_ordinal(c: Column | str, mapping: dict[str, int] | None = None,
                   default: int = 0) -> Column:
    """Map exact labels to integer ranks; other labels, other case and NULL get ``default``."""
    mapping = RESPONSE_TIME_RANKS if mapping is None else mapping
    c = _col(c)
    expr = None
    for label, rank in mapping.items():
        expr = F.when(c == label, F.lit(rank)) if expr is None else expr.when(c == label, F.lit(rank))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def strip_commas(df: DataFrame) -> DataFrame:
    """Remove every comma from each string column; other columns keep their type.

    One ``withColumns`` call keeps the plan to a single projection.
    """
    targets = {f.name: F.translate(F.col(f.name), ",", "")
               for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(targets) if targets else df
