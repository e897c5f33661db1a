"""Cleaning of raw listings and calendar rows, and quarantine of bad listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import (
    parse_flag, parse_money, parse_percent, strip_commas,
)
from lodgelens.operators.relational import drop_columns, require_columns
from lodgelens.plans.reference_sql import CLEAN_LISTINGS_CTE, with_ctes

# Free-text and constant columns that the analyses never read.
DROPPED_LISTING_COLUMNS = ("summary", "description", "host_about", "market", "country")
# Columns a listing must have to be analysed.
REQUIRED_LISTING_COLUMNS = ("space", "property_type")


def clean_listings(raw: DataFrame) -> DataFrame:
    """Cleaned listings.

    Drops the free-text columns, keeps rows whose ``space`` and
    ``property_type`` are both set, parses the superhost flag, the price
    (digits only, so cents) and the response rate, then removes every comma
    from each string column. Other columns pass through in order, with their
    types.
    """
    df = drop_columns(raw, *DROPPED_LISTING_COLUMNS)
    df = require_columns(df, *REQUIRED_LISTING_COLUMNS)
    parsed = {}
    if "host_is_superhost" in df.columns:
        parsed["host_is_superhost"] = parse_flag("host_is_superhost")
    if "price" in df.columns:
        parsed["price"] = parse_money("price")
    if "host_response_rate" in df.columns:
        parsed["host_response_rate"] = parse_percent("host_response_rate")
    return strip_commas(df.withColumns(parsed))


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Calendar rows with ``available`` as a boolean (exactly 't') and ``price`` in cents.

    No row is dropped; listings missing from the listings table are kept.
    """
    return raw.withColumns({"available": parse_flag("available"), "price": parse_money("price")})


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw listings with at least one problem, with ``reasons`` and ``dropped`` added.

    Reasons, in this order: ``missing_space``, ``missing_property_type``,
    ``bad_price`` (NULL, no digits or too large), ``bad_response_rate`` (NULL or
    not a number once '%' is removed), ``missing_superhost``. ``dropped`` marks
    rows that cleaning removes (one of the first two reasons).
    """
    checks = [
        ("missing_space", F.col("space").isNull()),
        ("missing_property_type", F.col("property_type").isNull()),
        ("bad_price", parse_money("price").isNull()),
        ("bad_response_rate", parse_percent("host_response_rate").isNull()),
        ("missing_superhost", F.col("host_is_superhost").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                       lambda r: r.isNotNull())
    flagged = raw.withColumns({
        "reasons": reasons, "dropped": F.col("space").isNull() | F.col("property_type").isNull()})
    return flagged.where(F.size("reasons") > 0)


def listing_quarantine(raw: DataFrame) -> DataFrame:
    """``(id, reasons, dropped)`` of each raw listing with a problem; see :func:`quarantined_rows`."""
    return quarantined_rows(raw).select("id", "reasons", "dropped")


def orphan_rows(listings: DataFrame, calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per source table and listing id missing from ``listings``: its row count.

    Rows are counted per listing id first (a partial aggregate), and only the
    counts are anti-joined to the listing ids.
    """
    ids = listings.select(F.col("id").alias("listing_id"))

    def orphans(df: DataFrame, source: str) -> DataFrame:
        counts = df.groupBy("listing_id").agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(ids, "listing_id", "left_anti") \
                     .select(F.lit(source).alias("source"), "listing_id", "rows")

    return orphans(calendar, "calendar_days").unionByName(orphans(reviews, "guest_reviews"))


# Reference SQL (DuckDB) for the queries above.

STAGE_LISTINGS_SQL = with_ctes(CLEAN_LISTINGS_CTE, body="SELECT * FROM clean_listings")

STAGE_CALENDAR_SQL = """SELECT listing_id, date, coalesce(available = 't', false) AS available,
       TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price, scraped_at
FROM calendar_days"""

STAGE_REVIEWS_SQL = "SELECT * FROM guest_reviews"

LISTING_QUARANTINE_SQL = """SELECT id, reasons, space IS NULL OR property_type IS NULL AS dropped FROM (
  SELECT id, space, property_type, list_filter([
    CASE WHEN space IS NULL THEN 'missing_space' END,
    CASE WHEN property_type IS NULL THEN 'missing_property_type' END,
    CASE WHEN TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_price' END,
    CASE WHEN TRY_CAST(trunc(TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE)) AS INTEGER) IS NULL
         THEN 'bad_response_rate' END,
    CASE WHEN host_is_superhost IS NULL THEN 'missing_superhost' END], lambda x: x IS NOT NULL) AS reasons
  FROM listings) WHERE len(reasons) > 0"""

ORPHAN_ROWS_SQL = """SELECT 'calendar_days' AS source, listing_id, count(*) AS rows FROM calendar_days
WHERE listing_id NOT IN (SELECT id FROM listings) GROUP BY listing_id
UNION ALL
SELECT 'guest_reviews' AS source, listing_id, count(*) AS rows FROM guest_reviews
WHERE listing_id NOT IN (SELECT id FROM listings) GROUP BY listing_id"""
