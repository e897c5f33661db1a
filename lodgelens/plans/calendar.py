"""Calendar analyses: booked days, booking score and the latest-snapshot calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_flag, parse_money
from lodgelens.operators.dedup import latest_per_key
from lodgelens.operators.scaling import min_max_column
from lodgelens.operators.stats import bounds_of
from lodgelens.plans.reference_sql import BOOKED_CTE, with_ctes


def booked_days(calendar: DataFrame) -> DataFrame:
    """``(listing_id, booked_days)``: rows whose ``available`` is not exactly 't'.

    Every row counts, repeats and older snapshots included; a NULL flag counts
    as booked. Raw or cleaned calendar rows give the same counts.
    """
    free = parse_flag("available") if dict(calendar.dtypes).get("available") == "string" \
        else F.coalesce(F.col("available"), F.lit(False))
    # The explicit (promised) non-NULL key matches the filter that joins infer,
    # so this aggregate is the same plan wherever it is used and its shuffle
    # is computed once, also when the scaling bounds read it again.
    return (calendar.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
            .agg(F.count_if(~free).cast("bigint").alias("booked_days")))


def booking_score(booked: DataFrame) -> DataFrame:
    """``(listing_id, booking_score)``: booked days min-max scaled over all listing ids.

    The bounds come from every listing id of the calendar, orphans included,
    through one scalar subquery over the same aggregate.
    """
    bounds = bounds_of(booked, "booked_days")
    return booked.select("listing_id",
                         min_max_column("booked_days", bounds).alias("booking_score"))


def calendar_latest(calendar: DataFrame) -> DataFrame:
    """One row per (listing_id, date) from its latest scrape, availability and price parsed.

    Snapshots merge by the greatest ``scraped_at`` whatever the file order; exact
    repeats collapse. The merge is an aggregate, so a listing or night with many
    snapshots is folded map-side.
    """
    parsed = calendar.select("listing_id", "date", parse_flag("available").alias("available"),
                             parse_money("price").alias("price"), "scraped_at")
    return latest_per_key(parsed, ["listing_id", "date"], "scraped_at")


def listing_price_history(calendar: DataFrame) -> DataFrame:
    """Per listing and night: the asking price of each scrape in order, and how it changed.

    ``scrapes`` and ``prices`` run side by side; a scrape without a readable price
    has a NULL. ``changes`` counts the prices that differ from the last known one and
    ``total_change`` sums the differences. Repeated rows count once: they collapse in
    the set, inside each task first.
    """
    seen = F.collect_set(F.struct("scraped_at", parse_money("price").alias("price")))
    nights = calendar.groupBy("listing_id", "date").agg(F.sort_array(seen).alias("seen"))
    known = F.filter(F.col("seen.price"), lambda p: p.isNotNull())
    pairs = F.greatest(F.size("known") - 1, F.lit(0))
    steps = F.zip_with(F.slice("known", 1, pairs), F.slice("known", 2, pairs),
                       lambda before, after: F.abs(after.cast("bigint") - before))
    return (nights.withColumn("known", known).withColumn("steps", steps)
            .select("listing_id", "date", F.col("seen.scraped_at").alias("scrapes"),
                    F.col("seen.price").alias("prices"),
                    F.size(F.filter("steps", lambda s: s > 0)).cast("bigint").alias("changes"),
                    F.aggregate("steps", F.lit(0).cast("bigint"), lambda a, s: a + s).alias("total_change")))


def calendar_price_stats(latest: DataFrame) -> DataFrame:
    """Per listing: nights with a price in the latest snapshot, and their min, max and mean."""
    priced = latest.where(F.col("price").isNotNull())
    return priced.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("nights"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"))


def monthly_occupancy(latest: DataFrame) -> DataFrame:
    """Per month of the night: nights offered, nights taken, and their ratio."""
    taken = ~F.coalesce(F.col("available"), F.lit(False))
    return (latest.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("nights"), F.count_if(taken).alias("booked"))
            .withColumn("occupancy", F.col("booked") / F.col("nights")))


# Reference SQL (DuckDB) for the queries above.

BOOKED_DAYS_SQL = with_ctes(BOOKED_CTE, body="SELECT listing_id, booked_days FROM booked")

BOOKING_SCORE_SQL = with_ctes(BOOKED_CTE, body="SELECT listing_id, booking_score FROM bookings")

CALENDAR_LATEST_CTE = """
latest AS (
  SELECT DISTINCT c.listing_id, c.date, coalesce(c.available = 't', false) AS available,
         TRY_CAST(regexp_replace(c.price, '[^0-9]', '', 'g') AS INTEGER) AS price, c.scraped_at
  FROM calendar_days c
  JOIN (SELECT listing_id, date, max(scraped_at) AS scraped_at FROM calendar_days GROUP BY 1, 2) m
    ON m.listing_id = c.listing_id AND m.date = c.date AND m.scraped_at = c.scraped_at)"""

CALENDAR_LATEST_SQL = with_ctes(CALENDAR_LATEST_CTE, body="SELECT * FROM latest")

CALENDAR_PRICE_STATS_SQL = with_ctes(CALENDAR_LATEST_CTE, body="""SELECT listing_id, count(*) AS nights,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM latest WHERE price IS NOT NULL GROUP BY listing_id""")

MONTHLY_OCCUPANCY_SQL = with_ctes(CALENDAR_LATEST_CTE, body="""SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS nights, count(*) FILTER (WHERE NOT available) AS booked,
       count(*) FILTER (WHERE NOT available) / count(*) AS occupancy
FROM latest GROUP BY 1""")

LISTING_PRICE_HISTORY_SQL = """SELECT listing_id, date, list(scraped_at ORDER BY scraped_at) AS scrapes,
       list(price ORDER BY scraped_at) AS prices,
       count(*) FILTER (WHERE price <> before) AS changes,
       CAST(coalesce(sum(abs(price - before)), 0) AS BIGINT) AS total_change
FROM (SELECT *, lag(price IGNORE NULLS) OVER (PARTITION BY listing_id, date ORDER BY scraped_at) AS before
      FROM (SELECT DISTINCT listing_id, date, scraped_at,
                   TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price FROM calendar_days))
GROUP BY listing_id, date"""
