"""Market analyses: stays and gaps, host revenue, comparable prices, what goes with satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelens.functions.parsing import encode_ordinal, parse_flag, parse_money
from lodgelens.operators.stats import pearson_column
from lodgelens.plans.calendar import CALENDAR_LATEST_CTE
from lodgelens.plans.reference_sql import (
    BOOKED_CTE, CLEAN_LISTINGS_CTE, REVIEW_RATE_CTE, SENTIMENT_CTE, with_ctes,
)


def availability_runs(latest: DataFrame) -> DataFrame:
    """Unbroken series of taken or free nights of each listing in the latest calendar.

    Consecutive dates keep the same distance to their row number, which so names the
    run. A listing has one row per date, so the window over it is bounded by the length
    of the calendar, however often the listing was scraped.
    """
    order = Window.partitionBy("listing_id", "available").orderBy("date")
    runs = latest.withColumn("_run", F.date_sub("date", F.row_number().over(order)))
    return runs.groupBy("listing_id", "available", "_run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"),
        F.count(F.lit(1)).alias("nights"), F.sum("price").alias("total_price"),
    ).select("listing_id", "first_night", "last_night", "nights", "available", "total_price")


def host_monthly_revenue(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Nights taken per host and month, and their worth at the last price asked for each.

    ``listings`` are cleaned, ``calendar`` holds the raw rows. A night never priced is
    worth the listing's own price; ``unpriced`` counts those that have neither. Nights
    are folded per listing and month before they meet the listings.
    """
    price = parse_money("price")
    nights = calendar.groupBy("listing_id", "date").agg(
        F.max_by(parse_flag("available"), "scraped_at").alias("free"),
        F.max_by(price, F.when(price.isNotNull(), F.col("scraped_at"))).alias("asked"))
    months = (nights.where(~F.col("free")).groupBy("listing_id", F.trunc("date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("nights"), F.sum("asked").alias("asked"),
                   F.count_if(F.col("asked").isNull()).alias("open")))
    own = F.when(F.col("open") > 0, F.col("open") * F.col("price"))
    worth = F.when(F.col("asked").isNull(), own).otherwise(F.col("asked") + F.coalesce(own, F.lit(0)))
    joined = months.join(listings.select(F.col("id").alias("listing_id"), "host_id", "price"), "listing_id")
    return joined.groupBy("host_id", "month").agg(
        F.sum("nights").alias("nights"),
        F.sum(F.when(F.col("price").isNull(), F.col("open")).otherwise(0)).alias("unpriced"),
        F.sum(worth).alias("revenue"))


def comparable_price_gap(listings: DataFrame) -> DataFrame:
    """Each cleaned listing's price against the median of its like.

    Listings of one neighbourhood, room type and number of guests are alike. The exact
    median folds equal prices inside each task, so a large group stays small.
    """
    alike = ["neighbourhood", "room_type", "accommodates"]
    priced = listings.where("neighbourhood IS NOT NULL AND price IS NOT NULL").select("id", "price", *alike)
    groups = priced.groupBy(*alike).agg(F.count(F.lit(1)).alias("comparables"),
                                        F.median("price").alias("median_price"))
    return priced.join(groups, alike).select(
        "id", "price", "comparables", "median_price", F.try_divide("price", "median_price").alias("price_ratio"))


#: What may go with guests' satisfaction, each a column of the frame below.
FACTORS = ("price", "accommodates", "superhost", "response_rank", "response_rate", "booked_days")


def satisfaction_factors(listings: DataFrame, rates: DataFrame, booked: DataFrame) -> DataFrame:
    """How far each factor of reviewed listings goes with their review rate and their rating.

    Both correlations of all factors come from one pass; each is over the listings that
    have both values, and NULL where it is undefined.
    """
    frame = (listings.join(rates.withColumnRenamed("listing_id", "id"), "id")
                     .join(booked.withColumnRenamed("listing_id", "id"), "id", "left")
                     .withColumns({"superhost": F.col("host_is_superhost").cast("int"),
                                   "response_rank": encode_ordinal("host_response_time"),
                                   "response_rate": F.col("host_response_rate")}))

    def correlation(factor: str, outcome: str) -> F.Column:
        both = F.col(factor).isNotNull() & F.col(outcome).isNotNull()
        return pearson_column(F.when(both, F.col(factor)), F.when(both, F.col(outcome)))

    found = frame.agg(F.array(*(
        F.struct(F.lit(f).alias("factor"), correlation(f, "review_rate").alias("review_rate_correlation"),
                 correlation(f, "review_scores_rating").alias("rating_correlation")) for f in FACTORS)).alias("found"))
    return found.select(F.inline("found"))


# Reference SQL (DuckDB) for the queries above.

AVAILABILITY_RUNS_SQL = with_ctes(CALENDAR_LATEST_CTE, """
marked AS (
  SELECT *, CASE WHEN lag(available) OVER nights = available AND lag(date) OVER nights = date - 1
                 THEN 0 ELSE 1 END AS starts
  FROM latest WINDOW nights AS (PARTITION BY listing_id ORDER BY date)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY date) AS run FROM marked)""",
    body="""SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights,
       any_value(available) AS available, CAST(sum(price) AS BIGINT) AS total_price
FROM numbered GROUP BY listing_id, run""")

HOST_MONTHLY_REVENUE_SQL = with_ctes(CLEAN_LISTINGS_CTE, CALENDAR_LATEST_CTE, """
asked AS (
  SELECT listing_id, date, arg_max(cents, scraped_at) AS cents
  FROM (SELECT *, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS cents FROM calendar_days)
  WHERE cents IS NOT NULL GROUP BY 1, 2),
nights AS (
  SELECT l.host_id, CAST(date_trunc('month', n.date) AS DATE) AS month, coalesce(a.cents, l.price) AS worth
  FROM latest n JOIN clean_listings l ON l.id = n.listing_id
  LEFT JOIN asked a ON a.listing_id = n.listing_id AND a.date = n.date WHERE NOT n.available)""",
    body="""SELECT host_id, month, count(*) AS nights, count(*) FILTER (WHERE worth IS NULL) AS unpriced,
       CAST(sum(worth) AS BIGINT) AS revenue
FROM nights GROUP BY host_id, month""")

COMPARABLE_PRICE_GAP_SQL = with_ctes(CLEAN_LISTINGS_CTE, """
compared AS (
  SELECT id, price, count(*) OVER alike AS comparables, CAST(median(price) OVER alike AS DOUBLE) AS median_price
  FROM clean_listings WHERE neighbourhood IS NOT NULL AND price IS NOT NULL
  WINDOW alike AS (PARTITION BY neighbourhood, room_type, accommodates))""",
    body="SELECT *, price / nullif(median_price, 0) AS price_ratio FROM compared")

SATISFACTION_FACTORS_SQL = with_ctes(CLEAN_LISTINGS_CTE, SENTIMENT_CTE, REVIEW_RATE_CTE, BOOKED_CTE, """
frame AS (
  SELECT r.review_rate, l.review_scores_rating AS rating, unnest([
    {'factor': 'price', 'v': CAST(l.price AS DOUBLE)}, {'factor': 'accommodates', 'v': l.accommodates},
    {'factor': 'superhost', 'v': CAST(l.host_is_superhost AS INTEGER)},
    {'factor': 'response_rank', 'v': CASE l.host_response_time WHEN 'within an hour' THEN 4
      WHEN 'within a few hours' THEN 3 WHEN 'within a day' THEN 2 WHEN 'a few days or more' THEN 1 ELSE 0 END},
    {'factor': 'response_rate', 'v': l.host_response_rate}, {'factor': 'booked_days', 'v': b.booked_days}]) AS f
  FROM clean_listings l JOIN rates r ON r.listing_id = l.id LEFT JOIN booked b ON b.listing_id = l.id)""",
    body="""SELECT f.factor AS factor,
       CASE WHEN regr_count(f.v, review_rate) > 1 AND regr_sxx(f.v, review_rate) > 0 AND regr_syy(f.v, review_rate) > 0
            THEN corr(f.v, review_rate) END AS review_rate_correlation,
       CASE WHEN regr_count(f.v, rating) > 1 AND regr_sxx(f.v, rating) > 0 AND regr_syy(f.v, rating) > 0
            THEN corr(f.v, rating) END AS rating_correlation
FROM frame GROUP BY 1""")
