"""Host responsiveness against review quality and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelens.functions.arithmetic import multiply
from lodgelens.functions.parsing import encode_ordinal
from lodgelens.operators.ranking import sort_desc, top_rows
from lodgelens.operators.relational import join_on
from lodgelens.operators.stats import least_squares_2, pearson, scatter_density
from lodgelens.plans.reference_sql import (
    BOOKED_CTE, CLEAN_LISTINGS_CTE, PAIRS_CTE, RESPONSE_CTE, REVIEW_RATE_CTE,
    REVIEW_RATE_REFERENCE_CTE, SENTIMENT_CTE, TURNOVER_CTE, correlation_sql, density_sql, with_ctes,
)


def response_score(listings: DataFrame) -> DataFrame:
    """``(id, response_score)``: response-time rank (0..4) times response rate (0..100).

    NULL when the rate is unknown; an unknown response time ranks 0.
    """
    return listings.select(
        "id", multiply(encode_ordinal("host_response_time"), F.col("host_response_rate"))
        .cast("int").alias("response_score"))


def response_review(responses: DataFrame, rates: DataFrame) -> DataFrame:
    """``(id, response_score, review_rate)`` for cleaned listings with reviews."""
    return join_on(responses, rates, "id", "listing_id").select("id", "response_score", "review_rate")


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``correlation``: Pearson over the complete pairs, NULL when undefined."""
    return pearson(df, x, y, "correlation")


def listing_turnover(listings: DataFrame, booked: DataFrame, responses: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """``(id, total_turnover, response_score)`` for cleaned listings with reviews and calendar rows.

    ``reviews`` is any table with a ``listing_id`` for each reviewed listing, such as its
    review rates. Turnover is the listing price (cents) times the raw booked-day count. The
    review requirement is a semi-join, which only checks existence. Rows have
    no order.
    """
    # Distinct reviewed ids first: the aggregate collapses a listing with a
    # tenth of all reviews inside each task, so the semi-join never sees it whole.
    reviewed = reviews.select(F.col("listing_id").alias("id")).distinct()
    priced = listings.select("id", "price").join(reviewed, "id", "left_semi")
    joined = join_on(priced, booked, "id", "listing_id").join(responses, "id")
    return joined.select("id", multiply("price", "booked_days").alias("total_turnover"),
                         "response_score")


def turnover_response(listings: DataFrame, booked: DataFrame, responses: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """:func:`listing_turnover` ordered by turnover, then response score, both descending
    with NULLs last, then id."""
    return sort_desc(listing_turnover(listings, booked, responses, reviews),
                     "total_turnover", "response_score", tiebreak="id")


def top_turnover(turnover: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` listings in turnover order with their 1-based rank."""
    order = [F.col("total_turnover").desc_nulls_last(), F.col("response_score").desc_nulls_last(),
             F.col("id").asc()]
    top = top_rows(turnover, order, n)
    # The limited result holds at most n rows, so numbering them in one window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "total_turnover", "response_score")


def density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    return scatter_density(df, x, y, bins)


def host_response_summary(listings: DataFrame, turnover: DataFrame, rates: DataFrame) -> DataFrame:
    """Per host over the turnover listings: count, total turnover, mean response score and rate."""
    rows = (turnover.join(listings.select("id", "host_id"), "id")
                    .join(rates.withColumnRenamed("listing_id", "id"), "id", "left"))
    return rows.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("total_turnover").cast("bigint").alias("total_turnover"),
        F.avg("response_score").alias("mean_response_score"),
        F.avg("review_rate").alias("mean_review_rate"))


def superhost_comparison(listings: DataFrame, turnover: DataFrame, rates: DataFrame) -> DataFrame:
    """Superhosts against other hosts over the turnover listings."""
    rows = (turnover.join(listings.select("id", "host_is_superhost"), "id")
                    .join(rates.withColumnRenamed("listing_id", "id"), "id", "left"))
    return rows.groupBy(F.coalesce(F.col("host_is_superhost"), F.lit(False)).alias("superhost")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("review_rate").alias("mean_review_rate"),
        F.avg("response_score").alias("mean_response_score"),
        F.avg("total_turnover").alias("mean_turnover"))


def response_time_satisfaction(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per response-time rank over reviewed listings: count, mean review rate, mean rating."""
    rows = pairs.join(listings.select(
        "id", encode_ordinal("host_response_time").alias("response_rank"), "review_scores_rating"), "id")
    return rows.groupBy(F.col("response_rank").cast("int").alias("response_rank")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("review_rate").alias("mean_review_rate"),
        F.avg("review_scores_rating").alias("mean_rating"))


def rating_regression(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Least-squares fit of the guest rating on response score and review rate."""
    rows = pairs.join(listings.select("id", "review_scores_rating"), "id")
    return least_squares_2(rows, "review_scores_rating", "response_score", "review_rate",
                           names=("intercept", "response_score", "review_rate"))


# Reference SQL (DuckDB) for the queries above.
_PAIRS = (CLEAN_LISTINGS_CTE, SENTIMENT_CTE, REVIEW_RATE_CTE, RESPONSE_CTE, PAIRS_CTE)
_PAIRS_REFERENCE = (CLEAN_LISTINGS_CTE, REVIEW_RATE_REFERENCE_CTE, RESPONSE_CTE, PAIRS_CTE)
_TURNOVER = (CLEAN_LISTINGS_CTE, BOOKED_CTE, RESPONSE_CTE, TURNOVER_CTE)

RESPONSE_SCORE_SQL = with_ctes(CLEAN_LISTINGS_CTE, RESPONSE_CTE, body="SELECT * FROM responses")

RESPONSE_REVIEW_SQL = with_ctes(*_PAIRS, body="SELECT * FROM pairs")

RESPONSE_REVIEW_REFERENCE_RATE_SQL = with_ctes(*_PAIRS_REFERENCE, body="SELECT * FROM pairs")

RESPONSE_REVIEW_CORRELATION_SQL = with_ctes(
    *_PAIRS, body=correlation_sql("response_score", "review_rate", "pairs"))

RESPONSE_REVIEW_CORRELATION_REFERENCE_RATE_SQL = with_ctes(
    *_PAIRS_REFERENCE, body=correlation_sql("response_score", "review_rate", "pairs"))

RESPONSE_REVIEW_DENSITY_SQL = with_ctes(*_PAIRS, body=density_sql("response_score", "review_rate", "pairs"))

TURNOVER_RESPONSE_SQL = with_ctes(*_TURNOVER, body="""SELECT * FROM turnover
ORDER BY total_turnover DESC NULLS LAST, response_score DESC NULLS LAST, id""")

TURNOVER_RESPONSE_CORRELATION_SQL = with_ctes(
    *_TURNOVER, body=correlation_sql("total_turnover", "response_score", "turnover"))

TURNOVER_RESPONSE_DENSITY_SQL = with_ctes(
    *_TURNOVER, body=density_sql("total_turnover", "response_score", "turnover"))

TOP_TURNOVER_LISTINGS_SQL = with_ctes(*_TURNOVER, body="""SELECT CAST(row_number() OVER (
         ORDER BY total_turnover DESC NULLS LAST, response_score DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, total_turnover, response_score
FROM turnover ORDER BY rank LIMIT 20""")

HOST_RESPONSE_SUMMARY_SQL = with_ctes(*_TURNOVER, SENTIMENT_CTE, REVIEW_RATE_CTE, body="""SELECT l.host_id,
       count(*) AS listings, CAST(sum(t.total_turnover) AS BIGINT) AS total_turnover,
       avg(t.response_score) AS mean_response_score, avg(r.review_rate) AS mean_review_rate
FROM turnover t JOIN clean_listings l ON l.id = t.id LEFT JOIN rates r ON r.listing_id = t.id
GROUP BY l.host_id""")

SUPERHOST_COMPARISON_SQL = with_ctes(*_TURNOVER, SENTIMENT_CTE, REVIEW_RATE_CTE, body="""SELECT l.host_is_superhost AS superhost,
       count(*) AS listings, avg(r.review_rate) AS mean_review_rate,
       avg(t.response_score) AS mean_response_score, avg(t.total_turnover) AS mean_turnover
FROM turnover t JOIN clean_listings l ON l.id = t.id LEFT JOIN rates r ON r.listing_id = t.id
GROUP BY l.host_is_superhost""")

RESPONSE_TIME_SATISFACTION_SQL = with_ctes(*_PAIRS, body="""SELECT CAST(CASE l.host_response_time
         WHEN 'within an hour' THEN 4 WHEN 'within a few hours' THEN 3 WHEN 'within a day' THEN 2
         WHEN 'a few days or more' THEN 1 ELSE 0 END AS INTEGER) AS response_rank,
       count(*) AS listings, avg(p.review_rate) AS mean_review_rate,
       avg(l.review_scores_rating) AS mean_rating
FROM pairs p JOIN clean_listings l ON l.id = p.id GROUP BY 1""")
