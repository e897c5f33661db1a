"""Per-listing features: price scores, scaler bounds and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.arithmetic import complement
from lodgelens.operators.relational import join_on
from lodgelens.operators.scaling import min_max_column
from lodgelens.operators.stats import bounds_of
from lodgelens.plans.reference_sql import (
    BOOKED_CTE, CLEAN_LISTINGS_CTE, FEATURES_CTE, PRICES_CTE, RESPONSE_CTE, REVIEW_RATE_CTE,
    SENTIMENT_CTE, with_ctes,
)


def price_scores(listings: DataFrame) -> DataFrame:
    """``id, name, street, property_type, price, lux_price, bud_price`` per cleaned listing.

    ``lux_price`` is the price min-max scaled over all cleaned listings
    (including those later removed by joins), ``bud_price = 1 - lux_price``.
    """
    base = listings.select("id", "name", "street", "property_type", "price")
    bounds = bounds_of(base, "price")
    scored = base.withColumn("lux_price", min_max_column("price", bounds))
    return scored.withColumn("bud_price", complement("lux_price"))


def scaler_bounds(listings: DataFrame, booked: DataFrame) -> DataFrame:
    """One row: the fitted bounds of the price and booked-days scalings."""
    price = listings.agg(F.min("price").alias("price_min"), F.max("price").alias("price_max"))
    days = booked.agg(F.min("booked_days").alias("booked_min"),
                      F.max("booked_days").alias("booked_max"))
    return price.select("price_min", "price_max",
                        days.select("booked_min").scalar().alias("booked_min"),
                        days.select("booked_max").scalar().alias("booked_max"))


def listing_features(prices: DataFrame, rates: DataFrame, bookings: DataFrame) -> DataFrame:
    """Price scores joined to review rate and booking score (inner: both are needed).

    The two per-listing aggregates are joined first; both come out of a shuffle
    on ``listing_id``, so their join needs no further exchange.
    """
    per_listing = rates.join(bookings, "listing_id")
    return join_on(prices, per_listing, "id", "listing_id").select(
        "id", "name", "street", "property_type", "price", "lux_price", "bud_price",
        "review_rate", "booking_score")


def listing_scorecard(listings: DataFrame, prices: DataFrame, rates: DataFrame,
                      booked: DataFrame, bookings: DataFrame, responses: DataFrame) -> DataFrame:
    """One wide row per cleaned listing with every score; missing parts stay NULL."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("listing_id", "id")

    df = (prices.select("id", "street", "price", "lux_price")
                .join(keyed(rates), "id", "left")
                .join(keyed(booked), "id", "left")
                .join(keyed(bookings), "id", "left")
                .join(responses, "id", "left"))
    return df.select(
        "id", "street", "price", "lux_price", "review_rate", "booking_score",
        (F.lit(10.0) * (F.lit(1.0) - F.col("lux_price")) + F.col("review_rate")
         + F.col("booking_score")).alias("budget_score"),
        (F.col("lux_price") + F.col("review_rate") + F.col("booking_score")).alias("luxury_score"),
        "response_score", "booked_days",
        (F.col("price") * F.col("booked_days")).alias("total_turnover"))


# Reference SQL (DuckDB) for the queries above.
PRICE_SCORES_SQL = with_ctes(CLEAN_LISTINGS_CTE, PRICES_CTE, body="SELECT * FROM priced")

SCALER_BOUNDS_SQL = with_ctes(CLEAN_LISTINGS_CTE, BOOKED_CTE, PRICES_CTE, body="""SELECT p.lo AS price_min,
       p.hi AS price_max, b.lo AS booked_min, b.hi AS booked_max FROM price_bounds p, booked_bounds b""")

LISTING_FEATURES_SQL = with_ctes(CLEAN_LISTINGS_CTE, SENTIMENT_CTE, REVIEW_RATE_CTE, BOOKED_CTE,
                                 PRICES_CTE, FEATURES_CTE, body="SELECT * FROM features")

LISTING_SCORECARD_SQL = with_ctes(
    CLEAN_LISTINGS_CTE, SENTIMENT_CTE, REVIEW_RATE_CTE, BOOKED_CTE, PRICES_CTE, RESPONSE_CTE,
    body="""SELECT p.id, p.street, p.price, p.lux_price, r.review_rate, b.booking_score,
       10.0::DOUBLE * (1.0::DOUBLE - p.lux_price) + r.review_rate + b.booking_score AS budget_score,
       p.lux_price + r.review_rate + b.booking_score AS luxury_score,
       s.response_score, d.booked_days, CAST(p.price AS BIGINT) * d.booked_days AS total_turnover
FROM priced p LEFT JOIN rates r ON r.listing_id = p.id LEFT JOIN bookings b ON b.listing_id = p.id
LEFT JOIN booked d ON d.listing_id = p.id LEFT JOIN responses s ON s.id = p.id""")
