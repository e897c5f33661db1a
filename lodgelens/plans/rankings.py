"""Per-street rankings for budget and luxury guests, and street summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.arithmetic import weighted_score
from lodgelens.operators.ranking import rank_within, top_per_group
from lodgelens.plans.reference_sql import (
    BOOKED_CTE, CLEAN_LISTINGS_CTE, FEATURES_CTE, PRICES_CTE, REVIEW_RATE_CTE,
    REVIEW_RATE_REFERENCE_CTE, SENTIMENT_CTE, with_ctes,
)

RESULT_COLUMNS = ["id", "name", "street", "property_type", "price", "overall_score"]

# Score weights: a budget guest weighs cheapness ten times as much as a luxury
# guest weighs price; review rate and booking score count once in both.
BUDGET_WEIGHTS = {"bud_price": 10.0, "review_rate": 1.0, "booking_score": 1.0}
LUXURY_WEIGHTS = {"lux_price": 1.0, "review_rate": 1.0, "booking_score": 1.0}


def scored(features: DataFrame, weights: dict[str, float]) -> DataFrame:
    return features.withColumn("overall_score", weighted_score(weights)).select(*RESULT_COLUMNS)


def street_ranking(features: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Every listing with its ``position`` on its street: score descending, NULLs last, id."""
    return rank_within(scored(features, weights), "street", "overall_score", "id")


def budget_ranking(features: DataFrame) -> DataFrame:
    """Ranking by ``10 * bud_price + review_rate + booking_score`` (0..12) per street."""
    return street_ranking(features, BUDGET_WEIGHTS)


def luxury_ranking(features: DataFrame) -> DataFrame:
    """Ranking by ``lux_price + review_rate + booking_score`` (0..3) per street."""
    return street_ranking(features, LUXURY_WEIGHTS)


def street_top(features: DataFrame, weights: dict[str, float], k: int) -> DataFrame:
    """The first ``k`` positions of each street, with a map-side partial limit."""
    return top_per_group(scored(features, weights), "street", "overall_score", "id", k)


def street_winners(features: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Position 1 of each street, without the position column."""
    return street_top(features, weights, 1).drop("position")


def street_summary(listings: DataFrame, budget_top: DataFrame, luxury_top: DataFrame) -> DataFrame:
    """Per street of cleaned listings: count, price range, budget and luxury winners."""
    base = listings.groupBy("street").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    bud = budget_top.select(F.col("street").alias("_bs"), F.col("id").alias("budget_winner"))
    lux = luxury_top.select(F.col("street").alias("_ls"), F.col("id").alias("luxury_winner"))
    out = (base.join(bud, F.col("street").eqNullSafe(F.col("_bs")), "left")
               .join(lux, F.col("street").eqNullSafe(F.col("_ls")), "left"))
    return out.select("street", "listings", "min_price", "max_price", "budget_winner", "luxury_winner")


def street_canonical(listings: DataFrame) -> DataFrame:
    """Per street spelling of cleaned listings: its canonical street and listing count.

    Spelling variants of one street (abbreviation, case, padding, state, ZIP)
    share a canonical street, which callers can group or rank by instead.
    """
    from lodgelens.functions.address import canonical_street
    return (listings.groupBy("street").agg(F.count(F.lit(1)).alias("listings"))
            .select("street", canonical_street("street").alias("canonical_street"), "listings"))


def approx_street_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per street: priced listing count and approximate price quartiles.

    ``percentile_approx`` keeps a mergeable sketch per street and task, so a
    street holding a third of all listings is summarised without gathering it.
    """
    priced = listings.where(F.col("price").isNotNull())
    q = priced.groupBy("street").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("street", "listings",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


# Reference SQL (DuckDB) for the queries above.
def _ranking_sql(budget: bool, reference_rate: bool) -> str:
    score = ("10.0::DOUBLE * bud_price + review_rate + booking_score" if budget
             else "lux_price + review_rate + booking_score")
    rate_ctes = (REVIEW_RATE_REFERENCE_CTE,) if reference_rate else (SENTIMENT_CTE, REVIEW_RATE_CTE)
    return with_ctes(
        CLEAN_LISTINGS_CTE, *rate_ctes, BOOKED_CTE, PRICES_CTE, FEATURES_CTE,
        body=f"""SELECT id, name, street, property_type, price, overall_score,
       CAST(row_number() OVER (PARTITION BY street ORDER BY overall_score DESC NULLS LAST, id) AS INTEGER)
         AS position
FROM (SELECT *, {score} AS overall_score FROM features)""")


BUDGET_RESULTS_SQL = _ranking_sql(budget=True, reference_rate=False)
LUXURY_RESULTS_SQL = _ranking_sql(budget=False, reference_rate=False)
BUDGET_RESULTS_REFERENCE_RATE_SQL = _ranking_sql(budget=True, reference_rate=True)
LUXURY_RESULTS_REFERENCE_RATE_SQL = _ranking_sql(budget=False, reference_rate=True)

STREET_BUDGET_TOP3_SQL = f"SELECT * FROM ({BUDGET_RESULTS_SQL}) WHERE position <= 3"
STREET_BUDGET_WINNERS_SQL = (f"SELECT id, name, street, property_type, price, overall_score "
                             f"FROM ({BUDGET_RESULTS_SQL}) WHERE position = 1")
STREET_LUXURY_WINNERS_SQL = (f"SELECT id, name, street, property_type, price, overall_score "
                             f"FROM ({LUXURY_RESULTS_SQL}) WHERE position = 1")

STREET_SUMMARY_SQL = with_ctes(CLEAN_LISTINGS_CTE, body=f"""SELECT s.street, s.listings, s.min_price, s.max_price,
       b.id AS budget_winner, l.id AS luxury_winner
FROM (SELECT street, count(*) AS listings, min(price) AS min_price, max(price) AS max_price
      FROM clean_listings GROUP BY street) s
LEFT JOIN ({STREET_BUDGET_WINNERS_SQL}) b ON b.street IS NOT DISTINCT FROM s.street
LEFT JOIN ({STREET_LUXURY_WINNERS_SQL}) l ON l.street IS NOT DISTINCT FROM s.street""")
