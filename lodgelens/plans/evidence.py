"""How far the answers on host response can be trusted, and whether they hold over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import encode_ordinal, parse_percent, strip_commas
from lodgelens.operators.ranking import mean_rank, rank_within
from lodgelens.operators.stats import MOMENTS, correlation_of, moment_sums
from lodgelens.plans.reference_sql import (
    BOOKED_CTE, CLEAN_LISTINGS_CTE, PAIRS_CTE, RESPONSE_CTE, REVIEW_RATE_CTE, SENTIMENT_CTE, TURNOVER_CTE, with_ctes,
)

def rank_evidence(rows: DataFrame, x: str, y: str, question: str) -> DataFrame:
    """One row: the rank correlation of two columns and an interval that allows for clusters.

    ``rows`` has ``id``, ``host_id`` and both columns; only rows with both values count.
    Each host is left out in turn (a jackknife), which takes one set of sums per host, and
    the spread of these correlations gives the interval.
    """
    both = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("id", "host_id", x, y)
    ranked = mean_rank(mean_rank(both, x, "id", "rank_x"), y, "id", "rank_y")
    # Ranks average (n + 1) / 2; measured from there, their products stay small.
    middle = (both.agg(F.count(F.lit(1))).scalar() + 1) / 2
    centred = ranked.select("host_id", (F.col("rank_x") - middle).alias("a"), (F.col("rank_y") - middle).alias("b"))
    hosts = centred.groupBy("host_id").agg(*moment_sums(F.col("a"), F.col("b"))).checkpoint()
    totals = hosts.agg(F.struct(*[F.sum(c).alias(c) for c in MOMENTS])).scalar()
    without = correlation_of({c: totals[c] - F.col(c) for c in MOMENTS})
    found = hosts.withColumn("without", without).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("listings"), F.count(F.lit(1)).alias("hosts"),
        correlation_of({c: F.sum(c) for c in MOMENTS}).alias("correlation"),
        F.when(F.count("without") == F.count(F.lit(1)), F.sqrt((F.count(F.lit(1)) - 1) * F.var_pop("without"))).alias("s"))
    return found.select(F.lit(question).alias("question"), "listings", "hosts", "correlation",
                        (F.col("correlation") - 1.96 * F.col("s")).alias("low"),
                        (F.col("correlation") + 1.96 * F.col("s")).alias("high"))


def response_evidence(listings: DataFrame, pairs: DataFrame, turnover: DataFrame) -> DataFrame:
    """Evidence on both questions: does response go with good reviews, and with turnover?"""
    hosts = listings.select("id", "host_id")
    return rank_evidence(pairs.join(hosts, "id"), "response_score", "review_rate", "response_review").unionByName(
        rank_evidence(turnover.join(hosts, "id"), "total_turnover", "response_score", "turnover_response"))


def turnover_response_consistency(listings: DataFrame, turnover: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Level and steadiness of hosts' response over all scrapes, by tenth of hosts in turnover order.

    Scores are folded to a mean and a deviation per host first, so a host weighs the same
    however often its listings were scraped.
    """
    hosts = listings.select("id", "host_id")
    totals = turnover.join(hosts, "id").groupBy("host_id").agg(F.sum("total_turnover").alias("total")).where("total IS NOT NULL")
    score = encode_ordinal("host_response_time") * parse_percent("host_response_rate")
    scores = (strip_commas(scrapes.distinct()).withColumn("score", score).where("score IS NOT NULL")
              .join(hosts.withColumnRenamed("id", "listing_id"), "listing_id").groupBy("host_id")
              .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("deviation")))
    numbered = rank_within(totals.withColumn("all", F.lit(0)), "all", "total", "host_id", descending=False)
    group = F.ceil(10 * F.col("position") / totals.agg(F.count(F.lit(1))).scalar()).cast("int")
    return numbered.join(scores, "host_id", "left").groupBy(group.alias("turnover_group")).agg(
        F.count(F.lit(1)).alias("hosts"), F.avg("mean").alias("mean_score"), F.avg("deviation").alias("mean_deviation"))


# Reference SQL (DuckDB) for the queries above.
_EVIDENCE_SQL = """SELECT '{question}' AS question, count(*) AS listings, count(DISTINCT host_id) AS hosts, any_value(r) AS correlation,
       any_value(r - 1.96 * s) AS low, any_value(r + 1.96 * s) AS high
FROM {source}_ranked, (SELECT CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r FROM {source}_ranked),
     (SELECT CASE WHEN count(r) = count(*) THEN sqrt((count(*) - 1) * var_pop(r)) END AS s FROM (
        SELECT CASE WHEN var_pop(o.x) > 0 AND var_pop(o.y) > 0 THEN corr(o.x, o.y) END AS r
        FROM (SELECT DISTINCT host_id FROM {source}_ranked) h LEFT JOIN {source}_ranked o ON o.host_id <> h.host_id GROUP BY h.host_id))"""


def _ranked_cte(source: str, x: str, y: str) -> str:
    def rank(c: str) -> str:
        return f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2"
    return f"""
{source}_ranked AS (SELECT host_id, {rank(x)} AS x, {rank(y)} AS y
  FROM {source} JOIN clean_listings USING (id) WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""


RESPONSE_EVIDENCE_SQL = with_ctes(
    CLEAN_LISTINGS_CTE, SENTIMENT_CTE, REVIEW_RATE_CTE, RESPONSE_CTE, PAIRS_CTE, BOOKED_CTE, TURNOVER_CTE,
    _ranked_cte("pairs", "response_score", "review_rate"), _ranked_cte("turnover", "total_turnover", "response_score"),
    body=_EVIDENCE_SQL.format(source="pairs", question="response_review") + " UNION ALL "
    + _EVIDENCE_SQL.format(source="turnover", question="turnover_response"))

TURNOVER_RESPONSE_CONSISTENCY_SQL = with_ctes(CLEAN_LISTINGS_CTE, BOOKED_CTE, RESPONSE_CTE, TURNOVER_CTE, """
hosts AS (SELECT host_id, row_number() OVER (ORDER BY sum(total_turnover), host_id) AS p, count(*) OVER () AS h
  FROM turnover JOIN clean_listings USING (id) GROUP BY host_id HAVING sum(total_turnover) IS NOT NULL)""", """
scores AS (SELECT host_id, avg(score) AS m, stddev_pop(score) AS d FROM (
    SELECT c.host_id, CASE replace(s.host_response_time, ',', '') WHEN 'within an hour' THEN 4 WHEN 'within a few hours' THEN 3
        WHEN 'within a day' THEN 2 WHEN 'a few days or more' THEN 1 ELSE 0 END
        * TRY_CAST(trunc(TRY_CAST(replace(s.host_response_rate, '%', '') AS DOUBLE)) AS INTEGER) AS score
    FROM (SELECT DISTINCT * FROM listing_scrapes) s JOIN clean_listings c ON c.id = s.listing_id)
  WHERE score IS NOT NULL GROUP BY host_id)""", body="""SELECT CAST(ceil(10 * p / h) AS INTEGER) AS turnover_group,
       count(*) AS hosts, avg(m) AS mean_score, avg(d) AS mean_deviation
FROM hosts LEFT JOIN scores USING (host_id) GROUP BY 1""")
