"""Review analyses: sentiment, review rates and review activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.arithmetic import ratio
from lodgelens.operators.dedup import one_row_per_key
from lodgelens.operators.relational import spread
from lodgelens.operators.sentiment import sentiment_label, sentiment_polarity
from lodgelens.plans.reference_sql import (
    REVIEW_RATE_CTE, REVIEW_RATE_REFERENCE_CTE, SENTIMENT_CTE, with_ctes,
)

POSITIVE = "positive"


def review_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every review row with its ``polarity`` and ``label``; repeats kept."""
    rows = spread(reviews.select("review_id", "listing_id", "comments"))
    scored = sentiment_polarity(rows, "comments", lexicon)
    return scored.select("review_id", "listing_id", "polarity",
                         sentiment_label("polarity").alias("label"))


def labelled_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """All review columns plus ``label``.

    Scoring is CPU-bound, so an input held in fewer file splits than cores is
    first spread over all cores.
    """
    scored = sentiment_polarity(spread(reviews), "comments", lexicon)
    return scored.withColumn("label", sentiment_label("polarity")).drop("polarity")


def _text_columns(reviews: DataFrame) -> DataFrame:
    """The review id (when present), listing id and comment: all that scoring needs."""
    return reviews.select(*[c for c in ("review_id", "listing_id", "comments") if c in reviews.columns])


def review_rate(reviews: DataFrame, lexicon: DataFrame | None = None,
                rate: str = "positive") -> DataFrame:
    """``(listing_id, review_rate)`` for every listing id with review rows.

    ``rate="positive"``: rows labelled positive over all rows. ``rate="non_null"``:
    rows with a non-NULL comment over all rows, whatever their sentiment; it
    needs no word list. Repeated rows and NULL comments count in the
    denominator. The per-row label feeds a partial aggregate, so a listing with
    a tenth of all reviews is folded inside each task before the shuffle.
    """
    if rate == "non_null":
        hits = F.count(F.col("comments"))
        source = reviews
    elif rate == "positive":
        if lexicon is None:
            raise ValueError("rate='positive' needs a word list")
        source = labelled_reviews(_text_columns(reviews), lexicon)
        hits = F.count_if(F.col("label") == F.lit(POSITIVE))
    else:
        raise ValueError(f"unknown rate mode {rate!r}")
    counts = source.groupBy("listing_id").agg(hits.alias("_hits"), F.count(F.lit(1)).alias("_all"))
    return counts.select("listing_id", ratio("_hits", "_all").alias("review_rate"))


def review_counts(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(listing_id, positive, reviews)``: rows labelled positive and all rows. Counts of several inputs add up."""
    return labelled_reviews(_text_columns(reviews), lexicon).groupBy("listing_id").agg(
        F.count_if(F.col("label") == POSITIVE).alias("positive"), F.count(F.lit(1)).alias("reviews"))


def rates_of(counts: DataFrame) -> DataFrame:
    """``(listing_id, review_rate)`` from :func:`review_counts`."""
    return counts.select("listing_id", ratio("positive", "reviews").alias("review_rate"))


def listing_sentiment_mix(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per listing id: rows labelled positive, neutral, negative, and unlabelled (NULL comment)."""
    labelled = labelled_reviews(_text_columns(reviews), lexicon)
    return labelled.groupBy("listing_id").agg(
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "neutral").alias("neutral"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )


def reviews_dedup(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``; repeated deliveries are identical, so any copy is kept."""
    return one_row_per_key(reviews, ["review_id"])


def month_of(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def sentiment_by_month(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per month of review date: distinct non-NULL reviews, positive and negative shares."""
    unique = reviews_dedup(reviews.select("review_id", "date", "comments")) \
        .where(F.col("comments").isNotNull())
    # Removing repeats has spread the reviews over all tasks already.
    labelled = sentiment_polarity(unique, "comments", lexicon).withColumn("label", sentiment_label("polarity"))
    return (labelled.groupBy(month_of("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg((F.col("label") == "positive").cast("double")).alias("positive_share"),
                 F.avg((F.col("label") == "negative").cast("double")).alias("negative_share")))


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per month: distinct reviews and distinct reviewed listings (late rows in their own month).

    Repeated deliveries are identical rows, so collapsing them first leaves a
    plain row count for reviews and one distinct aggregate for listings.
    """
    unique = reviews_dedup(reviews.select("review_id", "listing_id", "date"))
    return (unique.groupBy(month_of("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("listing_id").alias("listings")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per guest: distinct reviews, distinct listings, first and last review date."""
    unique = reviews_dedup(reviews.select("review_id", "reviewer_id", "listing_id", "date"))
    return (unique.groupBy("reviewer_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("listing_id").alias("listings"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def approx_distinct_reviewers(reviews: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Per listing id: the number of distinct reviewers.

    ``method="exact"`` (default) removes repeated (listing, reviewer) pairs and
    counts what is left. Both steps are aggregates, so a hot listing is spread
    over its reviewers in the first shuffle and folded map-side in the second;
    the answer meets any error bound. ``method="sketch"`` uses HyperLogLog++
    with relative standard deviation ``rsd``, one mergeable sketch per listing
    and task: cheaper on huge groups, but a small group can be off by a
    register collision.
    """
    if method == "sketch":
        return (reviews.groupBy("listing_id")
                .agg(F.approx_count_distinct("reviewer_id", rsd).alias("reviewers")))
    pairs = reviews.select("listing_id", "reviewer_id").dropDuplicates()
    return pairs.groupBy("listing_id").agg(F.count("reviewer_id").alias("reviewers"))


def heavy_hitter_listings(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Listing ids drawing at least ``share`` of all review rows, with their row counts.

    The per-listing counts are exact partial aggregates; the total is a scalar
    subquery, so no count passes through the driver.
    """
    total = reviews.agg(F.count(F.lit(1))).scalar()
    counts = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.where(F.col("reviews") >= F.lit(share) * total)


def approx_review_rate_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles 1..9 of ``review_rate`` across listings, from Spark's quantile sketch.

    ``accuracy`` 10000 bounds the rank error by n / 10000, inside 1% of n.
    """
    qs = [round(0.1 * d, 1) for d in range(1, 10)]
    values = rates.agg(F.percentile_approx("review_rate", qs, accuracy).alias("_q"))
    return values.select(F.posexplode("_q").alias("_i", "value")) \
                 .select((F.col("_i") + 1).cast("int").alias("decile"), "value")


# Reference SQL (DuckDB) for the queries above.

REVIEW_SENTIMENT_SQL = with_ctes(SENTIMENT_CTE, body="SELECT review_id, listing_id, polarity, label FROM labelled")

REVIEW_RATE_SQL = with_ctes(SENTIMENT_CTE, REVIEW_RATE_CTE, body="SELECT listing_id, review_rate FROM rates")

REVIEW_RATE_REFERENCE_SQL = with_ctes(REVIEW_RATE_REFERENCE_CTE,
                                      body="SELECT listing_id, review_rate FROM rates")

LISTING_SENTIMENT_MIX_SQL = with_ctes(SENTIMENT_CTE, body="""SELECT listing_id,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'neutral') AS neutral,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label IS NULL) AS unlabelled
FROM labelled GROUP BY listing_id""")

REVIEWS_DEDUP_SQL = "SELECT DISTINCT * FROM guest_reviews"

SENTIMENT_BY_MONTH_SQL = with_ctes(SENTIMENT_CTE, body="""SELECT month, count(*) AS reviews,
       avg(CASE WHEN label = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(CASE WHEN label = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM (SELECT DISTINCT review_id, CAST(date_trunc('month', date) AS DATE) AS month, label
      FROM labelled WHERE comments IS NOT NULL)
GROUP BY month""")

MONTHLY_REVIEW_VOLUME_SQL = """SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT review_id) AS reviews, count(DISTINCT listing_id) AS listings
FROM guest_reviews GROUP BY 1"""

REVIEWER_ACTIVITY_SQL = """SELECT reviewer_id, count(DISTINCT review_id) AS reviews,
       count(DISTINCT listing_id) AS listings, min(date) AS first_date, max(date) AS last_date
FROM guest_reviews GROUP BY reviewer_id"""

DAILY_REVIEWS_SQL = "SELECT date, count(DISTINCT review_id) AS reviews FROM guest_reviews GROUP BY date"

# The default distinct count is exact, so the estimate's reference is the exact count.
APPROX_DISTINCT_REVIEWERS_SQL = """SELECT listing_id, count(DISTINCT reviewer_id) AS reviewers
FROM guest_reviews GROUP BY listing_id"""

HEAVY_HITTER_LISTINGS_SQL = """SELECT listing_id, count(*) AS reviews FROM guest_reviews GROUP BY listing_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM guest_reviews)"""
