"""What guests write: languages, words that go with ratings, and quality beside response over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelens.functions.parsing import encode_ordinal, parse_percent
from lodgelens.operators.relational import spread
from lodgelens.operators.sentiment import sentiment_polarity, tokens
from lodgelens.plans.reference_sql import CLEAN_LISTINGS_CTE, SENTIMENT_CTE, with_ctes
from lodgelens.plans.reviews import labelled_reviews, month_of

UNKNOWN_LANGUAGE = "unknown"
#: What guests judge, and the words by which they name it.
ASPECTS = {
    "cleanliness": ["clean", "cleaned", "cleaning", "dirty", "dust", "smell", "spotless"],
    "price": ["price", "value", "money", "cheap", "expensive"],
    "amenities": ["wifi", "kitchen", "bathroom", "shower", "bed", "balcony", "parking"],
}


def letter_words(text: str) -> Column:
    """The runs of letters, of any script, in the lower-cased text."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"\P{L}+"), "")


def review_language_mix(reviews: DataFrame, language_words: DataFrame) -> DataFrame:
    """Per listing and language: its reviews with a comment and their share of the text.

    A review has the language of most of its words that the list knows, and is
    ``unknown`` without such words or if languages tie. Copies of a review have equal
    text, so they vote alike: languages are found per review id, and every copy counts
    in the listing's figures.
    """
    written = reviews.where(F.col("comments").isNotNull())
    votes = (written.select("review_id", F.explode(letter_words("comments")).alias("word"))
                    .join(language_words, "word").groupBy("review_id", "language").agg(F.count(F.lit(1)).alias("n")))
    ranked = votes.groupBy("review_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "language")), asc=False).alias("top"))
    clear = F.coalesce(F.get("top", F.lit(1))["n"] < F.col("top")[0]["n"], F.lit(True))
    known = ranked.select("review_id", F.when(clear, F.col("top")[0]["language"]).alias("language"))
    # Copies are folded before the join, so a review delivered very often is one row there.
    sizes = written.groupBy("listing_id", "review_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.char_length("comments")).alias("characters"))
    mix = (sizes.join(known, "review_id", "left")
                .groupBy("listing_id", F.coalesce("language", F.lit(UNKNOWN_LANGUAGE)).alias("language"))
                .agg(F.sum("reviews").alias("reviews"), F.sum("characters").alias("characters")))
    # A listing has one row per language here.
    whole = F.sum("characters").over(Window.partitionBy("listing_id"))
    return mix.select("listing_id", "language", "reviews", F.try_divide("characters", whole).alias("text_share"))


def rating_by_review_word(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per word: the mean rating of listings whose reviews hold it, and that of the others.

    ``listings`` are cleaned; those with a rating and a review count. Words are made
    distinct per listing before the join, inside each task first.
    """
    reviewed = reviews.select(F.col("listing_id").alias("id")).distinct()
    rated = (listings.where(F.col("review_scores_rating").isNotNull())
                     .select("id", F.col("review_scores_rating").cast("bigint").alias("rating"))
                     .join(reviewed, "id", "left_semi"))
    words = reviews.select(F.col("listing_id").alias("id"),
                           F.explode(F.array_distinct(letter_words("comments"))).alias("word")).distinct()
    whole = rated.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))).scalar()
    found = words.join(rated, "id").groupBy("word").agg(F.count(F.lit(1)).alias("listings"), F.sum("rating").alias("total"))
    return (found.withColumn("_all", whole)
                 .select("word", "listings", (F.col("total") / F.col("listings")).alias("mean_rating"),
                         F.try_divide(F.col("_all.total") - F.col("total"), F.col("_all.n") - F.col("listings"))
                          .alias("other_mean_rating")))


def host_response_trend(listings: DataFrame, scrapes: DataFrame, reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per host and month with a review: mean review rate beside mean response score.

    Both are means over the host's cleaned ``listings`` of that month's own figures. A
    listing's response score is the mean over its scrapes of the month (UTC), copies of a
    scrape counted once; listings without a review that month add to it too.
    """
    labelled = labelled_reviews(reviews.select("listing_id", "date", "comments"), lexicon)
    rates = labelled.groupBy("listing_id", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("label") == "positive") / F.count(F.lit(1))).alias("rate"))
    score = encode_ordinal(F.translate("host_response_time", ",", "")) * parse_percent("host_response_rate")
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("scraped_at")))
    responses = (scrapes.select("listing_id", "scraped_at", F.trunc(day, "month").alias("month"), score.alias("score"))
                        .distinct().groupBy("listing_id", "month").agg(F.avg("score").alias("score")))
    hosts = listings.select(F.col("id").alias("listing_id"), "host_id")
    return (rates.join(responses, ["listing_id", "month"], "full").join(hosts, "listing_id")
                 .groupBy("host_id", "month")
                 .agg(F.sum("reviews").alias("reviews"), F.avg("rate").alias("mean_review_rate"),
                      F.avg("score").alias("mean_response_score"))
                 .where(F.col("reviews").isNotNull()))


def review_aspects(reviews: DataFrame, lexicon: DataFrame, aspects: dict[str, list[str]] = ASPECTS) -> DataFrame:
    """Per listing and aspect: the sentences that mention it, and those that praise or criticise.

    A sentence counts once for each aspect it mentions and has the polarity of its own
    words. Only sentences that mention an aspect are scored.
    """
    sentences = spread(reviews.select("listing_id", "comments")).select(
        "listing_id", F.explode(F.split("comments", r"[.!?\n\r]+")).alias("sentence"))
    words = tokens("sentence")
    named = F.array_compact(F.array(*[
        F.when(F.arrays_overlap(words, F.array(*map(F.lit, listed))), F.lit(name)) for name, listed in aspects.items()]))
    # One row per aspect before scoring, so that the others' texts are never split a second time.
    mentions = sentences.select("listing_id", "sentence", F.explode(named).alias("aspect"))
    return sentiment_polarity(mentions, "sentence", lexicon).groupBy("listing_id", "aspect").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_if(F.col("polarity") > 0).alias("positive"),
        F.count_if(F.col("polarity") < 0).alias("negative"))


# Reference SQL (DuckDB) for the queries above.
REVIEW_ASPECTS_SQL = with_ctes(
    """
sentences AS (SELECT listing_id, unnest(regexp_split_to_array(comments, '[.!?\\n\\r]+')) AS comments FROM guest_reviews)""",
    SENTIMENT_CTE.replace("guest_reviews", "sentences"),
    "\nwords(aspect, word) AS (VALUES " + ", ".join(f"('{a}', '{w}')" for a, ws in ASPECTS.items() for w in ws) + ")",
    """
numbered AS (SELECT row_number() OVER () AS n, listing_id, polarity, comments FROM labelled)""", """
named AS (SELECT DISTINCT n, listing_id, polarity, aspect
  FROM (SELECT *, unnest(regexp_extract_all(lower(comments), '[a-z'']+')) AS word FROM numbered) JOIN words USING (word))""",
    body="""SELECT listing_id, aspect, count(*) AS mentions, count(*) FILTER (WHERE polarity > 0) AS positive,
       count(*) FILTER (WHERE polarity < 0) AS negative
FROM named GROUP BY listing_id, aspect""")

REVIEW_LANGUAGE_MIX_SQL = r"""WITH written AS (
  SELECT row_number() OVER () AS r, listing_id, comments FROM guest_reviews WHERE comments IS NOT NULL),
votes AS (
  SELECT r, language, count(*) AS n
  FROM (SELECT r, unnest(regexp_extract_all(lower(comments), '\p{L}+')) AS word FROM written)
  JOIN language_words USING (word) GROUP BY r, language),
leaders AS (SELECT r, language FROM votes v WHERE n = (SELECT max(n) FROM votes w WHERE w.r = v.r)),
named AS (SELECT r, min(language) AS language FROM leaders GROUP BY r HAVING count(*) = 1),
mix AS (
  SELECT listing_id, coalesce(language, 'unknown') AS language, count(*) AS reviews, sum(length(comments)) AS size
  FROM written LEFT JOIN named USING (r) GROUP BY 1, 2)
SELECT listing_id, language, reviews, size / nullif(sum(size) OVER (PARTITION BY listing_id), 0) AS text_share FROM mix"""

RATING_BY_REVIEW_WORD_SQL = with_ctes(CLEAN_LISTINGS_CTE, r"""
rated AS (
  SELECT id, review_scores_rating AS rating FROM clean_listings
  WHERE review_scores_rating IS NOT NULL AND id IN (SELECT listing_id FROM guest_reviews)),
words AS (
  SELECT DISTINCT listing_id AS id, unnest(regexp_extract_all(lower(comments), '\p{L}+')) AS word FROM guest_reviews)""",
    body="""SELECT word, count(*) AS listings, avg(rating) AS mean_rating,
       ((SELECT sum(rating) FROM rated) - sum(rating)) / nullif((SELECT count(*) FROM rated) - count(*), 0)
         AS other_mean_rating
FROM words JOIN rated USING (id) GROUP BY word""")

HOST_RESPONSE_TREND_SQL = with_ctes(CLEAN_LISTINGS_CTE, SENTIMENT_CTE, """
monthly_rates AS (
  SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews,
         count(*) FILTER (WHERE label = 'positive') / count(*) AS rate
  FROM labelled GROUP BY 1, 2),
monthly_scores AS (
  SELECT listing_id, CAST(date_trunc('month', scraped_at) AS DATE) AS month,
         avg(CASE replace(host_response_time, ',', '') WHEN 'within an hour' THEN 4 WHEN 'within a few hours' THEN 3
               WHEN 'within a day' THEN 2 WHEN 'a few days or more' THEN 1 ELSE 0 END
             * TRY_CAST(trunc(TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE)) AS INTEGER)) AS score
  FROM (SELECT DISTINCT * FROM listing_scrapes) GROUP BY 1, 2),
reviewed AS (
  SELECT host_id, month, CAST(sum(reviews) AS BIGINT) AS reviews, avg(rate) AS mean_review_rate
  FROM monthly_rates JOIN clean_listings ON id = listing_id GROUP BY 1, 2),
answered AS (
  SELECT host_id, month, avg(score) AS mean_response_score
  FROM monthly_scores JOIN clean_listings ON id = listing_id GROUP BY 1, 2)""",
    body="""SELECT host_id, month, reviews, mean_review_rate, mean_response_score
FROM reviewed LEFT JOIN answered USING (host_id, month)""")
