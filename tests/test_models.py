"""The rating model: fits, scores every listing, and beats the mean on held-out listings."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.plans import modeling
from tests.conftest import data_root


def test_rating_prediction_scores_every_cleaned_listing(spark):
    folder = str(data_root() / "odd")
    out = jobs.rating_prediction(spark, folder)
    assert out.count() == jobs.cleaned_listings(spark, folder).count()
    assert out.where(F.col("predicted_rating").isNull()).count() == 0


def test_held_out_error_not_worse_than_the_mean(spark):
    folder = str(data_root() / "sf0.1")
    listings = jobs.cleaned_listings(spark, folder)
    frame = modeling.model_frame(listings, jobs.listing_scorecard(spark, folder)) \
        .where(F.col("review_scores_rating").isNotNull())
    train, test = frame.randomSplit([0.8, 0.2], seed=5)
    model = modeling.fit_rating_model(train)
    mean = train.agg(F.avg("review_scores_rating")).first()[0]
    scored = model.transform(test)
    err = scored.agg(F.avg((F.col("predicted_rating") - F.col("review_scores_rating")) ** 2)).first()[0]
    base = test.agg(F.avg((F.lit(mean) - F.col("review_scores_rating")) ** 2)).first()[0]
    assert err <= base


def test_rating_regression_matches_numpy(spark):
    import numpy as np
    folder = str(data_root() / "sf0.01")
    got = {r["term"]: (r["coefficient"], r["rows"]) for r in jobs.rating_regression(spark, folder).collect()}
    pairs = jobs.response_review(spark, folder).join(
        jobs.cleaned_listings(spark, folder).select("id", "review_scores_rating"), "id")
    rows = [(r["response_score"], r["review_rate"], r["review_scores_rating"]) for r in pairs.collect()
            if None not in (r["response_score"], r["review_rate"], r["review_scores_rating"])]
    design = np.array([[1.0, a, b] for a, b, _ in rows])
    want = np.linalg.lstsq(design, np.array([float(y) for _, _, y in rows]), rcond=None)[0]
    assert {v[1] for v in got.values()} == {len(rows)}
    assert np.allclose([got["intercept"][0], got["response_score"][0], got["review_rate"][0]], want,
                       rtol=1e-8)


def test_external_scorer_round_trip(spark):
    from lodgelens.operators import python_lexicon_scorer
    from tests.conftest import same_bag, spark_rows
    folder = str(data_root() / "odd")
    words = jobs.lexicon(spark, folder).where("word IS NOT NULL").collect()
    scorer = python_lexicon_scorer({r["word"]: (r["kind"], r["weight"]) for r in words})
    expected = spark_rows(jobs.review_rate(spark, folder))
    assert same_bag(spark_rows(jobs.review_sentiment_external_scorer(spark, folder, scorer)), expected)
    assert same_bag(spark_rows(jobs.review_sentiment_external_scorer(spark, folder)), expected)


def test_reviews_are_labelled_without_a_scorer_from_a_large_word_list(spark, monkeypatch):
    """100,001 made-up words, which no review holds, beside the given ones."""
    from tests.conftest import same_bag, spark_rows
    folder = str(data_root() / "sf0.001")
    expected = spark_rows(jobs.review_rate(spark, folder))
    words = jobs.lexicon(spark, folder)
    many = spark.range(100_001).select(F.concat(F.lit("madeup"), "id").alias("word"))
    large = words.unionByName(many.join(words.where("kind = 'polarity'").drop("word").limit(1)))
    monkeypatch.setattr(jobs, "lexicon", lambda *_: large)
    assert same_bag(spark_rows(jobs.review_sentiment_external_scorer(spark, folder)), expected)
