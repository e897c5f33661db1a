"""Sentiment scoring: the rule on hand-made cases, both lookup paths, and the Python twin."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.sentiment import (
    apply_text_scorer, python_lexicon_scorer, sentiment_label, sentiment_polarity,
)
from tests.conftest import data_root, same_bag, spark_rows

LEXICON = [("great", "polarity", 80), ("good", "polarity", 60), ("clean", "polarity", 40),
           ("bad", "polarity", -60), ("dirty", "polarity", -60), ("terrible", "polarity", -100),
           ("very", "intensifier", 13), ("not", "negator", None), ("never", "negator", None),
           ("no", "negator", None)]

# Review texts made up for this test, with the polarity the rule gives them.
CASES = [
    ("Great host, very clean flat.", 0.66, "positive"),
    ("Good location.", 0.6, "positive"),
    ("Not bad!", 0.3, "positive"),
    ("Not good.", -0.3, "negative"),
    ("Dirty room, terrible host.", -0.8, "negative"),
    ("Good bed, bad shower.", 0.0, "neutral"),
    ("We stayed two nights.", 0.0, "neutral"),
    ("", 0.0, "neutral"),
    ("   \t\n", 0.0, "neutral"),
    (None, None, None),
    ("NOT   very GOOD", -0.39, "negative"),
    ("isn't good", -0.3, "negative"),
    ("very", 0.0, "neutral"),
    ("Très bon, not clean", -0.2, "negative"),
    ("good’s", 0.6, "positive"),
    ("terrible terrible terrible great", -0.55, "negative"),
    ("never very very good", 0.78, "positive"),
]


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, weight int")


def _scored(spark, lexicon, map_limit=2000):
    texts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, text string")
    out = sentiment_polarity(texts, "text", lexicon, map_limit=map_limit) \
        .withColumn("label", sentiment_label("polarity"))
    return {r["i"]: (r["polarity"], r["label"]) for r in out.collect()}


@pytest.mark.parametrize("map_limit", [2000, 0])
def test_cases(spark, lexicon, map_limit):
    got = _scored(spark, lexicon, map_limit)
    for i, (_, polarity, label) in enumerate(CASES):
        if polarity is None:
            assert got[i] == (None, None)
        else:
            assert got[i][0] == pytest.approx(polarity, abs=1e-12)
            assert got[i][1] == label


def test_python_twin_matches_on_real_reviews(spark):
    folder = str(data_root() / "odd")
    from lodgelens.sources.tables import read_table
    reviews = read_table(spark, folder, "guest_reviews").select("review_id", "comments")
    lex = read_table(spark, folder, "sentiment_words")
    entries = {r["word"]: (r["kind"], r["weight"]) for r in lex.collect()}
    native = sentiment_polarity(reviews, "comments", lex)
    twin = apply_text_scorer(native, "comments", python_lexicon_scorer(entries), out="twin")
    diff = twin.where(~F.col("polarity").eqNullSafe(F.col("twin"))
                      & ~(F.abs(F.col("polarity") - F.col("twin")) < 1e-12))
    assert diff.count() == 0


def test_large_word_list_path_matches_map_path(spark):
    folder = str(data_root() / "odd")
    from lodgelens.sources.tables import read_table
    reviews = read_table(spark, folder, "guest_reviews").select("review_id", "comments")
    lex = read_table(spark, folder, "sentiment_words")
    by_map = sentiment_polarity(reviews, "comments", lex).withColumnRenamed("polarity", "a")
    by_join = sentiment_polarity(reviews, "comments", lex, map_limit=0).withColumnRenamed("polarity", "b")
    both = by_map.join(by_join, ["review_id", "comments"])
    assert both.count() == reviews.dropDuplicates(["review_id"]).count() or both.count() >= reviews.count()
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


@pytest.mark.parametrize("limit", [0, 3, 6])
def test_large_word_lists_score_alike_when_one_text_or_none_prevails(spark, limit):
    """Comments made up for this test: a third are NULL and a third are the same."""
    lexicon = spark.createDataFrame([("good", "polarity", 60), ("bad", "polarity", -60), ("very", "intensifier", 15), ("not", "negator", None),
                                     ("fine", "polarity", 20), ("awful", "polarity", -90), ("unused", "polarity", 10)],
                                    "word string, kind string, weight int")
    texts = [None, "Not very good, not bad.", "Fine! Very awful, it isn't fine", "", "nothing", "very very good bad good", "not unlisted good"]
    rows = [(i, texts[i % 3 if i < 200 else i % 7]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, comment string").repartition(4)
    joined = sentiment_polarity(df, "comment", lexicon, map_limit=limit)
    assert joined.columns == ["id", "comment", "polarity"]
    assert same_bag(spark_rows(joined), spark_rows(sentiment_polarity(df, "comment", lexicon)))
