"""Exports keep every value, and profiles count them exactly. All texts are made up for these tests."""

from __future__ import annotations

import datetime

from lodgelens import jobs
from lodgelens.operators import column_profile
from lodgelens.sources import TableStore, export_tsv, read_export, read_table
from tests.conftest import data_root, same_bag, spark_rows

TEXTS = [None, "", " ", " padded ", "tab\there", "line\nend", "dos\r\nend", "\r", 'a "quoted" word', '"', '""', "\\", "\\n", "\\s\\\\n", "\\N",
         "null", "#note", ",;'", "été 日本語 🙂  ", "\x00nul\x00", "ends with \\", "-", "x" * 100_000]


def test_values_come_back_as_they_were(spark, scratch):
    at = datetime.datetime(2023, 3, 5, 1, 2, 3, 456789)
    rows = [(i, t, TEXTS[-i], at, at.date()) for i, t in enumerate(TEXTS)] * 2 + [(None,) * 5]
    df = spark.createDataFrame(rows, "n long, text string, second string, at timestamp, day date")
    for name, part in {"all": df, "none": df.limit(0), "one": df.select("text")}.items():
        export_tsv(part.repartition(3), f"{scratch}/{name}")
        assert same_bag(spark_rows(read_export(spark, f"{scratch}/{name}", part.schema)), spark_rows(part)), name
    assert read_export(spark, f"{scratch}/all", df.schema).select("second").where("second = ''").count() == 2


def test_profile_counts_exactly(spark):
    long = "word " * 20
    df = spark.createDataFrame([(1, "é🙂", None), (1, None, None), (2, "", None), (None, long, None), (3, long + ".", None),
                                (3, "É🙂", None)], "n long, `a text` string, empty string").repartition(3)
    assert sorted(spark_rows(column_profile(df, "t"))) == [
        ("t", "a text", 6, 1, 5, 205), ("t", "empty", 6, 6, 0, 0), ("t", "n", 6, 1, 3, None)]
    assert sorted(spark_rows(column_profile(df.limit(0), "t"))) == [
        ("t", "a text", 0, 0, 0, 0), ("t", "empty", 0, 0, 0, 0), ("t", "n", 0, 0, 0, None)]


def test_jobs_run_on_exports_as_on_the_tables(spark, scratch):
    folder, store = str(data_root() / "odd"), TableStore(spark, f"{scratch}/store")
    for name in ("listings", "calendar_days", "guest_reviews"):
        export_tsv(read_table(spark, folder, name), f"{scratch}/{name}.lines.tsv")
    profile = {(r["source"], r["field"]): r for r in jobs.ingest(spark, scratch, store).collect()}
    assert len(profile) == 20 + 5 + 6
    reviews = read_table(spark, folder, "guest_reviews").toPandas()
    found = profile["guest_reviews", "comments"]
    assert (found["data_rows"], found["nulls"], found["distinct_values"], found["characters"]) == (
        len(reviews), reviews.comments.isna().sum(), reviews.comments.nunique(), reviews.comments.dropna().map(len).sum())
    for name, job in {"listing": jobs.stage_listings, "calendar": jobs.stage_calendar, "reviews": jobs.stage_reviews}.items():
        assert same_bag(spark_rows(store.read(name)), spark_rows(job(spark, folder, TableStore(spark, f"{scratch}/plain"))))
