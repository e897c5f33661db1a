"""Readers, vector helpers, count helpers and the shape of the main plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.operators import (
    assemble_vector, count_non_null, count_rows, count_where, drop_columns, join_on, join_using,
    select_columns, vector_element,
)
from lodgelens.plans.calendar import listing_price_history
from lodgelens.plans.cleaning import quarantined_rows
from lodgelens.sources import publish_results, read_tsv
from lodgelens.sources.store import TableStore
from lodgelens.sources.tables import read_table
from tests.conftest import data_root, same_bag, spark_rows


def test_tsv_quoted_newline(spark, tmp_path):
    path = tmp_path / "listings.tsv"
    # A made-up two-row file whose second row holds a quoted newline.
    path.write_text('id\tname\n1\tplain\n2\t"two\nlines"\n', encoding="utf-8")
    split = read_tsv(spark, str(path))
    assert split.count() == 3 and dict(split.dtypes)["id"] == "string"
    whole = read_tsv(spark, str(path), multiline=True)
    assert whole.count() == 2 and dict(whole.dtypes)["id"] == "int"
    assert whole.where("id = 2").first()["name"] == "two\nlines"


def test_vector_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, a double, b double")
    v = assemble_vector(df, ["a", "b"], "v")
    assert v.select(vector_element("v", 1).alias("x")).first()["x"] == 3.0


def test_relational_helpers(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "id int, c string")
    right = spark.createDataFrame([(1, 10), (2, 20)], "listing_id int, v int")
    assert sorted(spark_rows(count_rows(left, ["id"]))) == [(1, 1), (2, 2)]
    assert sorted(spark_rows(count_non_null(left, ["id"], "c"))) == [(1, 1), (2, 1)]
    assert sorted(spark_rows(count_where(left, ["id"], F.col("c") == "zzz"))) == [(1, 0), (2, 0)]
    assert join_on(left, right, "id", "listing_id").columns == ["id", "c", "v"]
    assert join_using(left, right.withColumnRenamed("listing_id", "id"), "id").count() == 3
    assert drop_columns(left, "c", "missing").columns == ["id"]
    assert select_columns(left, "id", label="c").columns == ["id", "label"]


def test_publish_results_to_a_store(spark, scratch):
    store = TableStore(spark, scratch)
    publish_results({"a": spark.range(3), "b": spark.range(2)}, store)
    assert store.read("a").count() == 3 and store.read("b").count() == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_plans_stay_in_the_jvm(spark, scratch):
    folder = str(data_root() / "sf0.01")
    for df in (jobs.budget_results_reference_rate(spark, folder), jobs.review_rate(spark, folder),
               jobs.turnover_response_correlation(spark, folder)):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_winners_use_a_partial_group_limit(spark):
    folder = str(data_root() / "sf0.01")
    assert "WindowGroupLimit" in _plan(jobs.street_budget_top3(spark, folder))


def test_no_sort_under_a_correlation_and_no_join_in_the_quarantine(spark):
    folder = str(data_root() / "sf0.01")
    logical = jobs.turnover_response_correlation(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in logical
    assert "Join" not in _plan(quarantined_rows(jobs.raw_listings(spark, folder)))


def test_tab_separated_tables_give_the_same_results(spark, scratch):
    folder = str(data_root() / "odd")
    for name in ("listings", "calendar_days", "guest_reviews", "sentiment_words"):
        (read_table(spark, folder, name).coalesce(2).write.option("header", True).option("sep", "\t")
            .option("escape", '"').option("quoteAll", True).option("nullValue", None)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{scratch}/{name}.tsv"))
    for job in (jobs.full_refresh, jobs.budget_results, jobs.listing_price_history, jobs.turnover_response):
        assert same_bag(spark_rows(job(spark, scratch)), spark_rows(job(spark, folder)))


def test_price_history_by_hand(spark):
    # Scrapes of one night and of another, made up for this test; the first row comes twice.
    rows = [(1, "2023-05-01", "$90.00", "2023-01-01 00:00:00"), (1, "2023-05-01", "$90.00", "2023-01-01 00:00:00"),
            (1, "2023-05-01", "$70.00", "2023-03-01 00:00:00"), (1, "2023-05-01", None, "2023-02-01 00:00:00"),
            (1, "2023-05-01", "$75.00", "2023-04-01 00:00:00"), (2, "2023-05-01", None, "2023-01-01 00:00:00")]
    calendar = spark.createDataFrame(rows, "listing_id long, date string, price string, scraped_at string")
    got = {r["listing_id"]: (r["prices"], r["changes"], r["total_change"])
           for r in listing_price_history(calendar).collect()}
    assert got == {1: ([9000, None, 7000, 7500], 2, 2500), 2: ([None], 0, 0)}
