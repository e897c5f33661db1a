"""Demand for coming nights: better than the overall share, and blind to what it predicts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.plans import calendar, demand
from tests.conftest import data_root

START = "2024-01-01"


def test_held_out_nights_are_predicted_better_than_by_the_overall_share(spark):
    folder = str(data_root() / "sf0.1")
    latest = calendar.calendar_latest(jobs.raw_calendar(spark, folder)).withColumn("taken", (~F.col("available")).cast("int"))
    overall = latest.where(F.col("date") < START).agg(F.avg("taken")).first()[0]
    coming = latest.where(F.col("date") >= START)
    scored = jobs.night_demand(spark, folder).join(coming, ["listing_id", "date"])
    n, missing, error, base = scored.agg(
        F.count("*"), F.count_if(~F.coalesce(F.col("probability").between(0, 1), F.lit(False))),
        F.avg((F.col("probability") - F.col("taken")) ** 2), F.avg((F.lit(overall) - F.col("taken")) ** 2)).first()
    assert n == coming.count() and missing == 0
    assert error <= 0.9 * base


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame([(1, "Private room", "t", 2), (2, None, None, None)],
                                 "id long, room_type string, host_is_superhost string, accommodates int")


def nights(spark, taken):
    """Made-up nights: listing 1 is taken on Saturdays, listing 2 always, if ``taken`` is None."""
    first = datetime.date(2023, 1, 1)
    days = [first + datetime.timedelta(i) for i in range(140)]
    rows = [(i, d, not (taken if taken is not None else i == 2 or d.weekday() == 5)) for i in (1, 2) for d in days]
    return spark.createDataFrame(rows, "listing_id long, date date, available boolean")


def test_listing_and_weekday_count_and_unknown_listings_get_a_probability(spark, listings):
    history = demand.demand_history(nights(spark, None))
    saturday, monday = datetime.date(2023, 6, 3), datetime.date(2023, 6, 5)
    coming = spark.createDataFrame([(i, d) for i in (1, 2, 3) for d in (saturday, monday)], "listing_id long, date date")
    found = {(r[0], r[1]): r[2] for r in demand.night_demand(coming, history, listings).collect()}
    assert len(found) == 6 and all(0 <= p <= 1 for p in found.values())
    assert found[1, saturday] > found[1, monday] and found[2, monday] > found[3, monday] > found[1, monday]


@pytest.mark.parametrize("taken, expected", [(True, 1.0), (False, 0.0)])
def test_history_without_variation(spark, listings, taken, expected):
    history = demand.demand_history(nights(spark, taken))
    coming = spark.createDataFrame([(1, datetime.date(2024, 1, 1))], "listing_id long, date date")
    assert demand.night_demand(coming, history, listings).first()["probability"] == expected
    assert demand.night_demand(coming, history.limit(0), listings).first()["probability"] == 0.5
