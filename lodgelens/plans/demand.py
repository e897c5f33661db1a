"""Demand for coming nights: how likely each is to be taken."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_flag

#: Nights' worth of the overall taken share that every listing's own share starts from.
PRIOR_NIGHTS = 5.0

WEEKDAYS = [f"weekday_{day}" for day in range(2, 8)]
DEMAND_FEATURES = ["listing_log_odds", "season_sin", "season_cos", "entire_home", "private_room", "superhost",
                   "accommodates", *WEEKDAYS]


def demand_history(latest: DataFrame) -> DataFrame:
    """Taken and offered nights per listing, month of the year and weekday.

    ``latest`` is the current calendar up to the day that is to be learned from. At most
    84 rows a listing remain, however many nights it has.
    """
    return latest.groupBy("listing_id", F.month("date").alias("month"), F.dayofweek("date").alias("weekday")).agg(
        F.count_if(~F.col("available")).alias("taken"), F.count(F.lit(1)).alias("nights"))


def _log_odds(taken: Column, nights: Column, share: float) -> Column:
    """Log odds of a taken share that leans towards ``share``, the more so the fewer nights there are."""
    likely = (taken + PRIOR_NIGHTS * share) / (nights + PRIOR_NIGHTS)
    return F.log(likely / (1 - likely))


def _with_features(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the model's features to rows of (listing_id, month, weekday, listing_log_odds); ``listings`` are raw."""
    kinds = listings.select(
        F.col("id").alias("listing_id"), (F.col("room_type") == "Entire home/apt").cast("double").alias("entire_home"),
        (F.col("room_type") == "Private room").cast("double").alias("private_room"),
        parse_flag("host_is_superhost").cast("double").alias("superhost"), F.col("accommodates").cast("double").alias("accommodates"))
    angle = F.col("month") * (math.pi / 6)
    return (rows.join(kinds, "listing_id", "left")
                .withColumns({"season_sin": F.sin(angle), "season_cos": F.cos(angle)})
                .withColumns({name: (F.col("weekday") == int(name[-1])).cast("double") for name in WEEKDAYS})
                .na.fill(0.0, DEMAND_FEATURES))


def fit_demand(history: DataFrame, listings: DataFrame, share: float) -> PipelineModel:
    """Fit a logistic regression of taken nights on listing, season and weekday.

    A listing's own share counts without the nights that are being explained; with them, the
    model would trust it too much. ``share`` is the taken share of the whole history.
    """
    whole = history.groupBy("listing_id").agg(F.sum("taken").alias("all_taken"), F.sum("nights").alias("all_nights"))
    others = _log_odds(F.col("all_taken") - F.col("taken"), F.col("all_nights") - F.col("nights"), share)
    cells = _with_features(history.join(whole, "listing_id").withColumn("listing_log_odds", others), listings)
    outcomes = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("taken").cast("double").alias("weight")),
                                F.struct(F.lit(0.0).alias("label"), (F.col("nights") - F.col("taken")).cast("double").alias("weight"))))
    return Pipeline(stages=[
        VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4),
    ]).fit(cells.select(*DEMAND_FEATURES, outcomes).where("weight > 0"))


def night_demand(coming: DataFrame, history: DataFrame, listings: DataFrame) -> DataFrame:
    """``(listing_id, date, probability)``: the chance that each coming night is taken.

    ``coming`` needs only listing_id and date, ``history`` comes from ``demand_history`` and
    ``listings`` are raw. Nights of listings without any history, or
    missing from ``listings``, are judged by the overall share, season and weekday. If
    nothing varies in the history (no nights, or all taken, or none), every night gets the
    overall share, or one half without nights.
    """
    taken, nights = history.agg(F.sum("taken"), F.sum("nights")).first()
    if not nights or taken in (0, nights):
        return coming.select("listing_id", "date", F.lit(taken / nights if nights else 0.5).alias("probability"))
    share = taken / nights
    known = history.groupBy("listing_id").agg(
        _log_odds(F.sum("taken"), F.sum("nights"), share).alias("listing_log_odds"))
    rows = (coming.select("listing_id", "date", F.month("date").alias("month"), F.dayofweek("date").alias("weekday"))
                  .join(known, "listing_id", "left").na.fill(math.log(share / (1 - share)), ["listing_log_odds"]))
    scored = fit_demand(history, listings, share).transform(_with_features(rows, listings))
    return scored.select("listing_id", "date", vector_to_array("probability")[1].alias("probability"))
