"""A distributed model of guest rating, used to flag under-performing hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Listing features fed to the model, all numeric after filling gaps.
MODEL_FEATURES = [
    "response_score", "has_response_score", "review_rate", "has_reviews", "lux_price",
    "booking_score", "has_calendar", "superhost", "accommodates", "entire_home", "private_room",
]


def model_frame(listings: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One row per cleaned listing: id, host, label (rating, may be NULL) and the model features.

    Missing parts are filled with neutral values and flagged by indicator
    columns, so every listing can be scored.
    """
    base = listings.select("id", "host_id", "review_scores_rating",
                           F.coalesce(F.col("host_is_superhost"), F.lit(False)).cast("double").alias("superhost"),
                           F.coalesce(F.col("accommodates"), F.lit(0)).cast("double").alias("accommodates"),
                           (F.col("room_type") == "Entire home/apt").cast("double").alias("entire_home"),
                           (F.col("room_type") == "Private room").cast("double").alias("private_room"))
    scores = scorecard.select(
        "id",
        F.coalesce("response_score", F.lit(0)).cast("double").alias("response_score"),
        F.col("response_score").isNotNull().cast("double").alias("has_response_score"),
        F.coalesce("review_rate", F.lit(0.0)).alias("review_rate"),
        F.col("review_rate").isNotNull().cast("double").alias("has_reviews"),
        F.coalesce("lux_price", F.lit(0.5)).alias("lux_price"),
        F.coalesce("booking_score", F.lit(0.0)).alias("booking_score"),
        F.col("booking_score").isNotNull().cast("double").alias("has_calendar"))
    return base.join(scores, "id").na.fill(0.0, ["entire_home", "private_room"])


def fit_rating_model(frame: DataFrame, reg_param: float = 0.01):
    """Fit a linear model of rating on the features (rows with a rating only).

    ``LinearRegression`` runs as distributed aggregations of the feature
    moments, so training scales with the number of listings.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    model = LinearRegression(featuresCol="_features", labelCol="review_scores_rating",
                             predictionCol="predicted_rating", regParam=reg_param,
                             elasticNetParam=0.0, solver="normal")
    train = frame.where(F.col("review_scores_rating").isNotNull())
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def rating_prediction(frame: DataFrame, model=None, flag_below: float = 1.0) -> DataFrame:
    """Predicted rating for every listing, its residual, and under-performance flags.

    A listing under-performs when its rating is more than ``flag_below``
    residual standard deviations below its prediction; a host when the mean
    residual of its rated listings is. Residual statistics are global
    aggregates shipped to the tasks as scalar subqueries.
    """
    model = model or fit_rating_model(frame)
    scored = model.transform(frame).select(
        "id", "host_id", "review_scores_rating", "predicted_rating",
        (F.col("review_scores_rating") - F.col("predicted_rating")).alias("residual"))
    spread = scored.agg(F.stddev_pop("residual")).scalar()
    host = scored.groupBy("host_id").agg(F.avg("residual").alias("host_mean_residual"))
    out = scored.join(host, "host_id", "left")
    return out.select(
        "id", "host_id", "review_scores_rating", "predicted_rating", "residual",
        (F.col("residual") < -F.lit(flag_below) * spread).alias("under_performing"),
        (F.col("host_mean_residual") < -F.lit(flag_below) * spread).alias("host_under_performing"))
