"""Min-max scaling and ML vector helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.stats import bounds_of


def min_max_column(c: Column | str, bounds: Column) -> Column:
    """``(x - lo) / (hi - lo)``; 0.5 when ``hi == lo``; NULL for a NULL value."""
    x = F.col(c) if isinstance(c, str) else c
    lo, hi = bounds["lo"], bounds["hi"]
    scaled = (x - lo).cast("double") / (hi - lo).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(hi == lo, F.lit(0.5)).otherwise(scaled)


def min_max_scale(df: DataFrame, c: str, out: str, fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``c`` rescaled to [0, 1] with bounds fitted on ``fit_on`` (default ``df``).

    The fit is a global min/max, shipped to the tasks as one scalar subquery,
    so there is no join and no single-task window. NULL values are ignored by
    the fit and stay NULL. With no rows there is nothing to scale.
    """
    bounds = bounds_of(fit_on if fit_on is not None else df, c)
    return df.withColumn(out, min_max_column(c, bounds))


def assemble_vector(df: DataFrame, cols: list[str], out: str) -> DataFrame:
    """Pack numeric columns into an ML vector column (rows with NULL are an error)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def vector_element(c: Column | str, i: int = 0) -> Column:
    """Element ``i`` of an ML vector as a double, without a Python UDF."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(c) if isinstance(c, str) else c)[i]
