"""Global statistics: bounds, correlation, least squares and density grids.

Every statistic is a single global aggregate, so each task folds its rows into
a few running moments and only those partial states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row holding ``<c>_min`` and ``<c>_max`` for each column (NULLs ignored)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def column_profile(df: DataFrame, source: str) -> DataFrame:
    """Rows, NULLs, distinct values and text length of every column, in one pass.

    ``(source, field, data_rows, nulls, distinct_values, characters)``, with zeros for a
    table without rows; ``characters`` totals the code points of a text column and is NULL
    for others. Counts are exact: each task first folds equal values of a column, and long
    texts are told apart by their SHA-256, so no value crosses the network twice or whole.
    """
    def value(field) -> Column:
        text = F.col(f"`{field.name}`").cast("string")
        raw = F.encode(text, "UTF-8")
        return F.when(F.octet_length(text) < 32, raw).otherwise(F.unhex(F.sha2(raw, 256)))

    texts = {f.name for f in df.schema if f.dataType.typeName() == "string"}
    cells = F.array(*[F.struct(F.lit(i).alias("i"), value(f).alias("value"), (
        F.length(f"`{f.name}`") if f.name in texts else F.lit(None).cast("int")).alias("length"))
        for i, f in enumerate(df.schema)])
    values = df.select(F.inline(cells)).groupBy("i", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("length"))
    counts = values.groupBy("i").agg(
        F.sum("n").alias("data_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.sum("length").alias("length"))
    fields = df.sparkSession.createDataFrame(
        [(i, f.name, f.name in texts) for i, f in enumerate(df.schema)], "i int, field string, is_text boolean")
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("data_rows", "nulls", "distinct_values")]
    return fields.join(counts, "i", "left").select(
        F.lit(source).alias("source"), "field", *totals,
        F.when(F.col("is_text"), F.coalesce("length", F.lit(0))).alias("characters"))


def bounds_of(df: DataFrame, c: Column | str) -> Column:
    """``struct(lo, hi)`` of a column as a scalar subquery.

    The subquery returns exactly one row, so using it in another plan ships one
    value to the tasks instead of joining tables; Catalyst merges subqueries
    over the same plan into one.
    """
    c = _col(c)
    return df.agg(F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"))).scalar()


def pearson_column(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate column over the rows it sees.

    NULL with fewer than two rows or a constant column, instead of NaN or a
    division-by-zero error; clamped to [-1, 1] against rounding.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    # least/greatest skip NULLs, so an undefined correlation must bypass the clamp.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


#: Count and sums of two columns, their squares and their product.
MOMENTS = ("n", "x", "y", "xx", "yy", "xy")


def moment_sums(x: Column, y: Column) -> list[Column]:
    """The MOMENTS of two columns without NULLs, as aggregates.

    Those of separate rows add up, and those of rows that have changed can be taken out
    again. Values should lie around 0, so that the sums stay small.
    """
    return [F.sum(c).alias(name) for name, c in zip(MOMENTS, (F.lit(1.0), x, y, x * x, y * y, x * y))]


def correlation_of(m: dict[str, Column]) -> Column:
    """Pearson correlation from MOMENTS; NULL with fewer than two rows or a constant column."""
    spread = {c: m["n"] * m[c + c] - m[c] * m[c] for c in "xy"}
    varied = [spread[c] > 1e-12 * m["n"] * m[c + c] for c in "xy"]
    return F.when((m["n"] >= 2) & varied[0] & varied[1],
                  (m["n"] * m["xy"] - m["x"] * m["y"]) / (F.sqrt(spread["x"]) * F.sqrt(spread["y"])))


def pearson(df: DataFrame, x: str, y: str, out: str = "correlation") -> DataFrame:
    """One row: the correlation of ``x`` and ``y`` over the rows where both are non-NULL.

    Incomplete pairs are removed first, so both deviations and the covariance
    see the same rows.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(pearson_column(x, y).alias(out))


def least_squares_2(df: DataFrame, y: str, x1: str, x2: str,
                    names: tuple[str, str, str] = ("intercept", "x1", "x2"),
                    rel_tol: float = 1e-12) -> DataFrame:
    """Fit ``y = b0 + b1*x1 + b2*x2`` by ordinary least squares over complete rows.

    The fit is solved from centred second moments, one global aggregate pass.
    Every coefficient is NULL when the minimiser is not unique: fewer than three
    rows, a constant regressor, or regressors that are collinear (determinant of
    the centred moment matrix within ``rel_tol`` of zero, relative to the
    product of the variances). Returns rows ``(term, coefficient, rows)``.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    a, b, t = (F.col(x1).cast("double"), F.col(x2).cast("double"), F.col(y).cast("double"))
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("ma"), F.avg(b).alias("mb"), F.avg(t).alias("mt"),
        F.var_pop(a).alias("vaa"), F.var_pop(b).alias("vbb"),
        F.covar_pop(a, b).alias("vab"), F.covar_pop(a, t).alias("vat"),
        F.covar_pop(b, t).alias("vbt"),
    )
    det = F.col("vaa") * F.col("vbb") - F.col("vab") * F.col("vab")
    unique = ((F.col("n") >= 3) & (F.col("vaa") > 0) & (F.col("vbb") > 0)
              & (det > F.lit(rel_tol) * F.col("vaa") * F.col("vbb")))
    b1 = F.when(unique, (F.col("vat") * F.col("vbb") - F.col("vbt") * F.col("vab")) / det)
    b2 = F.when(unique, (F.col("vbt") * F.col("vaa") - F.col("vat") * F.col("vab")) / det)
    fit = m.select(F.col("n").alias("rows"), F.col("ma"), F.col("mb"), F.col("mt"),
                   b1.alias("b1"), b2.alias("b2"))
    fit = fit.withColumn("b0", F.col("mt") - F.col("b1") * F.col("ma") - F.col("b2") * F.col("mb"))
    terms = F.array(
        F.struct(F.lit(names[0]).alias("term"), F.col("b0").alias("coefficient")),
        F.struct(F.lit(names[1]).alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit(names[2]).alias("term"), F.col("b2").alias("coefficient")),
    )
    return (fit.select(F.inline(terms), F.col("rows"))
               .select("term", "coefficient", F.col("rows").cast("bigint").alias("rows")))


def grid_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """``floor((x - lo) * bins / (hi - lo))`` capped at ``bins - 1``; 0 on a constant axis."""
    raw = F.floor((x - lo) * F.lit(bins) / (hi - lo)).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Bounded-size 2-D histogram ``(x_bin, y_bin, n)`` over rows with both values.

    Replaces a scatter plot of all rows: the output has at most ``bins**2``
    rows whatever the input size. Bounds come from the same rows, as one
    scalar subquery.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    bounds = pairs.agg(F.struct(F.min(x).alias("xlo"), F.max(x).alias("xhi"),
                                F.min(y).alias("ylo"), F.max(y).alias("yhi"))).scalar()
    binned = pairs.select(
        grid_bin(F.col(x), bounds["xlo"], bounds["xhi"], bins).alias("x_bin"),
        grid_bin(F.col(y), bounds["ylo"], bounds["yhi"], bins).alias("y_bin"))
    return binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
