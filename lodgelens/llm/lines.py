"""Boilerplate lines: lines that a large share of a host's pages repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def boilerplate_lines(pages: DataFrame, text: str = "text", host: str = "source", ratio: float = 0.01,
                      least_pages: int = 5) -> DataFrame:
    """One row per host that has boilerplate: ``host`` and ``lines``, the lines' 64-bit hashes.

    A line's share is the number of the host's pages that contain it over all its pages.
    It is boilerplate if the share exceeds ``ratio`` and it is on ``least_pages`` pages or
    more, so small hosts keep their text. Equal pages count once, so a page is not
    boilerplate because it was copied. Blank lines never are. A host has at most as
    many such lines as its average page has lines, divided by ``ratio``. A NULL host is a
    host like any other.
    """
    page = F.xxhash64(text).alias("page")
    totals = (pages.select(F.col(host).alias("_host"), page).distinct()
                   .groupBy("_host").agg(F.count("*").alias("_pages")))
    found = (pages.select(F.col(host).alias("host"), page, F.explode(F.split(text, "\n")).alias("line"))
                  .where(F.col("line").rlike(r"[^ \t-\r]"))
                  .select("host", "page", F.xxhash64("line").alias("line")).distinct()
                  .groupBy("host", "line").agg(F.count("*").alias("pages"))
                  .where(F.col("pages") >= least_pages))
    return (found.join(totals, F.col("host").eqNullSafe(F.col("_host")))
                 .where(F.col("pages") > ratio * F.col("_pages"))
                 .groupBy("host").agg(F.collect_set("line").alias("lines")))


def drop_lines(pages: DataFrame, boilerplate: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Remove each host's boilerplate lines from its pages and add ``n_dropped_lines`` (long).

    The other lines keep their order and line breaks. A NULL text stays NULL with no
    dropped lines; a text of boilerplate only becomes empty. A column named
    ``n_dropped_lines`` is replaced, all others are kept.
    """
    known = boilerplate.select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_lines", F.xxhash64(line)))
    joined = (pages.join(known, F.col(host).eqNullSafe(F.col("_host")), "left")
                   .withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept)))
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long")
    return (joined.withColumn("n_dropped_lines", F.when(F.col("_kept").isNull(), 0).otherwise(dropped).cast("long"))
                  .withColumn(text, F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")))
                  .drop("_host", "_lines", "_kept"))
