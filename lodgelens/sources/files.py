"""Delimited-text input and output, and Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# How exports keep a row on one line; "\\" comes first in writing and last in reading.
LINE_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")]
EXPORT_FORMAT = {"header": True, "sep": "\t", "escape": '"', "nullValue": "\\N", "quoteAll": True,
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read tab-separated text with a header row.

    With ``schema`` the file is read once and typed as given; without, types
    are inferred, which costs an extra pass over the data. ``multiline=True``
    lets a quoted field hold newlines (quotes escaped by doubling), at the cost
    of reading each file in one task.
    """
    reader = spark.read.option("header", True).option("sep", "\t")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def export_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of tab-separated files with a header line, one line per row.

    :func:`read_export` gives back every value as it was. A NULL is ``\\N``; line
    ends, backslashes and NUL characters within text become ``\\n``, ``\\r``, ``\\s`` and ``\\0``,
    so that large files can be read in many tasks.
    """
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            text = F.col(f"`{field.name}`")
            for plain, escaped in LINE_ESCAPES:
                text = F.replace(text, F.lit(plain), F.lit(escaped))
            df = df.withColumn(field.name, text)
    df.write.options(**EXPORT_FORMAT).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`export_tsv` wrote. A value that isn't of its column's type is an error."""
    df = spark.read.schema(schema).options(**EXPORT_FORMAT, mode="FAILFAST").csv(path)
    for field in schema:
        if isinstance(field.dataType, StringType):
            text = F.col(f"`{field.name}`")
            for plain, escaped in reversed(LINE_ESCAPES):
                text = F.replace(text, F.lit(escaped), F.lit(plain))
            df = df.withColumn(field.name, text)
    return df


def write_parquet(df: DataFrame, path: str, max_files: int | None = None,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Snappy Parquet at ``path``.

    ``max_files`` caps the number of output files with ``coalesce``, which
    merges partitions without a shuffle. Callers that replace a table write a
    new version folder through :class:`~lodgelens.sources.store.TableStore`
    rather than overwriting in place.
    """
    out = df.coalesce(max_files) if max_files else df
    out.write.mode(mode).option("compression", "snappy").parquet(path)
