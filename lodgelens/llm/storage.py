"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelens.session import run_folder


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new shared folder and return a DataFrame that reads it.

    The result has no lineage: a lost executor costs a re-read, and several uses
    do not compute ``df`` again.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
