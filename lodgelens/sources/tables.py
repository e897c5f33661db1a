"""Explicit schemas of the raw inputs and a reader for a data folder.

A data folder holds one dataset per table, named ``<table>.parquet`` or, as
tab-separated text with a header row, ``<table>.tsv``; ``<table>.lines.tsv`` is
text written by :func:`~lodgelens.sources.files.export_tsv`.
Reading with an explicit schema skips inference and pins the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from lodgelens.sources.files import read_export, read_tsv

LISTINGS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("summary", StringType()),
    StructField("space", StringType()),
    StructField("description", StringType()),
    StructField("host_id", LongType()),
    StructField("host_about", StringType()),
    StructField("host_response_time", StringType()),
    StructField("host_response_rate", StringType()),
    StructField("host_is_superhost", StringType()),
    StructField("street", StringType()),
    StructField("neighbourhood", StringType()),
    StructField("market", StringType()),
    StructField("country", StringType()),
    StructField("property_type", StringType()),
    StructField("room_type", StringType()),
    StructField("accommodates", IntegerType()),
    StructField("price", StringType()),
    StructField("review_scores_rating", IntegerType()),
    StructField("last_scraped", DateType()),
])

CALENDAR_SCHEMA = StructType([
    StructField("listing_id", LongType()),
    StructField("date", DateType()),
    StructField("available", StringType()),
    StructField("price", StringType()),
    StructField("scraped_at", TimestampType()),
])

REVIEWS_SCHEMA = StructType([
    StructField("review_id", LongType()),
    StructField("listing_id", LongType()),
    StructField("date", DateType()),
    StructField("reviewer_id", LongType()),
    StructField("reviewer_name", StringType()),
    StructField("comments", StringType()),
])

LEXICON_SCHEMA = StructType([
    StructField("word", StringType()),
    StructField("kind", StringType()),
    StructField("weight", IntegerType()),
])

SCRAPES_SCHEMA = StructType([
    StructField("listing_id", LongType()),
    StructField("scraped_at", TimestampType()),
    StructField("host_response_time", StringType()),
    StructField("host_response_rate", StringType()),
])

LANGUAGE_WORDS_SCHEMA = StructType([
    StructField("word", StringType()),
    StructField("language", StringType()),
])

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "calendar_days": CALENDAR_SCHEMA,
    "guest_reviews": REVIEWS_SCHEMA,
    "sentiment_words": LEXICON_SCHEMA,
    "listing_scrapes": SCRAPES_SCHEMA,
    "language_words": LANGUAGE_WORDS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its explicit schema when known.

    Tab-separated text is read where there is no Parquet dataset. Quoted fields of
    ``<table>.tsv`` may hold newlines, so each of its files is read in one task;
    exports have a line per row and split into many tasks.
    """
    folder, schema = data_dir.rstrip("/"), SCHEMAS.get(name)

    def exists(path: str) -> bool:
        file = spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)

    if not exists(f"{folder}/{name}.parquet"):
        if schema is not None and exists(f"{folder}/{name}.lines.tsv"):
            return read_export(spark, f"{folder}/{name}.lines.tsv", schema)
        if exists(f"{folder}/{name}.tsv"):
            return read_tsv(spark, f"{folder}/{name}.tsv", schema, multiline=True)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
