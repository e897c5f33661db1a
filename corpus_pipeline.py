"""Turns raw documents into token ids for training, in five stages.

Every stage is a function of (spark, docs, data_dir) that returns the documents it
keeps; each result is written before the next stage reads it. Documents that fail the
quality rules go first, then the lines that a source repeats all over, near copies of
an earlier document and documents that hold benchmark passages; what is left is encoded.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import byte_bpe, decontamination, lines, quality, simhash
from lodgelens.llm.storage import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns that stages work on; others pass through.
COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def beside_other_columns(stage: Stage) -> Stage:
    """``stage`` with further columns kept out of its way, whatever their names.

    Only a column named like one that the stage adds to its result is replaced by it.
    """
    @functools.wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = {c: f"other column {i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        result = stage(spark, docs.withColumnsRenamed(others), data_dir) if others else stage(spark, docs, data_dir)
        replaced = [new for old, new in others.items() if old in result.columns]
        return result.drop(*replaced).withColumnsRenamed({new: old for old, new in others.items() if new not in replaced})

    return apart


@beside_other_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the limits of their language and source."""
    return quality.keep_good_texts(docs)


@beside_other_columns
def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many documents of their source repeat."""
    boilerplate = stored(lines.boilerplate_lines(docs), "boilerplate")
    cleaned = lines.drop_lines(docs, boilerplate)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, length).otherwise(
        F.col("n_chars"))).select(*docs.columns)


@beside_other_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near copies."""
    return simhash.drop_near_duplicates(docs)


@beside_other_columns
def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


@beside_other_columns
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids; ``restored`` says that decoding gives the text back."""
    coded = byte_bpe.decode_bpe(byte_bpe.encode_bpe(docs))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.withColumn("restored", F.col("decoded") == text).drop("decoded")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_documents),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
