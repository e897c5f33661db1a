"""Database tables through Spark's JDBC connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Replace database table ``table`` with ``df``.

    Each partition inserts its rows in batches over its own connection, so the
    write runs in parallel; ``numPartitions`` in ``options`` caps the number of
    concurrent connections.
    """
    (df.write.format("jdbc")
       .option("url", url)
       .option("dbtable", table)
       .option("batchsize", str(batch_size))
       .options(**(options or {}))
       .mode("overwrite")
       .save())


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None,
              partition_by: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Scan a whole database table.

    Without ``partition_by`` the table is read in one task. With it, the
    numeric column's range ``[lower, upper]`` is cut into ``partitions`` strides
    that are read in parallel; rows outside the range still land in the first
    or last stride, so nothing is lost. When the bounds are not given they are
    read from the table with one ``min``/``max`` query.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(options or {}))
    if partition_by is None:
        return reader.option("dbtable", table).load()
    if lower is None or upper is None:
        bounds = (reader.option("query", f"SELECT MIN({partition_by}) AS lo, "
                                        f"MAX({partition_by}) AS hi FROM {table}")
                  .load().first())
        lower = 0 if bounds is None or bounds[0] is None else int(bounds[0])
        upper = lower if bounds is None or bounds[1] is None else int(bounds[1])
    return (reader.option("dbtable", table)
            .option("partitionColumn", partition_by)
            .option("lowerBound", str(lower))
            .option("upperBound", str(max(upper, lower + 1)))
            .option("numPartitions", str(partitions))
            .load())
