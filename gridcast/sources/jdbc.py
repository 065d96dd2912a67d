"""Database tables over JDBC, for deployments that keep tables in a database.

Reads are split into parallel range queries on a numeric or date column so that
no single connection carries the whole table; writes batch their inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table, in ``num_partitions`` range slices when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Replace a table with ``df``, inserting ``batch_size`` rows per statement."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
