"""Hospital database extracts over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric or date
column when bounds are given, so a large table is copied by many executors at
once.  The incremental filter is a typed column predicate, which Spark pushes
into the database query.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_full_extract(
    spark: SparkSession,
    url: str,
    table: str,
    source: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Copy every row of ``table`` and tag it with a literal ``datasource``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load().withColumn("datasource", F.lit(source))


def incremental_filter(df: DataFrame, column: str, since: date) -> DataFrame:
    """Rows whose ``column`` is on or after ``since`` (inclusive); NULLs are not copied."""
    return df.where(F.col(column) >= F.lit(since))


def jdbc_incremental_extract(
    spark: SparkSession,
    url: str,
    table: str,
    source: str,
    column: str,
    since: date,
    **options,
) -> DataFrame:
    """As :func:`jdbc_full_extract`, keeping rows changed on or after ``since``."""
    return incremental_filter(jdbc_full_extract(spark, url, table, source, **options), column, since)
