"""Profile of table columns: missing, blank, distinct and over-used values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField) -> Column:
    """A column's value as text, different for different values; lists and structs whole."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        return F.when(column.isNotNull(), F.to_json(F.struct(column.alias("v")), {"ignoreNullFields": "false"}))
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(column).cast("string")  # a local time can stand for two instants
    if isinstance(field.dataType, T.DoubleType):
        column = column + F.lit(0.0)  # makes -0.0 equal 0.0
    return column.cast("string")


def column_values(table: DataFrame) -> DataFrame:
    """One row per row and column: ``column_name``, ``is_text`` and ``value`` as text."""
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"), _as_text(f).alias("value"))
        for f in table.schema
    ]
    return table.select(F.inline(F.array(*cells)))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and the most frequent value of every column of ``tables``.

    Values are counted before they are compared, so a value that fills a third
    of a table is one row for each task.
    """
    spark = next(iter(tables.values())).sparkSession
    values = reduce(DataFrame.unionByName, [column_values(t).withColumn("table_name", F.lit(name)) for name, t in tables.items()])
    counted = values.groupBy("table_name", "column_name", "is_text", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    # The most rows first, then the smallest value.
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), F.when(F.col("is_text"), F.col("value")).alias("value"))))
    profile = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        top.alias("top"),
    )
    columns = spark.createDataFrame([(name, c) for name, t in tables.items() for c in t.columns], "table_name string, column_name string")
    counts = ["row_count", "null_count", "blank_count", "distinct_count"]
    return columns.join(profile, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count"),
        F.col("top.value").alias("top_value"),
    )
