"""Column profiles: position, type, NULL count and exact distinct count of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: ``column_name``, ``position``, ``data_type``, ``null_count``, ``distinct_count``.

    Every column is counted by a scan of its own, which reads only that column from a columnar
    source. Its values are counted per value first, in every task before the shuffle, so neither a
    frequent value nor a wide table makes the profile expensive.
    """
    return reduce(DataFrame.unionByName, [_profile(df, i, field) for i, field in enumerate(df.schema.fields, 1)]).orderBy("position")


def _profile(df: DataFrame, position: int, field) -> DataFrame:
    values = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
    return values.agg(nulls.alias("null_count"), F.count("value").alias("distinct_count")).select(
        F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"), "null_count", "distinct_count",
    )
