"""Distinct counts per group over tables of any size, in tasks of bounded memory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task compares; its hash table then stays under a few hundred MB.
ROWS_PER_TASK = 1_000_000
# A group with more than this part of a task's rows is spread over several tasks.
LARGE_GROUP = 0.25


def with_distinct_counts(
    rows: DataFrame, key: str, distinct: Mapping[str, str], totals: Mapping[str, Column], row_count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """One row per ``key`` (NULL is a group too): how many distinct values each column of ``distinct`` has,
    and ``totals``.

    ``distinct`` maps result names to columns, whose NULLs aren't counted. ``totals`` holds sums, minima
    and maxima by result name. Spark's own plan for several distinct counts collects the values that a
    task has read before any are sent on, so its memory follows the size of the files. Here rows go
    straight to one of many tasks, whose number follows ``row_count``: those of a group to the same task,
    once for all its figures, and those of the few very large groups to many tasks by their values.
    """
    tasks = row_count // rows_per_task + 1
    large = large_groups(rows, key, rows_per_task) if tasks > 1 else []
    is_large = F.coalesce(F.col(key).isin([value for value in large if value is not None]), F.lit(None in large))
    sent = rows.where(~is_large).repartition(tasks, key)
    counts = [F.size(F.collect_set(column)).cast("bigint").alias(name) for name, column in distinct.items()]
    whole = sent.groupBy(key).agg(*counts, *(total.alias(name) for name, total in totals.items()))
    return whole.unionByName(_spread(rows.where(is_large), key, distinct, totals, tasks)) if large else whole


def large_groups(rows: DataFrame, key: str, rows_per_task: int) -> list:
    """Values of ``key`` that hold a good part of a task's rows or more, judged by some 200 rows per task.

    They only decide which task counts what, so a group that is judged wrongly is still counted right.
    """
    part = min(1.0, 200 / rows_per_task)
    seen = rows.select(key).sample(part, seed=17).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [row[0] for row in seen.where(F.col("_rows") > LARGE_GROUP * part * rows_per_task).collect()]


def _spread(rows: DataFrame, key: str, distinct: Mapping[str, str], totals: Mapping[str, Column], tasks: int) -> DataFrame:
    """The same figures with the values of each group dealt over all tasks."""
    parts = [rows.groupBy(key).agg(*(total.alias(name) for name, total in totals.items()))]
    for name, column in distinct.items():
        values = rows.where(F.col(column).isNotNull()).select(key, column).repartition(tasks, key, column).distinct()
        parts.append(values.groupBy(key).agg(F.count(F.lit(1)).alias(name)))
    # The parts have one row per key each, so any aggregate that skips NULLs puts them together.
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(key)
    counts = [F.coalesce(F.max(name), F.lit(0).cast("bigint")).alias(name) for name in distinct]
    return merged.agg(*counts, *(F.max(name).alias(name) for name in totals))
