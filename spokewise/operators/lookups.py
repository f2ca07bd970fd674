"""Looking up ids of a large table from a much larger one without moving the larger one's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of up to this many rows of ids (64 ids each) is sent to every executor: at most some 100 MB.
MOST_BROADCAST = 2_000_000


def id_blocks(rows: DataFrame, key: str) -> DataFrame:
    """The values of the ``bigint`` column ``key``, those that differ in their last six bits only in one row.

    ``_held`` has a bit for every value that occurs; ``_repeated`` says how often, for values that
    occur more than once.
    """
    last_bits = F.col(key).bitwiseAND(F.lit(63)).cast("int")
    counted = rows.where(F.col(key).isNotNull()).groupBy(F.col(key)).agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    repeated = F.collect_list(F.when(F.col("_rows") > 1, F.struct(last_bits.alias("bit"), "_rows")))
    return counted.groupBy(F.shiftright(key, 6).alias("_block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), last_bits)).alias("_held"), repeated.alias("_repeats")
    ).select("_block", "_held", F.when(F.size("_repeats") > 0, F.map_from_entries("_repeats")).alias("_repeated"))


def with_matched_id(rows: DataFrame, column: str, others: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` left-joined to ``others`` on ``column == key``, with ``key`` as ``name`` and nothing else of ``others``.

    A row comes once per matching row of ``others``, and once with NULL if there is none. Only whether
    and how often an id occurs is looked up. That is small enough to be sent to all tasks for ids that
    lie close together, even many millions of them; for widely scattered ones Spark chooses the join.
    """
    blocks = id_blocks(others, key)
    if blocks.count() <= MOST_BROADCAST:
        blocks = F.broadcast(blocks)
    last_bits = F.col(column).bitwiseAND(F.lit(63)).cast("int")
    held = F.getbit("_held", last_bits) == 1
    times = F.coalesce(F.try_element_at("_repeated", last_bits), F.lit(1))
    joined = rows.join(blocks, F.shiftright(column, 6) == F.col("_block"), "left")
    return joined.withColumn(name, F.explode(F.array_repeat(F.when(held, F.col(column)), times))).drop("_block", "_held", "_repeated")
