"""Gap-free surrogate keys 1..N in a global sort order, computed in parallel.

``row_number()`` over a window without ``PARTITION BY`` moves every row into a single task,
and ``monotonically_increasing_id()`` leaves gaps. Here the rows are range-partitioned on
the sort order (plus a random tie-breaker, so even one huge group of equal sort values,
identical copies included, is spread over many partitions), sorted within each partition
and tagged with their partition and position. The tagged rows are checkpointed to the shared checkpoint folder, so the
tags stay fixed even if tasks are retried or executors are lost. Partition sizes become a
table of at most ``partitions`` rows, whose running sums give each partition's offset;
that small table is broadcast back. Key = offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.settings import shared_dir

_PART, _POS, _TIE, _OFFSET, _SIZE = "_key_part", "_key_pos", "_key_tie", "_key_offset", "_key_size"


def with_gap_free_key(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    partitions: int | None = None,
    seed: int = 17,
    input_order_fixed: bool = False,
) -> DataFrame:
    """``df`` with a ``bigint`` column ``key`` numbering its rows 1..N in ``order``.

    ``order`` holds sort expressions such as ``F.col("a").asc_nulls_last()``. Rows tied on
    the whole order take consecutive keys in an arbitrary order. ``partitions`` sets the
    parallelism of the numbering (default: ``spark.sql.shuffle.partitions``, coalesced
    adaptively); the offset table broadcast back has at most that many rows.
    ``input_order_fixed`` says that every input task yields its rows in the same order on
    every attempt (a plain file scan does), which makes the pre-sort below unnecessary.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints go to the session's shared folder
    columns = df.columns
    full_order = [*order, F.col(_TIE).asc()]
    # The random tie-breaker is drawn over rows sorted by all their columns within each input
    # partition: a recomputed task then draws the same values for the same rows (identical
    # rows are interchangeable), so a retry after a lost executor cannot move rows between
    # ranges that were already read.
    stable = df if input_order_fixed else df.sortWithinPartitions(*columns)
    with_tie = stable.withColumn(_TIE, F.rand(seed))
    # Without an explicit count adaptive execution may coalesce neighbouring ranges, which
    # keeps partitions (and so the ordering) contiguous.
    ranged = with_tie.repartitionByRange(partitions, *full_order) if partitions else with_tie.repartitionByRange(*full_order)
    tagged = (
        ranged
        .sortWithinPartitions(*full_order)
        .withColumn(_PART, F.spark_partition_id())
        # Within one partition the generated id is (partition << 33) + row index.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return numbered.select(
        (F.col(_OFFSET) + F.col(_POS) + 1).cast("bigint").alias(key),
        *[F.col(c) for c in columns],
    )
