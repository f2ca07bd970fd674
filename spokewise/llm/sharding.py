"""Reproducible shuffle of a table into shards of equal row counts.

All rows are numbered without gaps by id, and a Feistel network permutes those numbers. The network
works on a power of four; a number that leaves the table's range is sent through it again until it is
back inside (cycle walking), so the result is a permutation of exactly the table's rows. Position in
the permutation gives shard and slot: the shuffle needs no random state, its result depends only on
the rows and the seed, and :func:`row_at` finds the row of any slot without reading a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.keys import with_gap_free_key

ROUNDS = 6
_ROW = "_row_number"


def _round_keys(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)


def _mixed(half: np.ndarray, key: np.uint64) -> np.ndarray:
    """A well-spread 64-bit hash of each half under a round key; products wrap around."""
    value = (half + key) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _walk(numbers: np.ndarray, rows: int, seed: int, backwards: bool) -> np.ndarray:
    half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(seed)
    out = numbers.astype(np.uint64)
    moving = np.arange(len(out))
    while len(moving):
        left, right = out[moving] >> half, out[moving] & mask
        for key in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        out[moving] = left << half | right
        moving = moving[out[moving] >= rows]
    return out.astype(np.int64)


def permuted(numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Positions of row numbers (0 to ``rows`` - 1) in the shuffled order."""
    return _walk(numbers, rows, seed, backwards=False)


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int = 0) -> int:
    """Number of the row that is stored at a slot of a shard."""
    position = slot * shards + shard
    if not (0 <= shard < shards and 0 <= slot and position < rows):
        raise IndexError(f"shard {shard} has no slot {slot}")
    return int(_walk(np.array([position]), rows, seed, backwards=True)[0])


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``documents`` with ``row_number`` (from 0), ``shard`` and ``slot`` (from 0, without gaps).

    Shards differ by at most one row. Rows are numbered by ``doc_id`` (null last), then by their
    other columns in order, so neither file layout nor cluster size changes the result; identical
    rows are interchangeable. Columns of those three names in ``documents`` are replaced. An empty
    table stays empty; with fewer rows than shards the last shards are empty.
    """
    kept = documents.drop("row_number", "shard", "slot")
    others = [name for name in kept.columns if name != "doc_id"]
    order = [F.col(f"`{name}`").asc_nulls_last() for name in ("doc_id", *others)]
    numbered = with_gap_free_key(kept, order, _ROW)
    rows = numbered.count()

    @F.pandas_udf("bigint")
    def position(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(permuted(batch.to_numpy() - 1, rows, seed))

    placed = numbered.withColumn("_position", position(_ROW))
    return placed.select(
        *(F.col(f"`{name}`") for name in kept.columns),
        (F.col(_ROW) - 1).alias("row_number"),
        (F.col("_position") % shards).cast("int").alias("shard"),
        F.expr(f"_position div {shards}").alias("slot"),
    )


def write_shards(documents: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Store the shuffled table under ``path``, one folder ``shard=<number>`` each, in order of slots.

    A shard is dealt over tasks by ranges of slots, so its size isn't bounded by one task's memory.
    """
    placed = assign_shards(documents, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
