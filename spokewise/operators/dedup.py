"""Keep one record per key: the one that ranks highest by a given ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def newest_first(date_col: str) -> list[Column]:
    """Ranking where a NULL date counts as newer than any date, then later dates win."""
    return [F.col(date_col).isNull(), F.col(date_col)]


def latest_per_key(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column]) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the row with the greatest
    ``ranking`` tuple. Remaining ties go to the greatest values of the row's columns in
    schema order, so the result is deterministic.

    This is an aggregation (``max`` of a struct), not a window. Spark runs it as a
    sort-based aggregation with a partial step on the map side before the shuffle, so a key
    holding a large share of the rows is cut down to one row per input task instead of
    being sorted whole in one reducer; both steps spill to disk when memory runs short.
    """
    columns = df.columns
    ranked = F.struct(
        *[r.alias(f"_rank{i}") for i, r in enumerate(ranking)],
        *[F.col(c) for c in columns],
    )
    winners = df.groupBy(*keys).agg(F.max(ranked).alias(_WINNER))
    return winners.select(*[F.col(f"{_WINNER}.{c}").alias(c) for c in columns])
