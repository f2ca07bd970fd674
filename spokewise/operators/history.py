"""Version histories: validity ranges from start dates, and matching events to the
version valid on their date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_end(key: Column, start: Column, tiebreak: Sequence[Column] = ()) -> Column:
    """End date of each version: the next version's start minus one day, among rows with
    the same ``key`` ordered by ``start`` ascending with NULL starts last. NULL for the
    last version and when the next start is NULL."""
    order = [start.asc_nulls_last(), *[t.asc_nulls_last() for t in tiebreak]]
    return F.date_sub(F.lead(start).over(Window.partitionBy(key).orderBy(*order)), 1)


def version_valid_on(
    events: DataFrame,
    versions: DataFrame,
    event_key: str,
    event_date: str,
    version_key: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left join each event to every version of its key whose range holds the event date.

    A version is valid on day d when ``start <= d`` and its end is NULL or ``>= d``.
    Events with no valid version (or a NULL key or date) stay once with NULL version
    columns. The join is an equi-join on the key with a range condition, so Spark can
    broadcast a small version table or sort-merge a large one; skewed keys are split by
    adaptive execution.
    """
    cond = (
        (events[event_key] == versions[version_key])
        & (versions[start] <= events[event_date])
        & (versions[end].isNull() | (versions[end] >= events[event_date]))
    )
    return events.join(versions, cond, "left")
