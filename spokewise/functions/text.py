"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a NULL part counts as empty (the space stays)."""
    return F.concat_ws("", first, F.lit(" "), last)
