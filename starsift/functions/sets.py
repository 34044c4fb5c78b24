"""Array (set) helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_set(c: str | Column) -> Column:
    """Distinct non-NULL values of a group as an ascending array."""
    return F.array_sort(F.collect_set(c))
