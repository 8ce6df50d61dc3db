"""Row filters.  A null predicate drops the row, as in SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_column


def strictly_between(col, low, high) -> Column:
    """``low < col < high``: both ends excluded (``between`` would include them)."""
    c = as_column(col)
    return (c > _lit(low)) & (c < _lit(high))


def _lit(v):
    return v if isinstance(v, Column) else F.lit(v)
