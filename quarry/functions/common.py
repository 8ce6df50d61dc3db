"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a :class:`Column`."""
    return col if isinstance(col, Column) else F.col(col)


def regex_escape(sep: str) -> str:
    """Escape a literal separator for ``split``, which takes a regular expression."""
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)
