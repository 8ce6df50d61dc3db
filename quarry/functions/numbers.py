"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_column


def product_long(a, b) -> Column:
    """``a * b`` computed in ``bigint`` so integer inputs cannot overflow; null if either is null."""
    return as_column(a).cast("long") * as_column(b).cast("long")


def threshold_label(col, threshold, above: str = "high", otherwise: str = "low") -> Column:
    """``above`` when ``col > threshold``, else ``otherwise`` (ties, nulls and NaN included)."""
    c = as_column(col)
    return F.when((c > F.lit(threshold)) & ~F.isnan(c.cast("double")), above).otherwise(otherwise)
