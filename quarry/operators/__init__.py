"""DataFrame operators: ``DataFrame -> DataFrame`` pieces that compose with ``df.transform``."""

from quarry.operators.aggregates import (
    arg_extreme_group,
    group_agg,
    group_count,
    keyed,
    metrics_table,
)
from quarry.operators.filters import strictly_between
from quarry.operators.joins import attach_column
from quarry.operators.ranking import argmax_row, bottom_k, head_rows, order_nulls_last, sort_nulls_last, top_k

__all__ = [
    "arg_extreme_group",
    "argmax_row",
    "attach_column",
    "bottom_k",
    "group_agg",
    "group_count",
    "head_rows",
    "keyed",
    "metrics_table",
    "order_nulls_last",
    "sort_nulls_last",
    "strictly_between",
    "top_k",
]
