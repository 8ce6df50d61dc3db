"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_column, regex_escape

# Order of the address parts in a business address, and the text between them.
ADDRESS_PARTS = ("state", "city", "address", "postal_code")
ADDRESS_SEPARATOR = ", "


def non_empty(col) -> Column:
    """True when the string has at least one character (whitespace counts); null stays null."""
    return F.length(as_column(col)) > 0


def split_get(col, sep: str, index: int) -> Column:
    """Element ``index`` (from 0) of ``col`` split on the literal ``sep``; null when absent."""
    return F.get(F.split(as_column(col), regex_escape(sep)), index)


def joined_address(parts=ADDRESS_PARTS, sep: str = ADDRESS_SEPARATOR) -> Column:
    """Address parts joined by ``sep``.

    Built with ``concat``, so one null part makes the whole address null,
    while an empty part keeps its separator.
    """
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(as_column(p))
    return F.concat(*pieces)


def earner_line(first="first", last="last", technology="technology", salary="salary") -> Column:
    """'first last,technology,salary' with ``concat_ws``: a null field drops out with its comma."""
    name = F.concat_ws(" ", as_column(first), as_column(last))
    return F.concat_ws(",", name, as_column(technology), as_column(salary).cast("string"))
