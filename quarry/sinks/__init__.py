"""Sinks: JSON Lines, text, CSV and Parquet writers that replace earlier output."""

from quarry.sinks.files import (
    write_csv,
    write_json_lines,
    write_parquet,
    write_parquet_by_year,
    write_text,
)

__all__ = [
    "write_csv",
    "write_json_lines",
    "write_parquet",
    "write_parquet_by_year",
    "write_text",
]
