"""Sources: Parquet tables by name, JSON and CSV readers, shared work folders."""

from quarry.sources.files import read_csv, read_json_concatenated, read_json_lines
from quarry.sources.tables import read_table, table_path
from quarry.sources.workspace import output_dir, scratch_dir, shared_root

__all__ = [
    "output_dir",
    "read_csv",
    "read_json_concatenated",
    "read_json_lines",
    "read_table",
    "scratch_dir",
    "shared_root",
    "table_path",
]
