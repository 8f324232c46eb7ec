"""Reading and writing tables and the CSV exchange files."""

from tablecare.sources.tables import read_table, read_tables, restore_snapshot, write_tables
from tablecare.sources.crosswalk_csv import (
    CROSSWALK_COLUMNS,
    crosswalk_lines,
    read_crosswalk,
    write_crosswalk,
)
from tablecare.sources.delimited import read_keys, read_ranges

__all__ = [
    "read_table", "read_tables", "restore_snapshot", "write_tables",
    "CROSSWALK_COLUMNS", "crosswalk_lines", "read_crosswalk", "write_crosswalk",
    "read_keys", "read_ranges",
]
