"""Reading and writing the warehouse tables."""

from stockroom.sources.tables import TABLES, read_table, require_columns
from stockroom.sources.sheets import load_sheet, normalize_columns
from stockroom.sources.writers import write_partitioned

__all__ = [
    "TABLES",
    "read_table",
    "require_columns",
    "load_sheet",
    "normalize_columns",
    "write_partitioned",
]
