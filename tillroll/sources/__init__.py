"""Declared schemas, table readers and writers."""

from tillroll.sources.csv import read_csv, read_csv_encoded, write_csv
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import (
    create_table,
    create_table_as,
    load_table,
    read_table,
    run_sql,
    shared_root,
)

__all__ = [
    "SCHEMAS",
    "create_table",
    "create_table_as",
    "load_table",
    "read_csv",
    "read_csv_encoded",
    "read_table",
    "run_sql",
    "shared_root",
    "write_csv",
]
