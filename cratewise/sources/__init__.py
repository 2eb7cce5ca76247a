"""Readers and writers: raw report tables, curated tables, workbooks and JSON records."""

from cratewise.sources.tables import RAW_TABLES, read_raw, read_table, write_table
from cratewise.sources.json_records import nest_records, write_json_records

__all__ = [
    "RAW_TABLES",
    "read_raw",
    "read_table",
    "write_table",
    "nest_records",
    "write_json_records",
]
