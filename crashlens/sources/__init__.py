"""File sources and sinks for the crash extracts and the reports made from them."""

from crashlens.sources.readers import (
    FORMATS,
    check_format,
    conform,
    load_tables,
    open_tables,
    scan_csv,
    scan_csv_inferred,
    scan_format,
    table_paths,
)
from crashlens.sources.writers import sink_format, sink_plain_csv, sink_single_csv

__all__ = [
    "FORMATS",
    "check_format",
    "conform",
    "load_tables",
    "open_tables",
    "scan_csv",
    "scan_csv_inferred",
    "scan_format",
    "sink_format",
    "sink_plain_csv",
    "sink_single_csv",
    "table_paths",
]
