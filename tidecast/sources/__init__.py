"""Readers and writers for the input tables and job outputs."""

from tidecast.sources.tables import (
    SCHEMAS, read_table, read_input, read_csv_table, write_table, write_predictions,
    read_predictions,
)

__all__ = [
    "SCHEMAS", "read_table", "read_input", "read_csv_table", "write_table",
    "write_predictions", "read_predictions",
]
