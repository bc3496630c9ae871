"""Readers and writers: source tables, workbook scans and result sinks."""

from stockroom.sources.sinks import (
    job_output_dir,
    output_dir,
    read_dataset,
    refresh_partitions,
    write_csv,
    write_dataset,
    write_tables,
)
from stockroom.sources.tables import SCHEMAS, read_table, table_path, table_stream

__all__ = [
    "SCHEMAS",
    "job_output_dir",
    "output_dir",
    "read_dataset",
    "read_table",
    "refresh_partitions",
    "table_path",
    "table_stream",
    "write_csv",
    "write_dataset",
    "write_tables",
]
