"""Readers: warehouse tables and partitions, extract files, JDBC tables, wide-column
cell exports and delimited text lines."""

from tierline.sources.cells import cells_to_rows
from tierline.sources.delimited import parse_delimited_lines, snapshot_date_from_path
from tierline.sources.sql import run_sql
from tierline.sources.tables import load_extract, read_partitions, read_table

__all__ = [
    "cells_to_rows",
    "load_extract",
    "parse_delimited_lines",
    "read_partitions",
    "read_table",
    "run_sql",
    "snapshot_date_from_path",
]
