"""Readers and writers for the tables the jobs use."""

from reelstat.sources.csv_io import csv_to_parquet, read_csv_typed, write_csv
from reelstat.sources.tables import read_table, table_path

__all__ = ["csv_to_parquet", "read_csv_typed", "read_table", "table_path", "write_csv"]
