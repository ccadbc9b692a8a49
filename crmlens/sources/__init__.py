"""Readers and writers: raw tables with declared schemas, the media-budget
sheet, and stored marts (CSV or Parquet)."""

from crmlens.sources.tables import load_table, load_tables

__all__ = ["load_table", "load_tables"]
