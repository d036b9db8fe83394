"""Sources and sinks: table reads, ingest and file round trips."""

from .tables import broadcast_bounded, catalog_row_counts, load_catalog, read_table, table_path

__all__ = ["broadcast_bounded", "catalog_row_counts", "load_catalog", "read_table", "table_path"]
