"""Table readers, the purchase-feed parser and table sinks."""

from cartwise.sources.tables import read_purchase_csv, read_table, table_path

__all__ = ["read_table", "table_path", "read_purchase_csv"]
