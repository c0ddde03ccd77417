"""Readers: Parquet tables, delimited text, per-ticker price files, catalog
tables, and typing of the raw store ledger."""

from statframe.sources.ledger import (
    LEDGER_COLUMNS,
    TYPED_LEDGER_COLUMNS,
    drop_header_rows,
    publish_view,
    type_store_rows,
)
from statframe.sources.tables import read_catalog_table, read_table
from statframe.sources.text import read_csv, read_delimited, read_price_files

__all__ = [
    "LEDGER_COLUMNS",
    "TYPED_LEDGER_COLUMNS",
    "drop_header_rows",
    "publish_view",
    "read_catalog_table",
    "read_csv",
    "read_delimited",
    "read_price_files",
    "read_table",
    "type_store_rows",
]
