"""Sources and sinks: catalog tables, Parquet files and CSV folders."""

from epilake.sources.catalog import (DEFAULT_DATABASE, list_tables, list_tables_frame,
                                     load_database, query_table, read_table,
                                     register_database)
from epilake.sources.files import (FILE_COLUMN, ROW_COLUMN, export_tables, leading_rows,
                                   read_csv, read_parquet_table, with_storage_order, write_csv)

__all__ = [
    "DEFAULT_DATABASE", "list_tables", "list_tables_frame", "load_database", "query_table",
    "read_table", "register_database", "FILE_COLUMN", "ROW_COLUMN", "export_tables",
    "leading_rows", "read_csv", "read_parquet_table", "with_storage_order", "write_csv",
]
