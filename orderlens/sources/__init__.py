"""Readers and writers for the shop tables."""

from .schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from .tables import (ShopTables, bind_schema, count_rows, raw_table_counts, read_clean_tables, read_csv_table,
                     read_raw_tables, read_table)

__all__ = ["CLEAN_SCHEMAS", "RAW_SCHEMAS", "ShopTables", "bind_schema", "count_rows", "raw_table_counts",
           "read_clean_tables", "read_csv_table", "read_raw_tables", "read_table"]
