"""Declared schemas, validated readers, table writers and a catalog of stored tables."""

from tillroll.sources.catalog import (
    NoSuchTable,
    append_rows,
    attach_tables,
    create_table,
    drop_table,
    name_files,
    open_table,
    replace_rows,
    table_names,
)
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.sinks import (
    checkpoint_root,
    read_stored,
    replace_table,
    replace_with_quarantine,
    stored_path,
)
from tillroll.sources.tables import SchemaMismatch, TableSet, check_schema, read_table, read_tables, table_path

__all__ = [
    "SCHEMAS",
    "NoSuchTable",
    "SchemaMismatch",
    "TableSet",
    "append_rows",
    "attach_tables",
    "check_schema",
    "checkpoint_root",
    "create_table",
    "drop_table",
    "name_files",
    "open_table",
    "read_stored",
    "read_table",
    "read_tables",
    "replace_rows",
    "replace_table",
    "replace_with_quarantine",
    "stored_path",
    "table_names",
    "table_path",
]
