"""Readers, writers and the versioned table store."""

from lodgelens.sources.tables import (
    CALENDAR_SCHEMA, LEXICON_SCHEMA, LISTINGS_SCHEMA, REVIEWS_SCHEMA, SCHEMAS, read_table,
)
from lodgelens.sources.files import export_tsv, read_export, read_tsv, write_parquet
from lodgelens.sources.jdbc import read_jdbc, write_jdbc
from lodgelens.sources.store import TableStore, publish_results

__all__ = [
    "CALENDAR_SCHEMA", "LEXICON_SCHEMA", "LISTINGS_SCHEMA", "REVIEWS_SCHEMA", "SCHEMAS",
    "read_table", "export_tsv", "read_export", "read_tsv", "write_parquet", "read_jdbc", "write_jdbc", "TableStore", "publish_results",
]
