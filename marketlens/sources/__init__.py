"""Readers and writers: the world tables, the revision feed, and durable outputs."""

from marketlens.sources.world import (
    CITY_COLUMNS,
    COUNTRY_COLUMNS,
    LANGUAGE_COLUMNS,
    REVISION_COLUMNS,
    WorldTables,
    conform,
    load_revisions,
    load_world_tables,
    read_parquet_table,
)
from marketlens.sources.store import output_root, read_latest, write_version

__all__ = [
    "CITY_COLUMNS",
    "COUNTRY_COLUMNS",
    "LANGUAGE_COLUMNS",
    "REVISION_COLUMNS",
    "WorldTables",
    "conform",
    "load_revisions",
    "load_world_tables",
    "output_root",
    "read_latest",
    "read_parquet_table",
    "write_version",
]
