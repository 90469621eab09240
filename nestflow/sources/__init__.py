"""Sources and sinks: declared source tables, result tables, bulk transports."""

from nestflow.sources.tables import (
    SOURCE_SCHEMAS,
    SchemaMismatch,
    read_declared,
    read_queue,
    read_responses,
    read_sources,
    refresh_table,
    scan_table,
    source_schema_report,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "SchemaMismatch",
    "read_declared",
    "read_queue",
    "read_responses",
    "read_sources",
    "refresh_table",
    "scan_table",
    "source_schema_report",
]
