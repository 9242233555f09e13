"""Sources and sinks: typed reads of the input tables and replacing writes of the reports."""

from .scan import (
    Sources,
    SourceSchemaError,
    canonical_sources,
    conform_source,
    read_sources,
    scan_source,
    sources_from_frames,
    table_path,
)
from .catalog import load_source_catalog
from .sinks import publish_report, read_published, write_replacing

__all__ = [
    "SourceSchemaError",
    "Sources",
    "canonical_sources",
    "conform_source",
    "load_source_catalog",
    "publish_report",
    "read_published",
    "read_sources",
    "scan_source",
    "sources_from_frames",
    "table_path",
    "write_replacing",
]
