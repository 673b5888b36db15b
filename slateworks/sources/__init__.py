"""Landed-table readers, feed schemas, HTML tables, catalogues and sinks."""

from slateworks.sources.catalog import catalog_summary, list_tables, load_catalog, path_exists, scan_lookup_csv
from slateworks.sources.html import html_tables, page_tables
from slateworks.sources.landing import Archive, distinct_payloads, parse_json, parse_status
from slateworks.sources.sinks import (
    append_new,
    export_report,
    null_safe_anti_join,
    overwrite_table,
    unseen_rows,
    write_snapshot,
)

__all__ = [
    "Archive",
    "append_new",
    "catalog_summary",
    "distinct_payloads",
    "export_report",
    "html_tables",
    "list_tables",
    "load_catalog",
    "null_safe_anti_join",
    "overwrite_table",
    "page_tables",
    "parse_json",
    "parse_status",
    "path_exists",
    "scan_lookup_csv",
    "unseen_rows",
    "write_snapshot",
]
