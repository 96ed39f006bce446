"""Reading source extracts with their declared schemas, and validating them."""

from starsync.sources.extracts import (
    SOURCE_SCHEMAS,
    SchemaMismatch,
    Sources,
    check_schema,
    extract_dates,
    read_source,
    read_sources,
)
from starsync.sources.validate import (
    TABLE_KEYS,
    TableRule,
    quarantine_rows,
    quarantine_summary,
    rule_for,
    valid_rows,
    validation_report,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "SchemaMismatch",
    "Sources",
    "TABLE_KEYS",
    "TableRule",
    "check_schema",
    "extract_dates",
    "quarantine_rows",
    "quarantine_summary",
    "read_source",
    "read_sources",
    "rule_for",
    "valid_rows",
    "validation_report",
]
