"""Readers and writers.

Raw reports are bound to the column layout by trimmed header name, never by
position; requests and calendars are read with a declared schema.
"""

from cropscope.sources.readers import (
    read_calendar,
    read_reports,
    read_requests,
    scan_csv,
    table_path,
)

__all__ = [
    "read_calendar",
    "read_reports",
    "read_requests",
    "scan_csv",
    "table_path",
]
