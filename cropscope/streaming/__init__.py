"""Continuous versions of cleaning, yearly trends and crop advice.

Each function starts a Structured Streaming query over a landing folder of
Parquet files and returns the running ``StreamingQuery``.  Progress and
operator state live in the given checkpoint folder, so a stopped query
restarted with the same folder resumes without losing or repeating rows.
"""

from cropscope.streaming.jobs import (
    clean_reports_stream,
    recommend_requests_stream,
    request_spells_stream,
    yearly_trend_stream,
)
from cropscope.streaming.spells import late_requests, read_spells

__all__ = [
    "clean_reports_stream",
    "late_requests",
    "read_spells",
    "recommend_requests_stream",
    "request_spells_stream",
    "yearly_trend_stream",
]
