"""Structured Streaming over the Bronze log: typed records, latest values, monthly rates and quality gates."""

from ratelake.streaming.jobs import (
    bronze_stream,
    read_latest_values,
    read_monthly,
    read_series_quality,
    read_typed_records,
    start_latest_values,
    start_series_quality,
    start_typed_records,
)

__all__ = [
    "bronze_stream",
    "read_latest_values",
    "read_monthly",
    "read_series_quality",
    "read_typed_records",
    "start_latest_values",
    "start_series_quality",
    "start_typed_records",
]
