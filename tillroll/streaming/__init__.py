"""Structured Streaming jobs that keep reports current as rows arrive."""

from tillroll.streaming.live import (
    balance_aggregate,
    balance_stream,
    balance_stream_job,
    hourly_volume_aggregate,
    hourly_volume_stream,
    hourly_volume_stream_job,
)
from tillroll.streaming.sources import stream_locations, stream_table
from tillroll.streaming.upsert import read_current, run_upserting, upsert, upsert_sink

__all__ = [
    "balance_aggregate",
    "balance_stream",
    "balance_stream_job",
    "hourly_volume_aggregate",
    "hourly_volume_stream",
    "hourly_volume_stream_job",
    "read_current",
    "run_upserting",
    "stream_locations",
    "stream_table",
    "upsert",
    "upsert_sink",
]
