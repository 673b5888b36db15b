"""Structured Streaming jobs: odds history, current prices, salary snapshots."""

from slateworks.streaming.odds_history import (
    current_prices,
    follow_history,
    latest_state,
    read_landed_stream,
    stream_history,
    stream_latest,
)
from slateworks.streaming.salaries import stream_salary_snapshots

__all__ = [
    "current_prices",
    "follow_history",
    "latest_state",
    "read_landed_stream",
    "stream_history",
    "stream_latest",
    "stream_salary_snapshots",
]
