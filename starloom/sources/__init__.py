"""Scans of the raw inputs (JSON, CSV, text and Parquet) with fixed schemas."""

from starloom.sources.readers import (
    RawTables,
    copy_json_auto,
    copy_json_paths,
    read_arrivals,
    read_csv_inferred,
    read_demographics,
    read_event_csv,
    read_label_lines,
    read_landed,
    read_log_events,
    read_parquet_partition,
    read_song_records,
)

__all__ = [
    "RawTables",
    "copy_json_auto",
    "copy_json_paths",
    "read_arrivals",
    "read_csv_inferred",
    "read_demographics",
    "read_event_csv",
    "read_label_lines",
    "read_landed",
    "read_log_events",
    "read_parquet_partition",
    "read_song_records",
]
