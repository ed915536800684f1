"""Readers for the service's tables, text logs and topic, with explicit schemas."""

from ridewait.sources.tables import (
    ARCHIVE_SCHEMA, FEED_SCHEMA, TRIP_COLUMNS, read_archive, read_archive_stream, read_feed,
    read_feed_stream, read_trips, read_trips_csv, read_text_log, read_archive_json, read_events_csv,
    read_topic_stream, topic_records,
)

__all__ = [
    "ARCHIVE_SCHEMA", "FEED_SCHEMA", "TRIP_COLUMNS", "read_archive", "read_archive_stream",
    "read_feed", "read_feed_stream", "read_trips", "read_trips_csv", "read_text_log",
    "read_archive_json", "read_events_csv", "read_topic_stream", "topic_records",
]
