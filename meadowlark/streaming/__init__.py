"""Structured Streaming: file streams, table streams and message streams into checkpointed tables."""

from meadowlark.streaming.files import (
    archive_ingested,
    header_schema,
    inferred_json_schema,
    stream_csv_files,
    stream_csv_typed,
    stream_in_batches,
    stream_json_files,
    stream_to_table,
)
from meadowlark.streaming.messages import decode_messages, stream_json_messages
from meadowlark.streaming.tables import materialized_refresh, stream_from_table, stream_static_join, table_snapshot

__all__ = [
    "archive_ingested",
    "decode_messages",
    "header_schema",
    "inferred_json_schema",
    "materialized_refresh",
    "stream_csv_files",
    "stream_csv_typed",
    "stream_from_table",
    "stream_in_batches",
    "stream_json_files",
    "stream_json_messages",
    "stream_static_join",
    "stream_to_table",
    "table_snapshot",
]
