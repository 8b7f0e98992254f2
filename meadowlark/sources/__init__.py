"""Readers for files, tables, folder listings and message topics."""

from meadowlark.sources.files import (
    TEXT_PRESERVING,
    file_manifest,
    read_csv_inferred,
    read_csv_strings,
    read_csv_typed,
    read_path_table,
    typed_lines,
)
from meadowlark.sources.tables import inline_rows, read_input, table_scan
from meadowlark.sources.topics import TOPIC_RECORD_SCHEMA, read_topic, read_topic_dump

__all__ = [
    "TEXT_PRESERVING",
    "TOPIC_RECORD_SCHEMA",
    "file_manifest",
    "inline_rows",
    "read_csv_inferred",
    "read_csv_strings",
    "read_csv_typed",
    "read_input",
    "read_path_table",
    "read_topic",
    "read_topic_dump",
    "table_scan",
    "typed_lines",
]
