"""Message streams: decode JSON payloads of topic records and land them in a typed table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.functions.json import parse_payload, typed_field
from meadowlark.operators.windows import evaluate_once
from meadowlark.operators.catalog import create_annotated_table
from meadowlark.streaming.files import stream_to_table

_PARSED = "__parsed"


def decode_messages(records: DataFrame, fields: Mapping[str, str], value_col: str = "value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns decoded from each record's JSON ``value``; ``keep`` columns are carried along.

    The payload is parsed once per record; the fields are then read from the parsed value.
    """
    parsed = evaluate_once(records.select(*keep, parse_payload(F.col(value_col)).alias(_PARSED)))
    return parsed.select(*keep, *[typed_field(F.col(_PARSED), name, data_type).alias(name)
                                  for name, data_type in fields.items()])


def stream_json_messages(spark: SparkSession, records: DataFrame, fields: Mapping[str, str], table: str,
                         checkpoint: str, comment: str, properties: Mapping[str, str],
                         value_col: str = "value") -> DataFrame:
    """Land a stream of JSON messages in a typed, annotated table; return the table."""
    ddl = ", ".join(f"`{name}` {data_type.upper()}" for name, data_type in fields.items())
    create_annotated_table(spark, table, ddl, comment, properties)
    stream_to_table(decode_messages(records, fields, value_col), table, checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table)
