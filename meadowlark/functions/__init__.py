"""Column expressions built from Spark's built-in functions (JVM-side, inside whole-stage codegen)."""

from meadowlark.functions.json import decode_json_fields, is_json_object, parse_payload, typed_field
from meadowlark.functions.numbers import (
    is_rejected_number,
    lenient_double,
    lenient_int,
    lenient_long,
    shortest_decimal_text,
)
from meadowlark.functions.text import csv_field, csv_field_count, csv_int_field
from meadowlark.functions.time import (
    epoch_text_to_date,
    epoch_text_to_timestamp,
    epoch_to_date,
    epoch_to_timestamp,
    utc_date,
)

__all__ = [
    "csv_field",
    "csv_field_count",
    "csv_int_field",
    "decode_json_fields",
    "epoch_text_to_date",
    "epoch_text_to_timestamp",
    "epoch_to_date",
    "epoch_to_timestamp",
    "is_json_object",
    "is_rejected_number",
    "lenient_double",
    "lenient_int",
    "lenient_long",
    "parse_payload",
    "shortest_decimal_text",
    "typed_field",
    "utc_date",
]
