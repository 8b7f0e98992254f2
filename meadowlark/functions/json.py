"""Type-strict decoding of JSON text columns.

``from_json`` converts leniently: a number becomes text for a STRING field and some strings are
read as numbers. The decoder here parses each payload once into a VARIANT and takes a field only
when its JSON type fits: text for STRING and TIMESTAMP fields, a number for numeric fields. A
missing field, a JSON null or a field of another type gives NULL while the other fields still
decode; a payload that is not one complete JSON object gives NULL in every field.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
#: A date, a time and an offset; without them, a cast would fill in today or the session's zone.
_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a VARIANT; text that isn't exactly one JSON value gives NULL.

    The parser stops behind the first value. As the first of two array elements, that value can have nothing
    but the second behind it.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text.cast("string"), F.lit(',"end"]')))
    checked = F.transform(F.array(framed), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == "end") & F.variant_get(v, "$[2]", "variant").isNull(),
        F.variant_get(v, "$[0]", "variant")))
    return F.element_at(checked, 1)


def is_json_object(variant: Column) -> Column:
    """True when the parsed payload is a JSON object (not an array, scalar or NULL)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def typed_field(variant: Column, name: str, data_type: str) -> Column:
    """Field ``name`` of a parsed JSON object as ``data_type``, or NULL if absent or of another JSON type."""
    raw = F.variant_get(variant, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    data_type = data_type.lower()
    if data_type == "string":
        return F.when(kind == "STRING", F.variant_get(raw, "$", "string"))
    if data_type == "timestamp":
        written = F.variant_get(raw, "$", "string")
        return F.when((kind == "STRING") & written.rlike(_INSTANT), written.try_cast("timestamp"))
    if data_type in _NUMERIC_TYPES or data_type.startswith("decimal"):
        return F.when(kind.rlike(_NUMERIC_VARIANT), F.try_variant_get(raw, "$", data_type))
    if data_type == "boolean":
        return F.when(kind == "BOOLEAN", F.variant_get(raw, "$", "boolean"))
    raise ValueError(f"unsupported field type {data_type!r}")


def decode_json_fields(text: Column, fields: Mapping[str, str]) -> dict[str, Column]:
    """Columns for each ``name: type`` of a JSON object held as text, decoded type-strictly."""
    parsed = parse_payload(text)
    # A field path on an array or scalar payload finds nothing, so non-objects decode to NULLs.
    return {name: typed_field(parsed, name, data_type).alias(name) for name, data_type in fields.items()}
