"""CSV-line helpers for checking landed lines without reading them as files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meadowlark.functions.numbers import lenient_int

_QUOTED = r'"[^"]*"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line: commas outside double quotes, plus one."""
    outside_quotes = F.regexp_replace(_col(line), _QUOTED, "")
    return F.length(F.regexp_replace(outside_quotes, "[^,]", "")) + 1


def csv_field(line: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) field of a CSV line with surrounding quotes removed; NULL if absent."""
    fields = F.regexp_extract_all(_col(line), F.lit(r'("[^"]*"|[^,"]*)(,|$)'), 1)
    field = F.get(fields, index - 1)
    unquoted = F.when(field.rlike(r'^".*"$'), F.regexp_extract(field, r'^"(.*)"$', 1)).otherwise(field)
    return F.when(index <= csv_field_count(line), unquoted)


def csv_int_field(line: Column | str, index: int) -> Column:
    """The ``index``-th CSV field as a 32-bit integer, NULL unless it is an optional sign and digits in range."""
    return lenient_int(csv_field(line, index))
