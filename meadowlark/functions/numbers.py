"""Lenient number reading: text that is not a number becomes NULL and the row stays.

Spark's own ``try_cast`` to double also accepts ``inf``, ``Infinity`` and Java suffixes such as
``1.5d``; the rules here accept only plain decimal notation, so the result does not depend on the
engine's cast dialect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: 12, -12.00, .5, 12., 1e3, 2.5E-3.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Epoch seconds as sent by the shop: digits, optionally a point and more digits.
EPOCH_TEXT = r"^[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Read text as a double; surrounding spaces are ignored, ``NaN`` is kept, anything else is NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT) | (text == F.lit("NaN")), text.try_cast("double"))


def is_rejected_number(c: Column | str) -> Column:
    """True where the text is present but :func:`lenient_double` cannot read it."""
    col = _col(c)
    return col.isNotNull() & lenient_double(col).isNull()


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer: an optional sign and digits within range, else NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def lenient_long(c: Column | str) -> Column:
    """Read epoch-seconds text as a 64-bit integer, discarding a fractional part.

    ``'1767259086.5'`` gives ``1767259086``; blank, NULL or any other text gives NULL.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(EPOCH_TEXT), F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("long"))


def shortest_decimal_text(c: Column | str) -> Column:
    """A double written as its shortest decimal text without a trailing ``.0``: 0.3 -> '0.3', 2.0 -> '2',
    0.0005 -> '0.0005'."""
    text = _col(c).cast("string")
    plain = F.regexp_replace(_col(c).try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    return F.regexp_replace(F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text), r"\.0?$", "")
