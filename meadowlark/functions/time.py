"""Epoch and date conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meadowlark.functions.numbers import lenient_long

_SECONDS_PER_DAY = 86_400
_CALENDAR = (-62_135_596_800, 253_402_300_799)
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(seconds: Column | str) -> Column:
    """Epoch seconds of the years 1 to 9999; any other number gives NULL rather than stopping the job."""
    return F.when(_col(seconds).between(*_CALENDAR), _col(seconds))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (a number) to a TIMESTAMP instant."""
    return F.timestamp_seconds(_in_range(seconds))


def epoch_to_date(seconds: Column | str) -> Column:
    """Epoch seconds (a number) to the UTC calendar date."""
    return F.date_from_unix_date(F.floor(_in_range(seconds) / _SECONDS_PER_DAY).cast("int"))


def epoch_text_to_timestamp(text: Column | str) -> Column:
    """Epoch-seconds text to a TIMESTAMP; the fraction is discarded and unreadable text gives NULL."""
    return epoch_to_timestamp(lenient_long(text))


def epoch_text_to_date(text: Column | str) -> Column:
    """Epoch-seconds text to its UTC date; unreadable text gives NULL."""
    return epoch_to_date(lenient_long(text))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))
