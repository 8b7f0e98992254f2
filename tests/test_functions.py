"""Column functions on made-up values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meadowlark.functions import (
    csv_field,
    csv_field_count,
    epoch_text_to_date,
    epoch_text_to_timestamp,
    lenient_int,
    lenient_long,
    shortest_decimal_text,
    utc_date,
)


def _one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_int(spark):
    values = ["12", "+12", "-7", "007", " 3", "12a", "3.5", "99999999999", "2147483647", "-2147483648", "", None]
    got = [r[0] for r in _one_column(spark, values).select(lenient_int("v")).collect()]
    assert got == [12, 12, -7, 7, None, None, None, None, 2147483647, -2147483648, None, None]


def test_epoch_text(spark):
    values = ["1767259086", "1767259086.5", "", None, "N/A", "-5", "1e9", " 1767259086"]
    df = _one_column(spark, values).select(lenient_long("v").alias("s"), epoch_text_to_timestamp("v").alias("t"),
                                           epoch_text_to_date("v").alias("d"))
    rows = df.collect()
    assert [r.s for r in rows] == [1767259086, 1767259086, None, None, None, None, None, None]
    assert rows[1].d == dt.date(2026, 1, 1)
    assert rows[0].t is not None and rows[2].t is None


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30),)], "t TIMESTAMP")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = df.select(utc_date("t").alias("d"), F.to_date("t").alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # Stored as 23:30 UTC (the test session's zone); UTC date stays the 1st whatever the session zone.
    assert shifted.d == dt.date(2026, 3, 1)


def test_shortest_decimal_text(spark):
    df = spark.createDataFrame([(0.3,), (2.0,), (0.36,), (1.01,), (10.0,), (0.5,)], "c DOUBLE")
    assert [r[0] for r in df.select(shortest_decimal_text("c")).collect()] == ["0.3", "2", "0.36", "1.01", "10", "0.5"]


def test_csv_fields(spark):
    lines = ['1,a', '2,"x, y",z', '3', '4,', '"5",q', ',b', 'a"b,c']
    df = _one_column(spark, lines, "line STRING").select(
        csv_field_count("line").alias("n"), csv_field("line", 1).alias("f1"), csv_field("line", 2).alias("f2"))
    got = [tuple(r) for r in df.collect()]
    assert got[:6] == [(2, "1", "a"), (3, "2", "x, y"), (1, "3", None), (2, "4", ""), (2, "5", "q"), (2, "", "b")]


def _python_lenient(text):
    """The lenient reading written out in plain Python."""
    import math
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if t == "NaN":
        return math.nan
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def test_lenient_double_matches_plain_python(spark):
    import math

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from meadowlark.functions import lenient_double

    texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,$NaNinf", max_size=8)),
                     min_size=50, max_size=200)

    @settings(max_examples=8, deadline=None)
    @given(values=texts)
    def check(values):
        got = [r[0] for r in _one_column(spark, values).select(lenient_double("v")).collect()]
        for value, result in zip(values, got):
            expected = _python_lenient(value)
            if expected is None:
                assert result is None, value
            elif math.isnan(expected):
                assert result is not None and math.isnan(result), value
            else:
                assert result == expected, value

    check()


def test_csv_line_fields_match_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    plain = st.text(alphabet="0123456789+- ab", max_size=6)
    quoted = st.text(alphabet="0123456789, ab", max_size=6).map(lambda t: f'"{t}"')
    lines = st.lists(st.lists(st.one_of(plain, quoted), min_size=1, max_size=4).map(",".join),
                     min_size=20, max_size=80)

    def split(line):
        fields, cur, inside = [], "", False
        for ch in line:
            if ch == '"':
                inside = not inside
            elif ch == "," and not inside:
                fields.append(cur)
                cur = ""
            else:
                cur += ch
        return fields + [cur]

    @settings(max_examples=6, deadline=None)
    @given(values=lines)
    def check(values):
        got = _one_column(spark, values, "line STRING").select(
            csv_field_count("line"), csv_field("line", 1), csv_field("line", 2)).collect()
        for line, (n, f1, f2) in zip(values, got):
            fields = split(line)
            assert (n, f1, f2) == (len(fields), fields[0], fields[1] if len(fields) > 1 else None), line

    check()
