"""Property tests: merges, upserts and dedup against brute-force Python on generated rows."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from meadowlark.operators.aggregates import row_count
from meadowlark.operators.merge import merge_columns, upsert_by_key
from meadowlark.operators.windows import dedup_by_key, latest_by_key, row_number_by_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
names = st.one_of(st.none(), st.sampled_from(["a", "b", "A", " a"]))
rows = st.lists(st.tuples(keys, names, st.one_of(st.none(), st.integers(min_value=0, max_value=3))), max_size=12)
SCHEMA = "k INT, name STRING, v INT"


@SETTINGS
@given(target=rows, source=rows)
def test_upsert_matches_brute_force(spark, target, source):
    # Source keys are unique (after dedup in real runs); NULL keys may repeat.
    seen, unique_source = set(), []
    for r in source:
        if r[0] is None or r[0] not in seen:
            unique_source.append(r)
            seen.add(r[0])
    got = upsert_by_key(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(unique_source, SCHEMA), ["k"])
    source_keys = {r[0] for r in unique_source if r[0] is not None}
    expected = [r for r in target if r[0] is None or r[0] not in source_keys] + unique_source
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)


@SETTINGS
@given(target=rows, changes=st.lists(st.tuples(st.integers(1, 4), names, st.integers(0, 3)), max_size=6,
                                     unique_by=lambda r: r[0]))
def test_merge_columns_matches_brute_force(spark, target, changes):
    got = merge_columns(
        spark.createDataFrame(target, SCHEMA), spark.createDataFrame(changes, SCHEMA), ["k"],
        update={"name": "name"}, insert={"k": "k", "v": "v"},
    )
    by_key = {c[0]: c for c in changes}
    expected = [(k, by_key[k][1], v) if k in by_key else (k, n, v) for k, n, v in target]
    target_keys = {r[0] for r in target}
    expected += [(c[0], None, c[2]) for c in changes if c[0] not in target_keys]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)


@SETTINGS
@given(data=rows)
def test_dedup_keeps_one_input_row_per_key(spark, data):
    got = dedup_by_key(spark.createDataFrame(data, SCHEMA), ["k"]).collect()
    assert sorted((r.k is None, r.k or 0) for r in got) == sorted((k is None, k or 0) for k in {r[0] for r in data})
    inputs = Counter(data)
    for r in got:
        assert inputs[tuple(r)] > 0
        same_key = [d for d in data if d[0] == r.k]
        # The kept row is the smallest by the other columns, NULL first.
        assert (r.name, r.v) == min(((d[1], d[2]) for d in same_key),
                                    key=lambda t: ((t[0] is not None, t[0] or ""), (t[1] is not None, t[1] or 0)))


@SETTINGS
@given(data=rows)
def test_latest_and_row_numbers(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    latest = {r.k: (r.name, r.v) for r in latest_by_key(df, ["k"], order=["v"]).collect()}
    for k in {d[0] for d in data}:
        group = [d for d in data if d[0] == k]
        best_v = max(((d[2] is not None, d[2] or 0) for d in group))
        assert (latest[k][1] is not None, latest[k][1] or 0) == best_v
    numbered = row_number_by_key(df.repartition(3), ["k"]).collect()
    per_key = {}
    for r in numbered:
        per_key.setdefault(r.k, []).append(r.row_num)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_key.values())
    assert Counter((r.k, r.name, r.v) for r in numbered) == Counter(data)


@SETTINGS
@given(data=rows)
def test_row_numbers_follow_the_given_order(spark, data):
    numbered = row_number_by_key(spark.createDataFrame(data, SCHEMA).repartition(3), ["k"], order=[F.col("v").desc_nulls_last()]).collect()
    for key in {r.k for r in numbered}:
        values = [r.v for r in sorted((r for r in numbered if r.k == key), key=lambda r: r.row_num)]
        assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
    assert Counter((r.k, r.name, r.v) for r in numbered) == Counter(data)


def test_row_numbers_follow_the_order_over_a_whole_hot_key(spark):
    ids = spark.range(4000, numPartitions=8).select(F.when(F.col("id") % 9 > 0, 1).alias("k"), F.pmod(F.xxhash64("id"), F.lit(10_000)).alias("v"))
    numbered = [(r.row_num, r.v) for r in row_number_by_key(ids, ["k"], order=["v"]).collect() if r.k == 1]
    assert [v for _, v in sorted(numbered)] == sorted(v for _, v in numbered)
    assert sorted(n for n, _ in numbered) == list(range(1, len(numbered) + 1))


def test_row_count_on_empty_input(spark):
    out = row_count(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r.n, r.has_data) for r in out] == [(0, False)]


@pytest.mark.parametrize("ordered", [False, True])
def test_large_groups_are_numbered_like_small_ones(spark, ordered):
    """Made-up rows: NULL and 1 are large keys, many of their rows repeat."""
    order = [F.col("v").desc_nulls_last()] if ordered else []
    n = F.col("id")
    df = spark.range(3000, numPartitions=6).select(
        F.when(n % 3 == 0, None).when(n % 3 == 1, 1).otherwise(n % 50).cast("long").alias("k"),
        F.when(n % 7 > 0, (n % 11).cast("string")).alias("name"), F.when(n % 5 > 0, n % 13).alias("v"))
    small = row_number_by_key(df, ["k"], order=order)
    large = row_number_by_key(df, ["k"], order=order, chunk_rows=4, large_rows=500)
    by_two = row_number_by_key(df, ["k", "name"], order=order, large_rows=50)
    assert Counter(large.collect()) == Counter(small.collect())
    assert Counter(by_two.collect()) == Counter(row_number_by_key(df, ["k", "name"], order=order).collect())
    assert large.columns == small.columns == [*df.columns, "row_num"]


def test_row_numbers_of_rows_that_are_all_key_and_of_no_rows(spark):
    df = spark.range(6).select((F.col("id") % 2).alias("k"))
    for large_rows in (2, 100):
        assert sorted(tuple(r) for r in row_number_by_key(df, ["k"], large_rows=large_rows).collect()) == [(k, n) for k in (0, 1) for n in (1, 2, 3)]
    assert row_number_by_key(df.where("k > 5"), ["k"]).collect() == []
