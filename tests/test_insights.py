"""Sensor anomalies, recommendations, price estimates and revisions of reported sales."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from meadowlark.plans import recommendations as N
from meadowlark.plans import sales_revisions as V
from meadowlark.plans import sensor_anomalies as A
from meadowlark.plans import stone_prices as P
from meadowlark.sources.tables import read_input
from tests.oracle import assert_same_rows

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", [
    (A.sensor_anomalies, A.SENSOR_ANOMALIES_SQL),
    (N.item_recommendations, N.ITEM_RECOMMENDATIONS_SQL),
    (V.city_sales_revisions, V.CITY_SALES_REVISIONS_SQL),
], ids=["anomalies", "recommendations", "revisions"])
def test_against_reference_sql(spark, request, tables, job, sql):
    tables = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables), sql, tables)


def test_baselines_equal_plain_statistics(spark):
    """Made-up readings, some exactly one baseline apart and one of them huge."""
    pick = random.Random(5)
    times = sorted({pick.randrange(0, 400) * 10 for _ in range(300)})
    values = {t: 1e12 if i == 40 else pick.gauss(20, 2) for i, t in enumerate(times)}
    rows = [("s", START + dt.timedelta(seconds=t), "temperature", v) for t, v in values.items()]
    df = spark.createDataFrame(rows, "sensor_id STRING, timestamp TIMESTAMP, measure STRING, value DOUBLE")
    got = {r.value: r for r in A.with_baseline(df, 500).collect()}
    assert len(got) == len(times)
    for t, v in values.items():
        inside = [w for u, w in values.items() if t - 500 <= u < t]
        assert got[v].baseline_values == len(inside)
        if len(inside) > 1:
            assert got[v].baseline_mean == pytest.approx(statistics.fmean(inside), rel=1e-9)
            assert got[v].baseline_deviation == pytest.approx(statistics.stdev(inside), rel=1e-9)


def test_a_steady_sensor_has_no_anomaly_until_it_moves(spark):
    rows = [("s", START + dt.timedelta(hours=i), 0.1, float("nan") if i % 2 else None) for i in range(60)]
    rows.append(("s", START + dt.timedelta(hours=60), 0.2, 1.0))
    df = spark.createDataFrame(rows, "sensor_id STRING, timestamp TIMESTAMP, temperature DOUBLE, humidity DOUBLE")
    assert [(r.measure, r.value, r.baseline_values) for r in A.anomalies(df).collect()] == [("temperature", 0.2, 24)]


def test_few_recommendations_and_ties(spark):
    def order(customer, *items):
        return customer, [(i,) for i in items]

    orders = spark.createDataFrame(
        [order("a", "x", "y"), order("b", "x", "z"), order("c", "x"), order("d", None), order(None, "q", "x"), ("e", None)],
        "customer_id STRING, ordered_products ARRAY<STRUCT<id: STRING>>")
    got = {(r.customer_id, r["rank"], r.item_id, r.because_item) for r in N.recommendations(orders, 1).collect()}
    assert got == {("a", 1, "z", "x"), ("b", 1, "y", "x"), ("c", 1, "y", "x")}


def test_recommendations_equal_a_plain_search(spark, monkeypatch):
    """Made-up orders with repeats and NULLs; one customer has most items and candidates dealt to several parts."""
    monkeypatch.setattr(N, "CANDIDATES_TOGETHER", 40)
    pick = random.Random(3)
    items = [f"i{n:02}" for n in range(40)]
    rows = [(f"c{pick.randrange(30)}", [(i,) for i in pick.choices(items[:pick.choice([8, 40])], k=3)] + [(None,)]) for _ in range(90)]
    rows += [("all", [(i,) for i in items[:33]])] * 2 + [(None, [("i01",), ("i39",)]), ("none", None), ("none", [(None,)])]
    held = {}
    for customer, ordered in rows:
        if customer is not None:
            held.setdefault(customer, set()).update(i for i, in ordered or () if i is not None)
    having = {i: {c for c, own in held.items() if i in own} for i in items}
    expected = set()
    for customer, own in held.items():
        ways = {i: min((-len(having[i] & having[o]) / len(having[i] | having[o]), o) for o in own) for i in items if own and i not in own and having[i]}
        ranked = sorted((below, i, because) for i, (below, because) in ways.items() if below < 0)
        expected |= {(customer, n, i, because, -below) for n, (below, i, because) in enumerate(ranked[:4], 1)}
    orders = spark.createDataFrame(rows, "customer_id STRING, ordered_products ARRAY<STRUCT<id: STRING>>")
    got = [tuple(r) for r in N.recommendations(orders, 4).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert N.recommendations(orders.where("false"), 4).collect() == []


def test_candidates_are_dealt_by_customer_before_grouping(spark, sf):
    """Grouping them before the shuffle would sort all rows of the join within its tasks."""
    plan = N.item_recommendations(spark, sf)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[:plan.index("REPARTITION_BY_COL")]
    assert "partial_min(struct(below" in shuffled and "partial_min" not in plan[len(shuffled):]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_price_estimates_are_close(spark, data_root, tables):
    stones = read_input(spark, f"{data_root}/{tables}", "diamond_stock")
    rows = P.price_estimates(stones).collect()
    assert len(rows) == stones.count()
    errors = [abs(r.estimated_price - r.price) / r.price for r in rows if r.price and r.estimated_price]
    assert statistics.median(errors) <= 0.2


def test_an_estimate_ignores_the_own_price_and_survives_odd_stones(spark):
    """Made-up stones; the last ones lack or misspell everything but the carat, or the carat itself."""
    schema = "stone_id LONG, carat STRING, cut STRING, color STRING, clarity STRING, depth STRING, price STRING"
    stones = [(i, str(0.3 + i / 100), "Ideal", "D", "IF", "62", str(1000 + 10 * i)) for i in range(100)]
    odd = [(200, " 1.0 ", None, "?", "", "deep", " 12 "), (201, "999999999999", None, None, None, None, "-5"),
           (202, "0", "Ideal", "D", "IF", "62", "7"), (203, None, None, None, None, None, None), (204, "NaN", None, None, None, None, "1.5")]

    def estimates(rows):
        return {r.stone_id: r for r in P.price_estimates(spark.createDataFrame(rows, schema)).collect()}

    before = estimates(stones + odd)
    after = estimates([(*s[:-1], "999999") if s[0] == 7 else s for s in stones] + odd)
    assert before[7].estimated_price == pytest.approx(after[7].estimated_price, rel=1e-9) and after[7].price == 999999
    assert [before[i].price for i in range(200, 205)] == [12, None, 7, None, None]
    assert all(0 < before[i].estimated_price < 1e6 for i in (200, 201))
    assert [before[i].estimated_price for i in (202, 203, 204)] == [None, None, None]
    assert estimates([(1, "1", None, None, None, None, None)])[1].estimated_price is None
    assert estimates([]) == {}


def test_later_nights_keep_earlier_revisions(spark, odd, scratch):
    orders, customers = read_input(spark, odd, "order_drops"), read_input(spark, odd, "shop_customers")
    history = V.SalesRevisions(spark, f"{scratch}/added")
    early = "landed_at < TIMESTAMP '2026-03-01'"
    history.apply(orders.where(early), customers)
    first = {tuple(r) for r in history.revisions().collect()}
    for _ in range(2):
        history.apply(orders.where(f"NOT ({early})"), customers)
    assert first < {tuple(r) for r in history.revisions().collect()}
    assert_same_rows(history.revisions(), V.CITY_SALES_REVISIONS_SQL, odd)
