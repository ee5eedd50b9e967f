"""Property tests: the KPI frame against a plain-Python computation on random series."""

from __future__ import annotations

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketframe.operators.clean import clean_daily_series
from marketframe.operators.kpis import build_kpi_frame
from marketframe.plans.loads import metric_rows
from marketframe.schemas import MARKET_TICKS

DAY = 86_400_000
JAN1 = 1704067200000  # 2024-01-01 00:00:00 UTC


def pct(values, i, n):
    if i < n:
        return 0.0
    base, x = values[i - n], values[i]
    if base == 0:
        return math.inf if x > 0 else -math.inf if x < 0 else 0.0
    return x / base - 1


def volatility(prices, i):
    if i < 30:
        return 0.0
    rets = []
    for j in range(i - 29, i + 1):
        prev, cur = prices[j - 1], prices[j]
        if prev == 0:
            return 0.0
        rets.append(cur / prev - 1)
    return 100 * statistics.stdev(rets)


def close(a, b):
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


price = st.one_of(st.just(0.0), st.floats(min_value=0.5, max_value=200.0, allow_nan=False))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(price, min_size=1, max_size=45), st.lists(st.integers(min_value=1, max_value=3), min_size=45, max_size=45))
def test_kpis_match_brute_force(spark, prices, gaps):
    days, t = [], 0
    for g in gaps[: len(prices)]:
        days.append(t)
        t += g
    rows = [("x", JAN1 + d * DAY, p, p * 2, p * 3, i) for i, (d, p) in enumerate(zip(days, prices))]
    kpi = build_kpi_frame(clean_daily_series(spark.createDataFrame(rows, MARKET_TICKS))).orderBy("date").collect()
    assert len(kpi) == len(prices)
    for i, r in enumerate(kpi):
        assert close(r["daily_return"], pct(prices, i, 1))
        assert close(r["price_change_7d"], 100 * pct(prices, i, 7))
        assert close(r["volume_change_30d"], 100 * pct([p * 2 for p in prices], i, 30))
        assert close(r["profitability_30d"], r["price_change_30d"])
        assert close(r["volatility_30d"], volatility(prices, i))


def test_extended_metrics_add_two_columns(spark):
    rows = [("x", JAN1 + i * DAY, 1.0 + i, 1.0, 1.0, i) for i in range(3)]
    kpi = build_kpi_frame(clean_daily_series(spark.createDataFrame(rows, MARKET_TICKS)))
    assert len(metric_rows(kpi).columns) == 11
    assert metric_rows(kpi, extended=True).columns[-2:] == ["profitability_30d", "volatility_30d"]
