"""Forecast coefficients against a direct least-squares fit; alerts against thresholds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketframe.operators.alerts import ALERT_RULES, price_alerts
from marketframe.operators.forecast import next_day_return_forecast, volatility_forecast
from marketframe.schemas import ASSET_DAILY, ASSET_METRICS
from marketframe.sources.tables import read_table
from tests.conftest import data_dir


def test_ar1_fit_matches_least_squares_and_predicts_held_out(spark):
    rng = np.random.default_rng(7)
    a, b, n = 0.001, 0.6, 400
    r = [0.0]
    for _ in range(n):
        r.append(a + b * r[-1] + rng.normal(0, 0.01))
    start = dt.date(2020, 1, 1)
    rows = [("x", start + dt.timedelta(days=i), 100.0 + i, 1.0, 1.0, float(v), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
            for i, v in enumerate(r[:-1])]
    rows.append(("x", start + dt.timedelta(days=1), 101.0, 1.0, 1.0, float("nan"), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    out = next_day_return_forecast(spark.createDataFrame(rows, ASSET_DAILY)).first()
    x, y = np.array(r[:-2]), np.array(r[1:-1])
    slope, intercept = np.polyfit(x, y, 1)
    assert out["ar_slope"] == pytest.approx(slope, rel=1e-9)
    assert out["ar_intercept"] == pytest.approx(intercept, abs=1e-12)
    assert out["forecast_return"] == pytest.approx(intercept + slope * r[-2], abs=1e-12)
    held_out = r[-1]
    assert abs(out["forecast_return"] - held_out) < abs(np.mean(y) - held_out) + 0.03


def test_alerts_fire_only_past_thresholds(spark):
    t = dt.datetime(2024, 1, 1)
    m = [("a", t, 12.0, 0.0, 0.0, 0.0, 0.0, 0.0, float("inf"), 0.0, 0.0),
         ("a", t, 12.0, 0.0, 0.0, 0.0, 0.0, 0.0, float("inf"), 0.0, 0.0),
         ("b", t, 10.0, 30.0, -31.0, -20.0, 0.0, 0.0, float("nan"), 0.0, 0.0),
         ("c", t, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    got = sorted((r["coin"], r["alert"]) for r in price_alerts(spark.createDataFrame(m, ASSET_METRICS)).collect())
    assert got == [("a", "pump_24h"), ("a", "volume_spike_24h"), ("b", "drawdown_30d"),
                   ("b", "market_cap_drop_24h"), ("b", "rally_7d")]
    assert {r[0] for r in ALERT_RULES} >= {a for _, a in got}


def test_volatility_forecast_beats_last_month_and_looks_only_back(spark):
    days = read_table(spark, data_dir("sf0.1"), "asset_daily")
    full = {(r.coin_id, r.month): r for r in volatility_forecast(days).collect()}
    judged = [r for r in full.values() if r.actual_pct is not None]
    error = lambda column: sum(abs(r[column] - r.actual_pct) for r in judged)
    assert len(judged) >= 400 and error("forecast_pct") <= 0.85 * error("last_pct")
    assert all(r.forecast_pct >= 0 and r.meets_target == (r.forecast_pct <= 0.99 * r.last_pct) for r in full.values())
    early = volatility_forecast(days.where("date < '2021-03-01'")).collect()
    assert max(r.month for r in early) == dt.date(2021, 3, 1)
    for r in early:
        assert r.forecast_pct == pytest.approx(full[r.coin_id, r.month].forecast_pct)
