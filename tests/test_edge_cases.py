"""Hand-built rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketframe.functions.columns import asset_window, pct_change
from marketframe.operators import approx, clean, kpis, monthly, quality
from marketframe.operators.candles import PART_BITS, daily_candles
from marketframe.operators.forecast import next_day_return_forecast
from marketframe.operators.series import asset_drawdown, series_gaps
from marketframe.schemas import ASSET_DAILY, ASSET_PRICES, KPI_COLUMNS, MARKET_TICKS

DAY = 86_400_000
JAN1 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def ticks(spark, rows):
    return spark.createDataFrame(rows, MARKET_TICKS)


def daily(spark, rows):
    """rows of (coin_id, date, price, volume, market_cap, daily_return); other KPIs 0."""
    full = [(c, d, p, v, m, r, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for c, d, p, v, m, r in rows]
    return spark.createDataFrame(full, ASSET_DAILY)


def prices(spark, rows):
    """rows of (coin, price_timestamp, price, volume, market_cap)."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ASSET_PRICES)


def series(spark, values, coin="a", column="price"):
    """A clean daily series on consecutive days starting 2024-01-01."""
    rows = []
    for i, v in enumerate(values):
        p, vol, cap = 1.0, 1.0, 1.0
        if column == "price":
            p = v
        elif column == "volume":
            vol = v
        rows.append((coin, JAN1 + i * DAY, p, vol, cap, i))
    return clean.clean_daily_series(ticks(spark, rows))


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo", "UTC"])
def test_utc_day_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = ticks(spark, [("a", JAN1 - 1, 1.0, 1.0, 1.0, 0), ("a", JAN1, 1.0, 1.0, 1.0, 1)])
        days = sorted(r["date"] for r in clean.clean_daily_series(df).collect())
        assert days == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_first_arrival_wins_over_earlier_timestamp(spark):
    df = ticks(spark, [("a", JAN1 + 15 * 3600_000, 11.0, 1.0, 1.0, 0), ("a", JAN1, 10.0, 1.0, 1.0, 1)])
    assert [r["price"] for r in clean.clean_daily_series(df).collect()] == [11.0]


def test_dedup_runs_before_incomplete_drop(spark):
    df = ticks(spark, [("a", JAN1, 1.0, None, 1.0, 0), ("a", JAN1 + 1, 1.0, 1.0, 1.0, 1)])
    assert clean.clean_daily_series(df).count() == 0
    nan = ticks(spark, [("a", JAN1, 1.0, 1.0, float("nan"), 0), ("a", JAN1 + 1, 1.0, 1.0, 1.0, 1)])
    assert clean.clean_daily_series(nan).count() == 0
    assert clean.dedup_first_arrival(nan).count() == 1


def test_copies_and_idempotence(spark):
    rows = [("a", JAN1, 1.0, 1.0, 1.0, 3), ("a", JAN1, 1.0, 1.0, 1.0, 3), ("a", JAN1 + DAY, 0.0, 0.0, 1.0, 4)]
    once = clean.clean_daily_series(ticks(spark, rows))
    assert once.count() == 2
    again = clean.clean_daily_series(once.withColumn("seq", F.lit(0).cast("bigint")))
    assert sorted(once.collect()) == sorted(again.collect())


def test_zero_base_gives_signed_infinity(spark):
    out = kpis.volume_change(series(spark, [0.0, 0.0, 5.0, 0.0], column="volume")).orderBy("date").collect()
    assert [r["volume_change_24h"] for r in out] == [0.0, 0.0, math.inf, -100.0]


def test_volatility_needs_thirty_defined_returns(spark):
    kpi = kpis.build_kpi_frame(series(spark, [100.0] * 30 + [130.0])).orderBy("date").collect()
    vols = [r["volatility_30d"] for r in kpi]
    assert vols[:30] == [0.0] * 30
    assert vols[30] == pytest.approx(5.477226, abs=1e-6)
    assert kpi[30]["profitability_30d"] == pytest.approx(30.0)
    assert all(r[c] is not None and not math.isnan(r[c]) for r in kpi for c in KPI_COLUMNS)


def test_volatility_zero_when_a_return_is_infinite(spark):
    values = [0.0] + [1.0 + i for i in range(40)]
    kpi = kpis.build_kpi_frame(series(spark, values)).orderBy("date").collect()
    assert kpi[1]["daily_return"] == math.inf
    assert all(r["volatility_30d"] == 0.0 for r in kpi[:31])
    assert kpi[31]["volatility_30d"] > 0


def test_freshness_checks_differ_by_design(spark):
    p = prices(spark, [("a", dt.datetime(2024, 1, 1, 23), 1.0, 1.0, 1.0)])
    fresh = quality.dq_freshness(p, "2024-01-04 01:00:00").first()
    elapsed = quality.dq_freshness_elapsed(p, "2024-01-04 01:00:00").first()
    assert (fresh["observed"], fresh["status"]) == (3, "fail")
    assert (elapsed["observed"], elapsed["status"]) == (2, "pass")


def test_duplicate_checks_count_keys(spark):
    t = dt.datetime(2024, 1, 1)
    p = prices(spark, [("a", t, 1.0, 1.0, 1.0), ("a", t, 2.0, 1.0, 1.0), ("a", t, 2.0, 1.0, 1.0), ("b", t, 1.0, 1.0, 1.0)])
    assert [(r["coin"], r["n_rows"]) for r in quality.dq_duplicate_keys(p).collect()] == [("a", 3)]
    assert quality.dq_duplicate_groups(p).first()["observed"] == 1


def test_coverage_warns_and_suites_on_empty_table(spark):
    t = dt.datetime(2024, 1, 1)
    four = prices(spark, [(c, t, 1.0, 1.0, 1.0) for c in "abcd"])
    assert quality.dq_asset_coverage(four).first()["status"] == "warn"
    assert approx.approx_asset_coverage(four).first()["status"] == "warn"
    empty = spark.createDataFrame([], ASSET_PRICES)
    basic = quality.dq_suite_basic(empty, "2024-01-02 00:00:00").collect()
    assert [(r["check"], r["status"]) for r in basic] == [("null_keys", "pass"), ("duplicate_keys", "pass"),
                                                          ("freshness", "warn")]
    daily_ = quality.dq_suite_daily(empty, "2024-01-02 00:00:00").collect()
    assert [r["check"] for r in daily_] == ["not_empty", "freshness_elapsed", "null_measures", "duplicate_groups",
                                            "asset_coverage"]
    assert daily_[0]["status"] == "fail"
    quality.enforce_report(quality.dq_suite_basic(empty, "2024-01-02 00:00:00"))
    with pytest.raises(quality.QualityGateError):
        quality.enforce_report(quality.dq_suite_daily(empty, "2024-01-02 00:00:00"))


def test_nan_is_not_null_in_checks(spark):
    p = prices(spark, [("a", dt.datetime(2024, 1, 1), float("nan"), 1.0, float("nan"))])
    assert quality.dq_null_keys(p).first()["observed"] == 0
    assert quality.dq_null_measures(p).first()["observed"] == 0


def test_monthly_profitability_needs_the_previous_month(spark):
    d = daily(
        spark,
        [("a", dt.date(2024, 1, 31), 100.0, 1.0, 1.0, 0.0), ("a", dt.date(2024, 2, 10), 120.0, 1.0, 1.0, 0.0),
         ("a", dt.date(2024, 2, 10), 110.0, 1.0, 1.0, 0.0), ("a", dt.date(2024, 4, 5), 90.0, 1.0, 1.0, 0.0)],
    )
    out = {r["month"]: r for r in monthly.monthly_profitability(d).collect()}
    assert out[dt.date(2024, 2, 1)]["month_end_price"] == 120.0
    assert out[dt.date(2024, 2, 1)]["profitability_pct"] == pytest.approx(20.0)
    assert out[dt.date(2024, 2, 1)]["meets_target"] is True
    assert out[dt.date(2024, 4, 1)]["profitability_pct"] is None
    assert out[dt.date(2024, 4, 1)]["meets_target"] is None


def test_dominance_shares_sum_to_hundred(spark):
    d = daily(
        spark,
        [("a", dt.date(2024, 1, 1), 1.0, 1.0, 30.0, 0.0), ("a", dt.date(2024, 1, 1), 1.0, 1.0, 30.0, 0.0),
         ("b", dt.date(2024, 1, 1), 1.0, 1.0, 10.0, 0.0), ("c", dt.date(2024, 1, 1), 1.0, 1.0, float("nan"), 0.0)],
    )
    out = {r["coin_id"]: r["dominance_pct"] for r in monthly.market_cap_dominance(d).collect()}
    assert out == {"a": 75.0, "b": 25.0}


def test_return_quantiles_stay_within_rank_tolerance(spark):
    rets = [float(i) for i in range(1, 1001)]
    d = daily(spark, [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, r) for i, r in enumerate(rets)])
    row = approx.approx_return_quantiles(d).first()
    assert row["n_returns"] == 1000
    for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
        exact_pos = math.ceil(q * 1000)
        assert abs(rets.index(row[col]) + 1 - exact_pos) <= 10


def test_infinite_bases_give_no_nan(spark):
    rows = [("a", dt.date(2024, 1, d), float("inf")) for d in (1, 2)]
    frame = spark.createDataFrame(rows, "coin_id string, date date, v double")
    changes = frame.select(pct_change("v", 1, asset_window()).alias("c")).collect()
    assert [r["c"] for r in changes] == [0.0, 0.0]


def test_forecast_pairs_only_consecutive_days(spark):
    rows = [("a", dt.date(2024, 1, 1 + 7 * i), 0.01 * i, 10.0) for i in range(4)]
    frame = spark.createDataFrame(rows, "coin_id string, date date, daily_return double, price double")
    assert next_day_return_forecast(frame).first()["n_pairs"] == 0


def test_drawdown_spans_the_last_peak_before_the_deepest_fall(spark):
    rows = [("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, 20.0), ("a", 5, 5.0), ("a", 6, 5.0), ("a", 7, 30.0), ("b", 1, 1.0), ("b", 2, 2.0), ("c", 1, None), ("a", 3, 1.0)]
    frame = spark.createDataFrame([(c, dt.date(2024, 1, d), p) for c, d, p in rows], "coin_id string, date date, price double")
    day = lambda d: dt.date(2024, 1, d)
    assert sorted(map(tuple, asset_drawdown(frame).collect())) == [("a", 75.0, day(3), 20.0, day(5), 5.0), ("b", 0.0, None, None, None, None)]


def test_series_gaps_reach_to_the_newest_day_of_all(spark):
    frame = prices(spark, [(c, dt.datetime(2024, 1, d, 3), None, 1.0, 1.0) for c, d in (("a", 1), ("a", 1), ("a", 4), ("b", 2), ("b", 9))])
    day = lambda d: dt.date(2024, 1, d)
    assert sorted(map(tuple, series_gaps(frame).collect())) == [("a", day(2), day(3), 2, False), ("a", day(5), day(9), 5, True), ("b", day(3), day(8), 6, False)]


def test_candles_join_the_parts_of_a_day(spark):
    far = 1 << PART_BITS
    rows = [
        ("a", JAN1 + 5, 3.0, 1.0, 1.0, 1), ("a", JAN1 + 1, 4.0, 1.0, 1.0, far), ("a", JAN1 + 1, 5.0, 1.0, 1.0, 9 * far),
        ("a", JAN1 + 9, 2.0, 1.0, 1.0, 2), ("a", JAN1 + 9, 9.0, 1.0, 1.0, far + 1), ("a", JAN1, math.nan, 1.0, 1.0, 3),
        ("a", JAN1 + DAY, 7.0, 1.0, 1.0, -5), (None, JAN1, 1.0, 1.0, 1.0, 4),
    ]
    # Without a seq a tick has no place in the order and is not counted; its price still is.
    table = spark.createDataFrame([*rows, *rows, ("a", JAN1, 99.0, 1.0, 1.0, None)], "coin_id string, timestamp long, price double, volume double, market_cap double, seq long")
    found = {(r["coin_id"], r["date"].day): tuple(r)[2:] for r in daily_candles(table).collect()}
    assert found == {("a", 1): (4.0, 99.0, 2.0, 9.0, 5), ("a", 2): (7.0, 7.0, 7.0, 7.0, 1), (None, 1): (1.0, 1.0, 1.0, 1.0, 1)}
