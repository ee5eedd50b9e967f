"""Strategy, SQL access, repair and ranks, on small tables with known results."""

from __future__ import annotations

import datetime as dt
import json
import os
import statistics

import pytest

from marketframe.operators import comovement
from marketframe.operators.cycles import market_cycles
from marketframe.operators.forecast import next_day_return_forecast
from marketframe.operators.lookups import preview_tail
from marketframe.operators.market import market_evolution, strategy_simulation
from marketframe.operators.monthly import monthly_kpi_targets
from marketframe.plans import repair
from marketframe.plans.sql_access import run_sql
from marketframe.plans.verify import verify_report
from marketframe.schemas import ASSET_DAILY, ASSET_METRICS, ASSET_PRICES
from marketframe.sources import payloads as pl
from marketframe.sources.tables import TableStore
from tests.test_loads import payload_rows, universe

DAY, NAN, INF = dt.date, float("nan"), float("inf")


def daily(spark, rows):
    """Rows (coin, date, price, volume, market_cap, daily_return)."""
    return spark.createDataFrame([(*r, None, None, None, None, None, None) for r in rows], ASSET_DAILY)


def test_strategy_holds_last_months_winners(spark):
    prices = {"a": [100, 110, 121, None, 100, 120], "b": [100, 104, 208, 104, 104, 104], "c": [None, None, 10, 20, 0, 5]}
    rows = [(c, DAY(2024, m + 1, 28), p, 1.0, 1.0, 0.0) for c, line in prices.items() for m, p in enumerate(map(lambda x: None if x is None else float(x), line))]
    rows = [r for r in rows if not (r[0] == "a" and r[1].month == 4)]
    found = [tuple(r) for r in strategy_simulation(daily(spark, rows)).orderBy("month").collect()]
    months = [f[0] for f in found]
    assert months == [DAY(2024, m, 1) for m in range(1, 7)]
    # a rises 10% twice and then misses a month; b doubles, then halves; c doubles and then falls to nothing.
    expected = [(0, 0.0), (0, 0.0), (1, 10.0), (2, -25.0), (1, -100.0), (0, 0.0)]
    assert [(f[1], pytest.approx(f[2])) for f in found] == expected
    value = 1.0
    for row, (_, gain) in zip(found, expected, strict=True):
        value *= 1 + gain / 100
        assert row[3] == pytest.approx(value) and row[4] == (gain > 5)


def test_evolution_over_a_gap(spark):
    rows = [("a", DAY(2024, 1, 1), 1.0, 5.0, 100.0, 0.0), ("a", DAY(2024, 1, 3), 1.0, NAN, None, 0.0), ("b", DAY(2024, 1, 2), 1.0, 5.0, 300.0, 0.0),
            ("b", DAY(2024, 1, 2), 1.0, 2.0, 100.0, 0.0), ("a", DAY(2024, 2, 1), 1.0, 20.0, 200.0, 0.0), ("a", DAY(2024, 4, 1), 1.0, None, INF, 0.0)]
    found = [tuple(r) for r in market_evolution(daily(spark, rows)).orderBy("month").collect()]
    assert found == [(DAY(2024, 1, 1), 2, 400.0, None, 10.0, None, 100.0), (DAY(2024, 2, 1), 1, 200.0, -50.0, 20.0, 100.0, 50.0),
                     (DAY(2024, 4, 1), 0, None, None, None, None, None)]


def test_cycles_ignore_listings_and_end_open(spark):
    caps = [100.0, 110.0, 90.0, 88.0, 80.0, 95.0, 96.0, 120.0, 120.0, 100.0]
    rows = [("a", DAY(2024, 1, d + 1), 1.0, 1.0, c, 0.0) for d, c in enumerate(caps)]
    del rows[2]  # the missing day keeps the value before it
    # A tiny asset that never changes and a huge one listed last move nothing.
    still = [("b", DAY(2024, 1, d), 1.0, 1.0, 1e-6, 0.0) for d in (4, 7)] + [("c", DAY(2024, 1, 10), 1.0, 1.0, 1e9, 0.0), ("c", DAY(2024, 1, 1), 1.0, 1.0, NAN, 0.0)]
    found = [tuple(r) for r in market_cycles(daily(spark, rows + still)).orderBy("start_date").collect()]
    assert [(f[0].day, f[1].day, f[2], f[4]) for f in found] == [(2, 5, "bear", False), (5, 8, "bull", True)]
    assert [f[3] for f in found] == [pytest.approx(100 * (80 / 110 - 1)), pytest.approx(50)]
    assert market_cycles(daily(spark, rows[:2])).count() == 0 and market_cycles(daily(spark, [])).count() == 0


def test_correlations_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(comovement, "BLOCK_ASSETS", 3)
    gains = {f"c{i}": [((i + 2) * (d + 3) ** 2 % 17) / 10 * 10.0 ** (-100 * (i == 4)) for d in range(9)] for i in range(12)}
    gains["flat"], gains["once"] = [0.1] * 9, [0.5]
    rows = [(c, DAY(2024, 1, d + 1), 1.0, 1.0, 1.0, g) for c, line in gains.items() for d, g in enumerate(line)]
    found = {(r.asset_a, r.asset_b): (r.n_days, r.correlation) for r in comovement.return_correlations(daily(spark, rows + rows[:5])).collect()}
    assert sorted(found) == sorted((a, b) for a in gains for b in gains if a < b)
    for (a, b), (n_days, value) in found.items():
        if {a, b} & {"flat", "once"}:
            assert value is None and n_days == (1 if "once" in (a, b) else 9)
        else:
            scale = lambda c: [g / max(gains[c]) for g in gains[c]]
            assert value == pytest.approx(statistics.correlation(scale(a), scale(b)))


SAVED = {
    "moving average": "SELECT coin_id, date, price, AVG(price) OVER (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    " AS ma_7d FROM crypto_market_data WHERE date > NOW() - INTERVAL '3 months' ORDER BY coin_id, date DESC;",
    "volatility": "WITH m AS (SELECT coin_id, STDDEV(daily_return) * 100 AS v FROM crypto_market_data WHERE date > NOW() - INTERVAL '30 days'"
    " GROUP BY coin_id) SELECT coin_id, v, RANK() OVER (ORDER BY v DESC) AS risk_rank FROM m ORDER BY risk_rank ASC;",
    "volume share": "SELECT coin_id, date, volume / SUM(volume) OVER (PARTITION BY coin_id, DATE_TRUNC('month', date)) * 100 AS pct"
    " FROM crypto_market_data WHERE date > NOW() - INTERVAL '2 months'",
    "growth days": "WITH s AS (SELECT coin_id, EXTRACT(YEAR FROM date) AS year, AVG(daily_return) AS a, STDDEV(daily_return) AS d FROM crypto_market_data"
    " GROUP BY coin_id, EXTRACT(YEAR FROM date)) SELECT m.coin_id, (m.daily_return - s.a) / NULLIF(s.d, 0) AS z FROM crypto_market_data m"
    " JOIN s ON m.coin_id = s.coin_id AND EXTRACT(YEAR FROM m.date) = s.year WHERE m.daily_return - s.a > -1",
    "price variation": "select coin as coin_id, STDDEV(price) / AVG(price) * 100 as cv FROM CryptoCurrency_Prices"
    " WHERE price_timestamp > NOW() - INTERVAL '30 days' GROUP BY coin",
    "pump days": "SELECT p1.coin, (p1.price - p2.price) / p2.price * 100 AS growth FROM cryptocurrency_prices p1 JOIN cryptocurrency_prices p2"
    " ON p1.coin = p2.coin AND p2.price_timestamp = p1.price_timestamp - INTERVAL '1 day' WHERE (p1.price - p2.price) / p2.price > 0.10",
    "monthly volume": "SELECT coin, DATE_TRUNC('month', price_timestamp) AS mes, SUM(volume) AS total FROM cryptocurrency_prices"
    " GROUP BY coin, mes ORDER BY mes DESC, total DESC;",
}


@pytest.mark.parametrize("name", sorted(SAVED))
def test_saved_texts_run(spark, tmp_path_factory, name):
    folder = str(tmp_path_factory.mktemp("tables"))
    today = dt.date.today()
    days = [today - dt.timedelta(days=n) for n in (3, 2, 1)]
    daily(spark, [("a", d, p, 0.0, 1.0, p / 100) for d, p in zip(days, (1.0, 2.0, 4.0))]).write.parquet(f"{folder}/asset_daily.parquet")
    stamps = [dt.datetime(d.year, d.month, d.day) for d in days]
    spark.createDataFrame([(i, "a", t, 2.0**i, 1.0, 1.0) for i, t in enumerate(stamps)], ASSET_PRICES).write.parquet(f"{folder}/asset_prices")
    assert run_sql(spark, folder, SAVED[name]).count() > 0
    assert not spark.catalog.tableExists("crypto_market_data")


def test_repair_fills_chooses_and_switches_at_once(spark, scratch):
    day = lambda n, h=0: dt.datetime(2024, 1, n, h)
    stored = [(0, "a", day(1), 1.0, 1.0, 1.0), (5, "a", day(9), 5.0, 1.0, 1.0), (5, "a", day(9), 5.0, 2.0, 0.5), (1, "a", day(9, 7), 2.0, 2.0, 2.0),
              (2, "b", day(1), NAN, 1.0, 1.0), (3, "b", day(2), 1.0, None, 1.0), (4, "b", day(3), 1.0, 0.0, 1.0)]
    stored = spark.createDataFrame(stored, ASSET_PRICES)
    landed = payload_rows(spark, [("a", "2024-01-05 00:00:00", 0, 3, 10.0)])
    store = TableStore(os.path.join(scratch, "store"))
    fix = lambda rows: repair.repair_stored_tables(spark, rows, landed, universe(spark, "a"), store, as_of="2024-01-09 12:00:00")
    first = fix(stored)
    rows = [tuple(r) for r in first.prices.orderBy("row_index").collect()]
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert [r[1:3] for r in rows] == [("a", day(d)) for d in (1, 2, 3, 9)] + [("a", day(9, 7)), ("b", day(3))]
    assert rows[0][3] == 10.0 and rows[3][3:] == (5.0, 2.0, 0.5)
    metrics = {(r.coin, r.price_timestamp): r for r in first.metrics.collect()}
    assert set(metrics) == {r[1:3] for r in rows}
    assert metrics["a", day(9, 7)].price_change_24h == pytest.approx(-60.0)
    assert store.read(spark, "quarantine").count() == 2
    again = fix(first.prices)
    assert sorted(map(tuple, again.prices.collect())) == rows
    assert sorted(map(str, again.metrics.collect())) == sorted(map(str, metrics.values()))

    with pytest.raises(KeyboardInterrupt):
        with store.new_version(spark) as version:
            version.replace("prices", stored)
            raise KeyboardInterrupt
    assert sorted(map(tuple, store.read(spark, "prices").collect())) == rows
    assert fix(store.read(spark, "prices")).prices.count() == len(rows)


def test_elements_that_are_no_pairs_keep_their_list(spark):
    text = json.dumps({"prices": [5, [2, 3], "x", None, {"a": 1}], "market_caps": [], "total_volumes": [[2, 7]]})
    landed = spark.createDataFrame([("a", "usd", dt.datetime(2024, 1, 1), text)], "coin_id string, vs_currency string, fetched_at timestamp_ntz, payload string")
    assert pl.payload_validation(landed, universe(spark, "a")).count() == 0
    points = pl.read_market_chart(landed).where("series = 'prices'").orderBy("pos").collect()
    assert [(r.ts, r.value) for r in points] == [(None, None), (2, 3.0), (None, None), (None, None), (None, None)]
    assert pl.extract_universe(landed, universe(spark, "a")).first().n_prices == 5
    ticks = {(r.seq, r.price, r.volume) for r in pl.extract_ticks(landed, universe(spark, "a")).collect()}
    assert (1, 3.0, 7.0) in ticks and len(ticks) == 5


def test_forecast_starts_from_the_newest_day(spark):
    rows = [("a", DAY(2024, 1, d), 10.0 * d, 1.0, 1.0, 0.1) for d in range(1, 6)] + [("a", DAY(2024, 1, 6), 60.0, 1.0, 1.0, None)]
    found = next_day_return_forecast(daily(spark, rows)).first()
    assert (found.last_date, found.forecast_date, found.last_price, found.last_return) == (DAY(2024, 1, 6), DAY(2024, 1, 7), 60.0, 0.1)


def test_monthly_targets_by_hand(spark):
    rows = [("a", DAY(2024, m, d), p, 1.0, 1.0, r) for m, d, p, r in (
        (1, 1, 100.0, 0.0), (1, 2, 100.0, 0.2), (2, 1, 104.0, 0.0), (2, 2, 110.0, 0.1), (4, 1, 50.0, 0.0), (4, 2, 50.0, 0.1))]
    found = {r.month.month: r for r in monthly_kpi_targets(daily(spark, rows)).collect()}
    assert found[2].profitability_pct == pytest.approx(10) and found[2].volatility_change_pct == pytest.approx(-50)
    assert found[2].meets_all_targets and found[4].meets_all_targets is None and found[1].volatility_change_pct is None


def test_report_and_preview_by_hand(spark):
    stamp = [dt.datetime(2024, 1, d) for d in (1, 2, 2)]
    prices = spark.createDataFrame([(i, "a", t, p, 1.0, 1.0) for i, (t, p) in enumerate(zip(stamp, (1.0, 2.0, 3.0)))], ASSET_PRICES)
    metrics = spark.createDataFrame([("a", stamp[0], *[1.0] * 9)], ASSET_METRICS)
    found = [(r.section, r.position, json.loads(r.detail)) for r in verify_report(prices, metrics, "a").collect()]
    assert [d["price"] for s, _, d in sorted(found, key=str) if s == "latest_prices"] == [3.0, 2.0, 1.0]
    assert sorted(list(d.values())[1] for s, _, d in found if s == "counts") == [1, 3]
    assert len([1 for s, *_ in found if s == "prices_metrics_join"]) == 1
    kpi = daily(spark, [(c, DAY(2024, 1, d), float(d), 1.0, 1.0, 0.0) for c in "ab" for d in (1, 2, 3)])
    assert [(r.coin_id, r.date.day) for r in preview_tail(kpi).collect()] == [("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]
