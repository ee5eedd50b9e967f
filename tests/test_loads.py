"""Full and incremental loads, key enforcement, marks and row numbering."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketframe.operators.clean import clean_daily_series
from marketframe.operators.indexing import batch_row_index
from marketframe.operators.quality import QualityGateError
from marketframe.plans import jobs, loads
from marketframe.schemas import ASSET_PRICES
from marketframe.sources.tables import TableStore, read_table
from tests.conftest import data_dir

DAY = 86_400_000
JAN1 = 1704067200000  # 2024-01-01 00:00:00 UTC


def payload_rows(spark, specs):
    """Landed rows made up for the test: specs of (coin, fetched_at, first_day_index, n_days, price0)."""
    rows = []
    for coin, fetched, first, n, p0 in specs:
        ts = [JAN1 + (first + i) * DAY for i in range(n)]
        doc = {
            "prices": [[t, p0 + i] for i, t in enumerate(ts)],
            "market_caps": [[t, 1000.0 + i] for i, t in enumerate(ts)],
            "total_volumes": [[t, 10.0 + i] for i, t in enumerate(ts)],
        }
        rows.append((coin, "usd", fetched, json.dumps(doc)))
    df = spark.createDataFrame(rows, "coin_id string, vs_currency string, fetched_at string, payload string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def universe(spark, coins):
    return spark.createDataFrame(
        [(c, c.upper(), c, True, None, None) for c in coins],
        "coin_id string, symbol string, name string, tracked boolean, listed_on date, category string",
    )


def test_full_refresh_replaces_tables_and_numbers_rows(spark, scratch):
    store = TableStore(os.path.join(scratch, "store"))
    first = payload_rows(spark, [("a", "2024-01-05 00:00:00", 0, 3, 10.0)])
    loads.full_refresh_load(spark, first, universe(spark, "ab"), store, as_of="2024-01-03 12:00:00")
    later = payload_rows(spark, [("b", "2024-01-06 00:00:00", 0, 4, 5.0), ("a", "2024-01-06 00:00:00", 1, 3, 20.0)])
    result = loads.full_refresh_load(spark, later, universe(spark, "ab"), store, as_of="2024-01-04 12:00:00")
    rows = sorted(store.read(spark, "prices").collect(), key=lambda r: r["row_index"])
    assert [(r["coin"], r["price_timestamp"].day) for r in rows] == [("a", 2), ("a", 3), ("a", 4)] + [
        ("b", d) for d in (1, 2, 3, 4)]
    assert [r["row_index"] for r in rows] == list(range(7))
    assert sorted(result.prices.collect()) == sorted(rows)
    assert store.read(spark, "metrics").count() == 7
    assert [r["status"] for r in result.report] == ["pass", "pass", "pass"]


def test_full_refresh_leaves_tables_on_empty_input(spark, scratch):
    store = TableStore(os.path.join(scratch, "store"))
    loads.full_refresh_load(spark, payload_rows(spark, [("a", "2024-01-05 00:00:00", 0, 3, 10.0)]),
                            universe(spark, "a"), store, as_of="2024-01-03 00:00:00")
    before = sorted(store.read(spark, "prices").collect())
    nothing = payload_rows(spark, [("zzz", "2024-01-05 00:00:00", 0, 3, 10.0)])
    result = loads.full_refresh_load(spark, nothing, universe(spark, "a"), store)
    assert result.prices.count() == 0
    assert sorted(store.read(spark, "prices").collect()) == before


def test_full_refresh_gate_raises_after_write(spark, scratch):
    store = TableStore(os.path.join(scratch, "store"))
    with pytest.raises(QualityGateError):
        loads.full_refresh_load(spark, payload_rows(spark, [("a", "2024-01-05 00:00:00", 0, 3, 10.0)]),
                                universe(spark, "a"), store, as_of="2024-03-01 00:00:00")
    assert store.read(spark, "prices").count() == 3


def test_incremental_mark_is_global_and_rerun_adds_nothing(spark, scratch):
    store = TableStore(os.path.join(scratch, "store"))
    loads.full_refresh_load(spark, payload_rows(spark, [("a", "2024-01-10 00:00:00", 0, 10, 10.0)]),
                            universe(spark, "ab"), store, as_of="2024-01-10 12:00:00")
    offer = payload_rows(spark, [("a", "2024-01-12 00:00:00", 0, 11, 10.0), ("b", "2024-01-12 00:00:00", 8, 1, 3.0)])
    result = loads.incremental_load(spark, offer, universe(spark, "ab"), store, as_of="2024-01-11 12:00:00")
    appended = [(r["coin"], r["price_timestamp"], r["row_index"]) for r in result.prices.collect()]
    assert appended == [("a", dt.datetime(2024, 1, 11), 0)]
    again = loads.incremental_load(spark, offer, universe(spark, "ab"), store, as_of="2024-01-11 12:00:00")
    assert again.prices.count() == 0 and again.metrics.count() == 0
    assert store.read(spark, "prices").count() == 11
    missed = loads.missed_by_incremental(offer, universe(spark, "ab"), store.read(spark, "prices")).collect()
    assert [(r["coin"], r["price_timestamp"]) for r in missed] == [("b", dt.datetime(2024, 1, 9))]


def test_incremental_kpis_match_full_refresh(spark, scratch):
    offer = payload_rows(spark, [("a", "2024-03-01 00:00:00", 0, 45, 10.0)])
    full = TableStore(os.path.join(scratch, "full"))
    loads.full_refresh_load(spark, offer, universe(spark, "a"), full, as_of="2024-02-14 12:00:00")
    part = TableStore(os.path.join(scratch, "part"))
    prefix = payload_rows(spark, [("a", "2024-01-31 00:00:00", 0, 30, 10.0)])
    loads.full_refresh_load(spark, prefix, universe(spark, "a"), part, as_of="2024-01-30 12:00:00")
    loads.incremental_load(spark, offer, universe(spark, "a"), part, as_of="2024-02-14 12:00:00")
    def strip(df):
        return sorted(tuple(r) for r in df.drop("row_index").collect())

    assert strip(part.read(spark, "prices")) == strip(full.read(spark, "prices"))
    assert strip(part.read(spark, "metrics")) == strip(full.read(spark, "metrics"))


def test_metrics_mark_fills_a_lost_metrics_write(spark, scratch):
    store = TableStore(os.path.join(scratch, "store"))
    offer = payload_rows(spark, [("a", "2024-01-10 00:00:00", 0, 10, 10.0)])
    loads.full_refresh_load(spark, offer, universe(spark, "a"), store, as_of="2024-01-10 12:00:00")
    kept = store.read(spark, "metrics").filter(F.col("price_timestamp") < F.lit("2024-01-08").cast("timestamp_ntz"))
    store.replace("metrics", spark.createDataFrame(kept.collect(), kept.schema))
    result = loads.incremental_load(spark, offer, universe(spark, "a"), store, as_of="2024-01-10 12:00:00")
    assert result.prices.count() == 0
    assert result.metrics.count() == 3
    assert store.read(spark, "metrics").count() == 10


def test_enforce_keys_lists_each_violation(spark):
    d = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 2)), ("b", dt.date(2024, 1, 3))],
        "coin_id string, date date",
    )
    stored = spark.createDataFrame(
        [(0, "a", dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0), (1, "b", dt.datetime(2024, 1, 3, 6), 1.0, 1.0, 1.0)],
        "row_index bigint, coin string, price_timestamp timestamp_ntz, price double, volume double, market_cap double",
    )
    got = sorted((r["coin_id"] or "", r["violation"], r["n_rows"]) for r in loads.enforce_keys(d, stored).collect())
    assert got == [("", "null_key", 1), ("a", "repeated", 2), ("a", "stored", 2)]
    with pytest.raises(loads.KeyViolationError):
        loads.refuse_violations(loads.enforce_keys(d, stored))


def test_row_index_is_dense_in_coin_then_day_order(spark):
    clean = clean_daily_series(read_table(spark, data_dir("sf0.01"), "market_ticks"))
    rows = batch_row_index(clean).collect()
    want = sorted(((r["coin_id"].encode(), r["date"]) for r in rows))
    got = [(r["coin_id"].encode(), r["date"]) for r in sorted(rows, key=lambda r: r["row_index"])]
    assert got == want
    assert sorted(r["row_index"] for r in rows) == list(range(len(rows)))


def test_write_prices_returns_exactly_the_appended_rows(spark, scratch):
    clean = clean_daily_series(read_table(spark, data_dir("sf0.001"), "market_ticks"))
    path = os.path.join(scratch, "prices")
    first = loads.write_prices(spark, clean, path)
    second = loads.write_prices(spark, clean.limit(0), path)
    assert second.count() == 0
    assert spark.read.parquet(path).count() == first.count() == clean.count()


def test_pipeline_in_both_modes_and_table_creation(spark, scratch):
    from marketframe.sources.tables import create_tables, union_assets

    store = TableStore(os.path.join(scratch, "store"))
    create_tables(spark, store)
    create_tables(spark, store)
    assert store.read(spark, "prices").count() == 0
    offer = payload_rows(spark, [("a", "2024-01-05 00:00:00", 0, 3, 10.0)])
    full = loads.run_pipeline(spark, offer, universe(spark, "a"), store, as_of="2024-01-03 12:00:00", preview=False)
    assert full.prices.count() == 3
    more = union_assets([offer, payload_rows(spark, [("a", "2024-01-06 00:00:00", 0, 4, 10.0)])])
    inc = loads.run_pipeline(spark, more, universe(spark, "a"), store, incremental=True, as_of="2024-01-04 12:00:00",
                             preview=False)
    assert [r["price_timestamp"].day for r in inc.prices.collect()] == [4]


def test_every_check_can_fail_a_run(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    row = (0, "a", day, 1.0, 1.0, 1.0)
    stores = {"good": [row], "bad": [row, row, (1, "b", day, None, None, None)], "none": []}
    for name, rows in stores.items():
        spark.createDataFrame(rows, ASSET_PRICES).write.parquet(f"{scratch}/{name}/asset_prices")
    late, now = {"as_of": "2024-02-01 00:00:00"}, {"as_of": "2024-01-02 00:00:00"}
    cases = [(jobs.dq_null_keys, "bad", {}, {}), (jobs.dq_null_measures, "bad", {}, {}), (jobs.dq_duplicate_keys, "bad", {}, {}),
             (jobs.dq_duplicate_groups, "bad", {}, {}), (jobs.dq_not_empty, "none", {}, {}),
             (jobs.dq_freshness, "good", late, now), (jobs.dq_freshness_elapsed, "good", late, now)]
    for check, failing, options, fine in cases:
        check(spark, f"{scratch}/good", gate=True, **fine)
        with pytest.raises(QualityGateError):
            check(spark, f"{scratch}/{failing}", gate=True, **options)


def test_backfill_merges_all_payloads(spark, scratch):
    store = TableStore(os.path.join(scratch, "store"))
    landed = payload_rows(spark, [
        ("a", "2023-01-05 00:00:00", -365, 3, 10.0),
        ("a", "2024-01-04 00:00:00", 0, 3, 20.0), ("a", "2024-01-05 00:00:00", 1, 3, 30.0),
        ("a", "2024-01-05 00:00:00", 3, 1, 9.0), ("a", "2024-01-05 00:00:00", 3, 1, 10.0),
        ("a", "2024-01-09 00:00:00", 0.5, 5, 70.0), ("other", "2024-01-05 00:00:00", 0, 3, 1.0),
    ])
    run = lambda rows: loads.backfill_history(spark, rows, universe(spark, "a"), store, as_of="2024-01-05 12:00:00")
    first = [tuple(r) for r in run(landed).prices.orderBy("row_index").collect()]
    # The earliest tick of a day wins, then the newest payload, then the greatest text.
    assert [(r[0], str(r[2])[:10], r[3]) for r in first] == [
        (0, "2023-01-01", 10.0), (1, "2023-01-02", 11.0), (2, "2023-01-03", 12.0), (3, "2024-01-01", 20.0),
        (4, "2024-01-02", 30.0), (5, "2024-01-03", 31.0), (6, "2024-01-04", 9.0), (7, "2024-01-05", 74.0)]
    assert store.read(spark, "metrics").count() == 8
    again = run(landed.union(landed).repartition(3, "payload"))
    assert [tuple(r) for r in again.prices.orderBy("row_index").collect()] == first
    assert run(landed.where("coin_id = 'other'")).prices.isEmpty()
    assert store.read(spark, "prices").count() == 8
