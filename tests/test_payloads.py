"""Payload validation, decoding and alignment against a plain-Python brute force."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from marketframe.sources import payloads as pl
from marketframe.sources.tables import read_table
from tests.conftest import data_dir

LISTS = ["prices", "market_caps", "total_volumes"]


def _doc(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _reason(row, tracked):
    if row["coin_id"] not in tracked:
        return "untracked"
    if row["vs_currency"] != "usd":
        return "currency"
    if row["payload"] is None:
        return "null_payload"
    doc = _doc(row["payload"])
    if doc is None:
        return "invalid_json"
    if not all(isinstance(doc.get(k), list) for k in LISTS):
        return "missing_list"
    if not doc["prices"]:
        return "empty_prices"
    return None


def _num(x):
    return None if x is None else float(x)


def _align(row):
    doc = _doc(row["payload"])
    out = []
    vols = doc.get("total_volumes") if isinstance(doc.get("total_volumes"), list) else []
    caps = doc.get("market_caps") if isinstance(doc.get("market_caps"), list) else []
    for seq, (t, v) in enumerate(doc["prices"]):
        vm = [(i, p[1]) for i, p in enumerate(vols) if t is not None and p[0] == t] or [(None, None)]
        cm = [(i, p[1]) for i, p in enumerate(caps) if t is not None and p[0] == t] or [(None, None)]
        for vi, vv in vm:
            for ci, cv in cm:
                out.append((row["coin_id"], row["fetched_at"], None if t is None else int(t), _num(v), _num(vv),
                            _num(cv), seq, vi, ci))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(spark, request):
    folder = data_dir(request.param)
    payloads = read_table(spark, folder, "chart_payloads")
    universe = read_table(spark, folder, "asset_universe")
    rows = [r.asDict() for r in payloads.collect()]
    tracked = {r["coin_id"] for r in universe.collect() if r["tracked"]}
    return payloads, universe, rows, tracked


def test_validation_reasons(landed):
    payloads, universe, rows, tracked = landed
    want = Counter((r["coin_id"], r["fetched_at"], _reason(r, tracked)) for r in rows if _reason(r, tracked))
    got = Counter(tuple(r) for r in pl.payload_validation(payloads, universe).select("coin_id", "fetched_at", "reason").collect())
    assert got == want


def test_read_market_chart_rows(landed):
    payloads, _, rows, _ = landed
    want = Counter()
    for r in rows:
        doc = _doc(r["payload"])
        if doc is None:
            continue
        for k in LISTS:
            if isinstance(doc.get(k), list):
                for pos, (t, v) in enumerate(doc[k]):
                    want[(r["coin_id"], k, pos, None if t is None else int(t), _num(v))] += 1
    got = Counter(tuple(x) for x in pl.read_market_chart(payloads).select("coin_id", "series", "pos", "ts", "value").collect())
    assert got == want


def test_align_series_counts_each_distinct_row_once(landed):
    payloads, _, rows, _ = landed
    distinct = {tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in rows}.values()
    want = Counter()
    for r in distinct:
        doc = _doc(r["payload"])
        if doc is not None and isinstance(doc.get("prices"), list):
            want.update(_align(r))
    got = Counter(tuple(x) for x in pl.align_series(payloads).collect())
    assert got == want


def test_extract_universe_and_ticks(landed):
    payloads, universe, rows, tracked = landed
    usable = [r for r in rows if _reason(r, tracked) is None]
    best = {}
    for r in usable:
        cur = best.get(r["coin_id"])
        if cur is None or (r["fetched_at"], r["payload"].encode()) > (cur["fetched_at"], cur["payload"].encode()):
            best[r["coin_id"]] = r
    chosen = {(c, r["fetched_at"], len(_doc(r["payload"])["prices"])) for c, r in best.items()}
    got = {tuple(x) for x in pl.extract_universe(payloads, universe).collect()}
    assert got == chosen
    want = Counter(t for r in best.values() for t in _align(r))
    assert Counter(tuple(x) for x in pl.extract_ticks(payloads, universe).collect()) == want


def test_skips_bad_payloads_and_keeps_good_ones(spark):
    # Landed rows made up for the test: one good, one truncated, one without market_caps.
    good = '{"prices":[[1000,1.5],[2000,2.5]],"market_caps":[[1000,10],[1000,11]],"total_volumes":[[1000,5],[3000,6]]}'
    rows = [
        ("a", "usd", "2024-01-01 00:00:00", good),
        ("b", "usd", "2024-01-01 00:00:00", '{"prices":[[1000,1.5]'),
        ("c", "usd", "2024-01-01 00:00:00", '{"prices":[[1000,1.5]],"total_volumes":[]}'),
        ("a", "eur", "2024-02-01 00:00:00", good),
    ]
    payloads = spark.createDataFrame(rows, "coin_id string, vs_currency string, fetched_at string, payload string")
    payloads = payloads.selectExpr("coin_id", "vs_currency", "cast(fetched_at as timestamp_ntz) fetched_at", "payload")
    universe = spark.createDataFrame([(c, c.upper(), c, True, None, None) for c in "abc"],
                                     "coin_id string, symbol string, name string, tracked boolean, listed_on date, category string")
    reasons = {r["coin_id"] + r["vs_currency"]: r["reason"] for r in pl.payload_validation(payloads, universe).collect()}
    assert reasons == {"busd": "invalid_json", "cusd": "missing_list", "aeur": "currency"}
    ticks = sorted(tuple(r) for r in pl.extract_ticks(payloads, universe)
                   .select("timestamp", "price", "volume", "market_cap", "seq", "volume_pos", "market_cap_pos").collect())
    assert ticks == [(1000, 1.5, 5.0, 10.0, 0, 0, 0), (1000, 1.5, 5.0, 11.0, 0, 0, 1), (2000, 2.5, None, None, 1, None, None)]


def test_strict_payloads(spark):
    # Payload texts made up for the test: trailing text, a list given as a string, text in a pair.
    texts = ['{"prices":[[1,2]]} xx', '{"prices":"[[1,2]]","market_caps":[[1,2]]}', '{"prices":[[1,"x"],[2,3]]}', None]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, payload string")
    got = {r["id"]: (r["is_object"], r["prices_list"]) for r in pl.parse_payloads(frame).collect()}
    assert got == {0: (False, None), 1: (True, None), 2: (True, [[1.0, None], [2.0, 3.0]]), 3: (False, None)}
