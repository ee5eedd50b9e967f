"""Exact copies against a plain grouping of the normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketframe.llm.exact_copies import group_exact_copies, without_exact_copies

SHAPE = "doc_id long, text string, run long, key string, head string, edge string, row string, size int, first string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: blanks that differ, one text with very many copies, long ones, NULLs and repeated rows."""
    rng = random.Random(5)
    texts = ["many  copies"] * 700 + ["a b", "a\tb", "a \n b", " a b", "A b", None, "", None, " ", "\n", "ä b", "x" * 200_000, "x" * 200_000]
    texts += ["same start of twenty-four letters and more " + rng.choice("ab") + rng.choice(" \t") for _ in range(60)]
    out = [(i, t) for i, t in enumerate(texts)] + [(3, "many copies"), (3, "other"), (3, "other"), (None, "other"), (None, "alone"), (None, "alone")]
    rng.shuffle(out)
    return [(i, t, 1, "k", "h", "e", "r", 2, "f") for i, t in out]


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_a_plain_grouping(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = group_exact_copies(spark, spark.createDataFrame(rows, SHAPE).repartition(6)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(_plain(text), []).append(i)
    expected = sorted(
        (str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_group_stays_whole(spark, rows):
    kept = without_exact_copies(spark, spark.createDataFrame(rows, SHAPE).repartition(6))
    assert kept.columns == ["doc_id", "text", "run", "key", "head", "edge", "row", "size", "first"]
    kept = kept.collect()
    assert set(map(tuple, kept)) <= set(rows)
    assert sorted(_plain(r.text) for r in kept) == sorted({_plain(t) for _, t, *_ in rows})
    assert {r.doc_id for r in kept if _plain(r.text) == "many copies"} == {0}


def test_no_rows(spark):
    none = spark.createDataFrame([], SHAPE)
    assert not group_exact_copies(spark, none).collect()
    assert not without_exact_copies(spark, none).collect()
