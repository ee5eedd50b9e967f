"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketframe.llm import spelling
from marketframe.llm.spelling import spelling_variants, word_runs


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int], times: int) -> set:
    out, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _near(word, o))
        best = near[0] if near and -near[0][0] >= times * n else None
        forms[word] = best[1] if best else None
        out[word] = (n, len(near), -best[0] if best else None)
    root = lambda w: root(forms[w]) if forms[w] else w
    return {(w, forms[w], root(w), *out[w]) for w in counts}


def _words() -> list[str]:
    """Made-up words with slips of one letter, repeated letters, accents and some that end alike."""
    rng = random.Random(8)
    letters = "aabcé"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 11))) for _ in range(60)]
    words = [w for w in stems for _ in range(rng.choice((2, 5, 40, 450)))]
    for word in rng.sample(words, 900):
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice(["", rng.choice(letters), word[at] * 2]) + word[at + 1 :]] * rng.choice((1, 2, 3))
    return words + ["aaaaaaaa"] * 200 + ["aaaaaaa"] * 3 + ["aaaaaaaaa"] * 2 + ["𝒳aaaaaaa"] * 2


@pytest.mark.parametrize("part_words", [20_000, 30])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    words = _words()
    rows = spark.createDataFrame([(w, 1, "x") for w in [*words, None, "", "short"]], "word string, n int, up string")
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    found = spelling_variants(spark, rows.repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _expected(counts, 10)


def test_very_long_words(spark):
    long = "ab" * 20_000
    rows = [(w,) for w in (long, long, long + "a", long + "a", long[:-1] + "c", long[:-1] + "c")]
    found = {r.n_near for r in spelling_variants(spark, spark.createDataFrame(rows, "word string")).collect()}
    assert found == {1, 2}


def test_runs_of_letters(spark):
    texts = [(1, "A-Telephone ÉCRITURE7letters, SHORT underscore_separated"), (2, None), (None, "Zeppelin")]
    found = word_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "telephone"), (1, "Écriture"), (1, "letters"), (1, "underscore"), (1, "separated"), (None, "zeppelin")
    }


def test_no_words(spark):
    assert not spelling_variants(spark, spark.createDataFrame([], "word string")).collect()
    with pytest.raises(ValueError):
        spelling_variants(spark, spark.range(1).select(F.lit("w").alias("word")), times=1)
