"""Corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.embedding_join import facing_blocks, join_embeddings
from marketframe.llm.fingerprints import add, compare_fingerprints, fingerprint, fingerprint_documents
from marketframe.llm.mixing import mix_sources, mixed_documents
from marketframe.llm.ngram_join import join_ngrams, one_of_each
from marketframe.llm.personal_data import personal_data, redacted_documents, span_list
from marketframe.llm.quality import score_quality, without_low_quality
from marketframe.llm.repeated_passages import COLUMNS, _packed, _unpacked, compare, remove_repeated_passages, sampled_suffixes
from marketframe.llm.sharding import shard_documents
from marketframe.llm.staging import Staging
from marketframe.llm.tokenizing import decode_documents, encode_documents
from marketframe.llm.toxicity import FINDINGS, MARKS, WORD, LexiconAutomaton, _findings, _starts, learn_terms, score_toxicity

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, size string, target string"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))


@pytest.fixture(scope="module")
def rows():
    """Random texts, exact and near copies, shared passages, blanks, NULLs and one very long text."""
    rng = random.Random(11)
    texts = [" ".join(_word(rng) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    passage = " ".join(_word(rng) for _ in range(60))
    texts += [texts[3], texts[3], passage, f"{texts[5]}\n{passage} {texts[6]}", f"{passage} {passage}"]
    for _ in range(12):
        words = texts[7].split() + passage.split()
        words[rng.randrange(len(words))] = _word(rng)
        texts.append(" ".join(words))
    texts += [None, "", " \t\n ", "ab " * 9000, "a", "A b\tC", "a B c", " ".join(_word(rng) for _ in range(20_000))]
    return [(i, t, "xx", [None, "b", "a", "a"][i % 4], 1, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SHAPE).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SHAPE)


def _components(size: int, linked) -> list[int]:
    root = list(range(size))
    for a in range(size):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test"))
    got = {r["node"]: r["component"] for r in found.collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_ngram_join_equals_brute_force(spark, docs, rows, words, percent):
    sets = []
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate({i: i + 32 for i in range(65, 91)}))
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_ngrams(spark, docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), c) for i, c in enumerate(_components(len(sets), linked))}


def test_one_document_of_each_group_stays(spark, docs, none):
    kept = one_of_each(spark, docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 3 in ids and not {60, 61} & ids
    assert one_of_each(spark, none).count() == 0


def test_rows_with_null_and_repeated_ids_are_kept_apart(spark):
    texts = [f"{i} one two three four five six {i}" for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[2]), (4, texts[3]), (4, texts[3]), (4, texts[4]), (5, None), (None, None)]
    frame = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string").repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in one_of_each(spark, frame).collect()]
    expected = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (4, texts[3]), (4, texts[4]), (5, None), (None, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)
    mixed = [(r["doc_id"], r["text"]) for r in mixed_documents(spark, frame, share=2.0).collect()]
    assert sorted(mixed, key=str) == sorted([r for r in rows if r[1]] * 2, key=str)


def _without_repeats(rows) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - 99):
            piece = data[start : start + 100]
            if piece in seen:
                gone[start : start + 100] = True
            seen.add(piece)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        expected[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_passages_equal_brute_force(spark, docs, rows, none):
    found = remove_repeated_passages(spark, docs).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _without_repeats(rows)
    assert remove_repeated_passages(spark, none).count() == 0


def _around_phrase(count: int, size: int) -> list[str]:
    """Random letters around one phrase, made up for the test."""
    rng = random.Random(size)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    phrase = letters(size)
    return [letters(150) + phrase + letters(150) for _ in range(count)]


def test_phrase_in_very_many_surroundings_equals_brute_force(spark):
    texts = _around_phrase(700, 60)
    texts += [texts[i][60:180] + texts[i + 1][180:] for i in range(0, 60, 2)] + [texts[i][170:300] for i in range(5)]
    rows = list(enumerate(texts))
    found = remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _without_repeats(rows)


def test_passages_that_share_only_a_short_phrase_are_not_looked_into():
    texts = [t.encode() for t in _around_phrase(40, 60)]
    samples = sampled_suffixes(np.arange(40), texts)
    assert len(np.unique(samples["core"])) < len(samples["core"])
    assert [len(found["doc"]) for found in compare(samples, local=False)[:2]] == [0, 0]


def test_packed_rows_hold_few_bytes_besides_their_hashes():
    rng = np.random.default_rng(2)
    values = {"core": rng.integers(0, 2**64, 60_000, dtype=np.uint64), "doc": np.repeat([-9, 70_001, 2**40], 20_000),
              "start": np.tile(np.arange(20_000), 3), "size": np.full(60_000, 100)}
    rows = {c: np.asarray(values.get(c, np.zeros(60_000))).astype(t) for c, t in COLUMNS.items()}
    packs = [data for frame in _packed(rows, [], 7) for data in frame["data"]]
    assert np.count_nonzero(np.frombuffer(b"".join(packs), np.uint8)) < 10.1 * 60_000
    table = lambda r: sorted(zip(*(r[c].tolist() for c in COLUMNS), strict=True))
    assert table(_unpacked(packs)) == table(rows)


def test_repeated_passages_shuffle_the_texts_once(spark, scratch, docs, capsys):
    docs.write.parquet(f"{scratch}/docs")
    fixed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in fixed}
    try:
        for name, value in fixed.items():
            spark.conf.set(name, value)
        remove_repeated_passages(spark, spark.read.parquet(f"{scratch}/docs")).explain("formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plan = capsys.readouterr().out
    for kind in (r"Exchange\s*\nInput", r"ReusedExchange.*\nOutput"):
        shuffled = re.findall(rf"\(\d+\) {kind} \[\d+\]: \[(.*)\]", plan)
        assert sum("text#" in columns for columns in shuffled) == 1


def test_embedding_join_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(scale=0.25, size=8)).tolist() for i in range(150)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    usable = [bool(v) and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for v, ok in zip(vectors, usable, strict=True)]
    linked = lambda a, b: usable[a] and usable[b] and a != b and unit[a] @ unit[b] >= 0.9
    roots = _components(len(vectors), linked)
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: tuple(r)[1:] for r in join_embeddings(spark, frame).collect()}
    everyone = range(len(vectors))
    assert got == {a: (sum(bool(linked(a, b)) for b in everyone), roots[a], roots[a] == a) for a in everyone}
    assert join_embeddings(spark, frame.limit(0)).count() == 0


def test_embedding_blocks_are_not_shuffled_for_their_partners(spark, scratch, capsys):
    spark.range(4).selectExpr("id AS seat", "binary(string(id)) AS vectors").write.parquet(f"{scratch}/blocks")
    spark.createDataFrame([(0, 0), (0, 3), (2, 3)], "i long, j long").write.parquet(f"{scratch}/pairs")
    facing = facing_blocks(spark.read.parquet(f"{scratch}/blocks"), spark.read.parquet(f"{scratch}/pairs"))
    assert sorted((r["i"], r["j"], bytes(r["vectors_i"]), bytes(r["vectors_j"])) for r in facing.collect()) == [
        (0, 0, b"0", b"0"), (0, 3, b"0", b"3"), (2, 3, b"2", b"3")
    ]
    facing.explain("formatted")
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("vectors" in columns for columns in shuffled)


def test_mix_takes_the_targets(spark, docs, none):
    takes = mix_sources(spark, docs, shards=3).toPandas()
    by_source = takes.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 1
    assert (by_source["target"] <= 2 * by_source["source_size"]).all()
    sizes = takes.groupby("row_key").agg({"taken": "sum", "size": "first"})
    assert (sizes["taken"] <= 2 * sizes["size"]).all()
    total = sizes["size"].sum()
    assert by_source["target"].sum() == pytest.approx(1.5 * total)
    again = mix_sources(spark, docs.repartition(2), shards=3).groupBy("doc_id").agg(F.sum("taken").alias("n"))
    assert {r["doc_id"]: r["n"] for r in again.collect()} == takes.groupby("doc_id")["taken"].sum().to_dict()
    assert mixed_documents(spark, docs).columns == docs.columns
    assert mix_sources(spark, none).count() == 0


def test_shards_are_even_and_mixed(spark, docs, rows, none):
    placed = shard_documents(spark, docs, shards=4).toPandas()
    counts = placed.groupby("shard").size()
    assert counts.sum() == len(rows) and counts.max() - counts.min() <= 1
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    shares = placed.assign(source=placed["source"].fillna("none")).groupby(["source", "shard"]).size()
    assert shares.groupby("source").agg(lambda n: n.max() - n.min()).max() <= 2
    assert shard_documents(spark, none).count() == 0


# Addresses and numbers below are made up for the test.
PERSONAL = [
    "write to a.b@mail.example.com_x@y.org, or +1 (514) 555-8389.",
    "4111 1111 1111 1111 and 4111 1111 1111 1112, 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "é😀 x@y.z 12-3 +12 +123456789012345678 call (212) 555-0143 or 0000000000000",
    "1" * 30_000 + "@" + "a." * 9000, None, "", "x" * 50_000, "a@b.c a@b.c",
]


def _base_spans(text: str | None) -> str:
    text, found = text or "", []
    luhn = lambda x: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(x))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, passes in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ):
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if passes(m)]
    return ",".join(found)


def test_personal_data_keeps_every_exact_match(spark, none):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*PERSONAL, PERSONAL[0]])], "doc_id long, text string")
    found = personal_data(spark, frame.union(frame.limit(1)))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", span_list("base").alias("s")).collect()}
    texts = [*PERSONAL, PERSONAL[0]]
    assert {i: s for i, s in got.items() if s} == {i: _base_spans(t) for i, t in enumerate(texts) if _base_spans(t)}
    assert personal_data(spark, none).count() == 0


def test_redaction_replaces_spans(spark):
    frame = spark.createDataFrame([(1, "mail a@b.cd or 8.8.8.8 now", 7), (2, None, 8), (3, "plain", 9)], "doc_id long, text string, extra int")
    got = {r["doc_id"]: r["text"] for r in redacted_documents(spark, frame).collect()}
    assert got == {1: "mail [EMAIL] or [IP] now", 2: None, 3: "plain"}


def test_fingerprints_add_up(spark):
    frame = spark.createDataFrame([("one two.\nthree", "four", "four\nthree\none two.")], "a string, b string, ab string")
    lanes = lambda c: F.slice(fingerprint(c), 1, 32)
    assert frame.select(add(lanes("a"), lanes("b")) == lanes("ab")).first()[0]


def test_equal_texts_have_equal_fingerprints(docs, rows, none):
    got = {r["doc_id"]: r for r in fingerprint_documents(docs).collect()}
    assert len(got) == len(rows) and got[0]["size"] == "clash"
    assert got[60]["fingerprint"] == got[61]["fingerprint"] == got[3]["fingerprint"] != got[4]["fingerprint"]
    assert fingerprint_documents(none).count() == 0


@pytest.mark.parametrize("shared", [0, 100, 180, 200])
def test_likeness_estimates_the_share_of_common_paragraphs(spark, shared):
    a = "\n".join(f"paragraph {i}" for i in range(200))
    b = "\n".join(f"paragraph {i}" for i in reversed(range(200 - shared, 400 - shared)))
    frame = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    near = compare_fingerprints(frame, "a", {"near": "b"}).first()["near"]
    assert near == 1 if shared == 200 else abs(near - shared / 200) < 0.25


# Symbols after each word are junk made for the test, and "grobwort" is a made-up insult.
def _labelled(spark, spoil):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [_word(rng) for _ in range(rng.randint(20, 60))]
        rows.append((i, " ".join(spoil(words, rng) if i % 2 else words), i % 2))
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    return frame.select("doc_id", "text"), frame.where("label is not null").select("doc_id", "label")


def test_quality_is_learned(spark):
    docs, labels = _labelled(spark, lambda words, rng: [w + "###" for w in words])
    scores = score_quality(spark, docs, labels, learn=F.col("doc_id") % 5 > 0)
    held = scores.join(labels, "doc_id").where("doc_id % 5 = 0").toPandas()
    assert ((held["score"] > 0.5) == (held["label"] == 1)).mean() > 0.95
    assert scores.where("score between 0 and 1").count() == 402
    kept = without_low_quality(spark, docs, labels.withColumn("label", 1 - F.col("label")))
    assert kept.where("doc_id % 2 = 1 and doc_id < 900").count() <= 5
    assert kept.where("doc_id % 2 = 0 and doc_id < 900").count() >= 195
    assert score_quality(spark, docs, labels.limit(0)).where("score = 0.5").count() == 402


def test_toxicity_is_learned_and_catches_misspellings(spark):
    docs, labels = _labelled(spark, lambda words, rng: words[:5] + ["grobwort"] + words[5:])
    more = spark.createDataFrame([(1000, "abc grobwrt deb"), (1001, "abc ecab deb")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark, docs.union(more), labels, learn=F.col("doc_id") % 4 != 2).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(400))
    assert scores[1000] > scores[1001]
    assert scores[900] == scores[901] < 0.3


def test_toxic_words_keep_their_combining_marks(spark):
    # A made-up insult in Devanagari and one with a decomposed accent; each has a mark inside.
    for term in ("गंदाशब्द", "grobwo\u0301rt"):
        docs, labels = _labelled(spark, lambda words, rng, term=term: words[:5] + [term] + words[5:])
        scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark, docs, labels, learn=F.col("doc_id") % 4 != 2).collect()}
        assert all((scores[i] > 0.5) == bool(i % 2) for i in range(400))


def test_toxicity_finds_signs_swaps_and_short_terms(spark):
    # "grobwort" and "vuxy" are made-up insults; half of the texts hold "vuxy" only with a wrong letter.
    def spoil(words, rng):
        place = rng.randrange(8)
        short = "vuxy"[:place] + rng.choice("fghijklmnopqrst") + "vuxy"[place + 1 :] if place < 4 else "vuxy"
        return words[:5] + [short] + words[5:] + ["grobwort"] * (place % 2)

    docs, labels = _labelled(spark, spoil)
    texts = ["abc ecab deb", "abc gr0bwort deb", "abc x/grob*ort deb", "abc grobwotr deb", "abc vuxz deb", "abc vxuy deb", "abc v*xy deb"]
    more = spark.createDataFrame(list(enumerate(texts, 1000)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark, docs.union(more), labels).where("doc_id >= 1000").collect()}
    assert len(scores) == len(texts) and all(scores[i] > scores[1000] + 0.1 for i in scores if i > 1000)


def test_every_toxic_term_is_learned(spark):
    # "insult0" and so on, with letters for digits, are made up for the test.
    rng = random.Random(5)
    terms = ["insult" + str(i).translate({48 + d: 97 + d for d in range(10)}) for i in range(2500)]
    rows = [(i, " ".join(rng.sample(terms, len(terms)) if i % 2 else ["plain"]), i % 2) for i in range(20)]
    found = learn_terms(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert {r["term"] for r in found.collect()} == set(terms)


def test_automaton_takes_a_swap_as_one_edit():
    automaton = LexiconAutomaton(["grobwort", "ab"])
    assert [automaton.match(w) for w in ("rgobwort", "grobwotr", "gorbwotr")] == [("grobwort", 1)] * 2 + [None]
    assert automaton.match("ba", short=True) == ("ab", 1)


def test_automaton_accepts_one_edit():
    automaton = LexiconAutomaton(["grobwort", "ab"])
    near = ["grobwort", "grobwor", "grobworte", "gropwort", "robwort", "xgrobwort"]
    assert [automaton.match(w) for w in near] == [("grobwort", int(w != near[0])) for w in near]
    assert automaton.match("ab") == ("ab", 0)
    assert not any(map(automaton.match, ["a", "abc", "grobwtr", "", "grbwrt"]))


def test_words_are_letters_with_their_marks():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(rng.choice(("abé字ß", " .,_-\x7f\x80。", "0²", MARKS))) for _ in range(40))
        kinds = "".join("m" if c in MARKS else "l" if c.isalnum() and not c.isdecimal() else " " for c in text)
        assert [w.span() for w in WORD.finditer(text)] == [k.span() for k in re.finditer("l[lm]*", kinds)]


def test_automaton_reads_one_word_between_signs():
    automaton = LexiconAutomaton(["grobwort", "ab"])
    tokens = ['("grobwort!"),', "grobwrt.", "__ab", "gr0bwort", "grob-wort,", "\u0301grobwort", "...", "abcd?"]
    found = [automaton.find(t) for t in tokens]
    assert found == [
        [(2, 10, "grobwort", 0)], [(0, 7, "grobwort", 1)], [(2, 4, "ab", 0)], [(0, 8, "grobwort", 1)],
        [(0, 9, "grobwort", 1)], [(1, 9, "grobwort", 0)], [], [],
    ]
    automaton.forget()
    assert [automaton.find(t) for t in tokens] == found


def test_terms_are_found_where_they_stand_alone():
    text = "abab ab\u2003xab ab, ab\nabx ab"
    assert [*_starts(text, ["ab", "ab,", "ab", "ab"])] == [("ab", 5), ("ab,", 12), ("ab", 16), ("ab", 23)]
    # "grobwort" is a made-up insult; only the one that stands alone in quotes counts as quoted.
    texts = ['xgrobwortx "one" two grobwort', 'xgrobwortx "a grobwort b"', None, "", " \n"]
    frame = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    (found,) = _findings({"grobwort": 3.0})(iter([frame]))
    rows = np.expm1(np.stack(found["found"].to_numpy()))[:, : len(FINDINGS)]
    assert np.allclose(rows, [[3, 0, 0, 3 / 4**0.5], [0, 3, 0, 0], [0] * 4, [0] * 4, [0] * 4])


def test_tokens_equal_the_library_and_decode(spark, docs, rows):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = library.SentencePieceProcessor(model_file=path)
    texts = [r[1] for r in rows] + ["  two  blanks\n\n x", "日本 😀\t\x00", "a" * 3000, "b ▁▁"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("clash"))
    encoded = encode_documents(frame, path)
    got = decode_documents(encoded, path).collect()
    assert {r["doc_id"]: r["token_ids"] for r in got} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    assert all(r["decoded"] == (r["text"] or "").replace("▁", " ") for r in got)
