"""Token alignment against whole-text encodings and plain counting."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketframe.llm.token_alignment import TokenizerPair, align_tokens, shared_cuts

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _texts() -> list:
    """Made-up texts of words, blanks of all kinds, marks, digits, other scripts and signs that the models use themselves."""
    rng = random.Random(4)
    parts = ["the", "naïve", "Tokenizers", "don't", "12345", "!?", "...", "日本語", "🙂", "<|endoftext|>", "<0x0A>", "<s>", "x" * 40, "été", "ﬁ", "\x1c", "\x00"]
    blanks = [" ", " ", " ", "  ", "\n", "\n\n  ", "\t", " ", "　 ", "  ", "\r\n", "\x85", "", ""]
    texts = ["".join(rng.choice(parts) + rng.choice(blanks) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [*texts, None, "", " ", "  ", "a ", " a", "the the", "the the", "holds ▁ itself", "word " * 5000, "y" * 5000]


def _expected(texts):
    one, other = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    models = TokenizerPair(open(A, encoding="utf-8").read(), open(B, "rb").read())
    rows, held = [], Counter()
    for text in texts:
        spelled = f" {text or ''}".encode()
        ids = (one.encode(f" {text}", add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        tokens = [[t[i] for i in x] for t, x in zip((models.one_bytes, models.other_bytes), ids, strict=True)]
        if any(b"".join(t) != spelled for t in tokens):
            rows.append(None)
            continue
        owner = [[i for i, t in zip(x, y, strict=True) for _ in t] for x, y in zip(ids, tokens, strict=True)]
        place = [[k for k, t in enumerate(y) for _ in t] for y in tokens]
        links = sorted(set(zip(*place, *owner, strict=True)))
        groups, ends = defaultdict(lambda: ([], [])), []
        for y in tokens:
            total, own = 0, []
            for t in y:
                total += len(t)
                own.append(total)
            ends.append(own)
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for end, i in zip(ends[side], ids[side], strict=True):
                groups[next(s for s in shared if s >= end)][side].append(i)
        line = ";".join(f"{','.join(map(str, groups[s][0]))}|{','.join(map(str, groups[s][1]))}" for s in shared)
        rows.append((len(ids[0]), len(ids[1]), len(shared), [(a, b) for *_, a, b in links], line))
        held.update({(a, b) for *_, a, b in links})
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [
        (r[0], r[1], r[2], len(r[3]), sum(held[p] == most[p[0]] for p in r[3]), sum(held[p] for p in r[3]), r[4]) if r else (0, 0, 0, 0, 0, 0, "")
        for r in rows
    ]


def test_alignment_equals_plain_counting(spark):
    texts = _texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = align_tokens(spark, spark.createDataFrame(rows, "doc_id long, text string, pair string, batch string").repartition(3), A, B, with_groups=True)
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(_expected(texts)):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == expected, texts[i]
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_all_common_ends(seed):
    rng = random.Random(seed)
    one, other = (np.array(sorted({*rng.sample(range(1, 300), rng.randint(1, 200)), 300})) for _ in range(2))
    assert one[shared_cuts(one, other)].tolist() == sorted(set(one.tolist()) & set(other.tolist()))


def test_no_texts(spark):
    assert not align_tokens(spark, spark.createDataFrame([], "doc_id long, text string"), A, B).collect()
