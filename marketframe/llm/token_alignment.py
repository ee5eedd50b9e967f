"""Aligning the tokens that two tokenizers give the same text.

A byte offset where tokens of both end is a shared cut.  The text is divided there and conquered
part by part: a common end near the middle is found by bisection, both halves follow, and what has no
common end left is a group.  White space after a word is always a shared cut for the supported
models, so texts are divided there first, and a task aligns each different word once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.staging import Staging

BLANK = "▁"
# From white space to the next one that follows other letters; carriage returns and rarer blanks never begin a word.
WORD = re.compile(r"[\t-\f ]\s*\S*(?:[^\S\t-\f ]\s*\S*)*")
# How byte-level tokenizers split texts before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A task looks at so many letters at once, and remembers so many words.
SLICE_LETTERS, KNOWN_WORDS = 3_000_000, 300_000
ALIGNED = (
    "batch long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string,"
    " places array<int>, times array<int>, pairs array<long>, in_documents array<int>"
)
# After an id of a group: another one, the other tokenizer's ids, the next group.
SIGNS = ",|;"
FACTS = ("n_a", "n_b", "n_groups", "n_links")


def shared_cuts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Places in ``one`` of all numbers that ``other`` has too; both are rising token ends.

    Each part is divided at the common end nearest to its middle, found by bisection in ``other``, and both
    halves follow; all parts of one depth are divided together.
    """
    cuts, low, high = [np.zeros(0, np.int64)], np.array([0]), np.array([len(one)])
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        parts, step = np.flatnonzero(low < high), 0
        while len(parts):
            place = middle[parts] + (step // 2 if step % 2 == 0 else -(step + 1) // 2)
            found = other[np.minimum(np.searchsorted(other, one[place]), len(other) - 1)] == one[place]
            cut[parts[found]] = place[found]
            step += 1
            parts = parts[~found & (high[parts] - low[parts] > step)]
        done = cut >= 0
        cuts.append(cut[done])
        low, high = np.concatenate((low[done], cut[done] + 1)), np.concatenate((cut[done], high[done]))
    return np.sort(np.concatenate(cuts))


class TokenizerPair:
    """A byte-level BPE tokenizer and a SentencePiece model, with the bytes of each token."""

    def __init__(self, byte_model: str, piece_model: bytes):
        """Take the contents of a tokenizers JSON file and of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model = json.loads(byte_model)
        vocabulary = model["model"]["vocab"]
        joined = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or joined != sorted(joined):
            raise ValueError("the first tokenizer must be a byte-level BPE whose ids rise in the order of its merges")
        self._other = SentencePieceProcessor(model_proto=piece_model)
        # Byte-level vocabularies write a byte as its own character where that is visible, else as one from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self._one = Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.one_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.one_bytes[i] = token
        pieces = [self._other.id_to_piece(i) for i in range(self._other.get_piece_size())]
        if any(re.search(rf"[^\s{BLANK}][\t-\f{BLANK}]", p) for p in pieces):
            raise ValueError("pieces with white space after a letter are not supported")
        self.other_bytes = [
            bytes([int(p[3:-1], 16)]) if self._other.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = [np.array(list(map(len, t))) for t in (self.one_bytes, self.other_bytes)]
        self.numbers = [f"{i}{sign}" for i in range(max(map(len, self.sizes))) for sign in SIGNS]
        self._before = len(self._other.encode("."))
        if self._other.decode(self._other.encode(" a  b ")) != " a  b ":
            raise ValueError("the SentencePiece model must keep white space")

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of words that begin with white space."""
        others = self._other.encode([f".{w}" for w in words], num_threads=1)
        for word, other in zip(words, others, strict=True):
            yield self._one.encode_ordinary(word), other[self._before :]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_model: str, piece_model: bytes) -> TokenizerPair:
    """The pair made of these models; a worker process keeps the last one for its next tasks."""
    return TokenizerPair(byte_model, piece_model)


class WordAlignments:
    """Alignments of the words met so far, and of texts made of them."""

    def __init__(self, models: TokenizerPair):
        self._models = models
        self._clear()

    def _clear(self) -> None:
        self._place: dict[str, int] = {}
        self._pair_place: dict[int, int] = {}
        self._groups: list[str] = []
        self._facts = np.zeros((0, len(FACTS) + 1), np.int64)
        self._pairs = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align words that are new, all in one go."""
        tokens = self._models.one_bytes, self._models.other_bytes
        ids: tuple[list, list] = ([], [])
        for word, both in zip(words, self._models.encode(words), strict=True):
            data = word.encode("utf-8", "surrogatepass")
            spelled = all(b"".join(map(t.__getitem__, x)) == data for t, x in zip(tokens, both, strict=True))
            for side, x in zip(ids, both, strict=True):
                side.append(x if spelled else [])
            self._place[word] = len(self._place)
        counts = [np.fromiter(map(len, x), np.int64, len(words)) for x in ids]
        one, other = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip(ids, counts, strict=True))
        ends = [np.cumsum(size[x]) for size, x in zip(self._models.sizes, (one, other), strict=True)]
        cuts = shared_cuts(*ends)
        other_cuts = np.searchsorted(ends[1], ends[0][cuts])
        self._groups += self._listed((one, other), (cuts, other_cuts), counts)

        parts = np.union1d(*ends)
        first, second = (np.searchsorted(e, parts) for e in ends)
        pairs, inverse = np.unique(one[first] << 32 | other[second], return_inverse=True)
        known = [self._pair_place.setdefault(p, len(self._pair_place)) for p in pairs.tolist()]
        self._pairs = np.concatenate((self._pairs, np.array(known, np.int64)[inverse]))
        owner = np.repeat(np.arange(len(words)), counts[0])
        facts = [*counts, np.bincount(owner[cuts], minlength=len(words)), np.bincount(owner[first], minlength=len(words)), counts[0] > 0]
        self._facts = np.concatenate((self._facts, np.stack(facts, axis=1)))

    def _listed(self, ids: tuple, cuts: tuple, counts: list[np.ndarray]) -> list[str]:
        """Each word's groups as ``a1,a2|b1;``: all ids go into one row, each with the sign after it."""
        row = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        stops = [c + 1 for c in cuts]
        before = stops[0], np.concatenate(([0], stops[1][:-1]))[: len(stops[1])]
        for side, (own, cut) in enumerate(zip(ids, cuts, strict=True)):
            place = np.arange(len(own))
            last = np.zeros(len(own), np.int64)
            last[cut] = side + 1
            row[place + before[1 - side][np.searchsorted(cut, place)]] = own * len(SIGNS) + last
        text = [self._models.numbers[i] for i in row.tolist()]
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        return ["".join(text[a:b]) for a, b in zip([0, *ends], ends)]

    def align(self, texts: list[str | None], with_groups: bool) -> pd.DataFrame:
        """One row per text; the first row also lists all linked id pairs, in order, and how many texts hold each.

        ``places`` point into that list and ``times`` tell how often the text has the pair.
        """
        words = [WORD.findall(f" {t}") if t else [] for t in texts]
        if len(self._place) > KNOWN_WORDS:
            self._clear()
        self._learn(sorted(set().union(*words) - self._place.keys()))
        facts = self._facts
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self._place.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        text = np.repeat(np.arange(len(texts)), counts)
        failed = np.bincount(text, facts[at, 4] == 0, len(texts)) > 0
        out = pd.DataFrame({
            name: np.where(failed, 0, np.bincount(text, facts[at, i], len(texts))).astype(np.int64) for i, name in enumerate(FACTS)
        })
        lines = (
            "" if bad else "".join([self._groups[i] for i in part.tolist()])[:-1]
            for bad, part in zip(failed, np.split(at, np.cumsum(counts)[:-1]), strict=True)
        )
        lines = list(lines) if with_groups else lines
        out["groups"] = lines if with_groups else None
        out["groups_sha256"] = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in lines]
        return out.join(self._linked(text[~failed[text]], at[~failed[text]], facts[:, 3], len(texts)))

    def _linked(self, text: np.ndarray, at: np.ndarray, links: np.ndarray, texts: int) -> pd.DataFrame:
        """The columns places, times, pairs and in_documents of :meth:`align`."""
        both, often = np.unique(text * len(links) + at, return_counts=True)
        text, at = both // max(1, len(links)), both % max(1, len(links))
        number = links[at]
        start = np.repeat((np.cumsum(links) - links)[at] - (np.cumsum(number) - number), number)
        pair = self._pairs[start + np.arange(len(start))]
        known = np.fromiter(self._pair_place, np.int64, len(self._pair_place))
        here = np.flatnonzero(np.bincount(pair, minlength=1))
        here = here[np.argsort(known[here])] if len(pair) else here[:0]
        rank = np.zeros(len(known), np.int64)
        rank[here] = np.arange(len(here))
        both, inverse = np.unique(np.repeat(text, number) * max(1, len(here)) + rank[pair], return_inverse=True)
        times = np.bincount(inverse, np.repeat(often, number), len(both)).astype(np.int32)
        text, place = both // max(1, len(here)), (both % max(1, len(here))).astype(np.int32)
        cuts = np.searchsorted(text, np.arange(1, texts))
        rest = [None] * (texts - 1)
        return pd.DataFrame({
            "places": np.split(place, cuts), "times": np.split(times, cuts), "pairs": [known[here], *rest],
            "in_documents": [np.bincount(place, minlength=len(here)).astype(np.int32), *rest],
        })


def _aligned(byte_model: str, piece_model: bytes, with_groups: bool):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, turn = WordAlignments(tokenizer_pair(byte_model, piece_model)), TaskContext.get().partitionId() << 32
        for batch in batches:
            cuts = np.cumsum([len(t or "") for t in batch["text"]]) // SLICE_LETTERS
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(cuts)) + 1):
                if len(part):
                    rows = known.align(batch["text"].iloc[part].tolist(), with_groups)
                    yield rows.assign(batch=turn, doc_id=batch["doc_id"].iloc[part].to_numpy())
                    turn += 1

    return align


def _sums(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Add up the corpus-wide counts of each text's links."""
    counts = counts.sort_values("pair")
    count, best = counts["count"].to_numpy(np.int64), counts["best"].to_numpy(np.int64)
    out = rows.drop(columns=["batch", "places", "times"])
    both = [(p, t) for p, t in zip(rows["places"], rows["times"], strict=True)]
    return out.assign(n_best=[int(best[p] @ t) for p, t in both], count_sum=[int(count[p] @ t) for p, t in both])


def align_tokens(spark: SparkSession, documents: DataFrame, byte_model: str, piece_model: str, with_groups: bool = False) -> DataFrame:
    """Align the tokens of two models over each text, led by a space.

    ``byte_model`` is the path of a byte-level BPE in the tokenizers format, ``piece_model`` that of a
    SentencePiece model.  Returns doc_id, n_a and n_b (tokens), n_groups (parts between shared cuts),
    n_links (pairs of tokens whose bytes overlap), n_best (links to the partner with which the first
    model's token is linked in most documents, ties included), count_sum (over all links, the documents
    that hold the link's pair of ids), groups_sha256, and ``groups`` if asked for: ids as ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL or empty, or that either model cannot spell byte by byte, has no tokens:
    zeros and an empty string.  Repeated rows each get a row and each count as a document; an
    empty table gives no rows; further columns are ignored.
    """
    models = Path(byte_model).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    staging = Staging(spark, "token-alignment")
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    aligned = staging.save(rows.mapInPandas(_aligned(*models, with_groups), ALIGNED), "aligned")
    listed = aligned.where("pairs is not null").select("batch", F.explode(F.arrays_zip("pairs", "in_documents")).alias("p"))
    listed = listed.select("batch", F.col("p.pairs").alias("pair"), F.col("p.in_documents").alias("documents"))
    counts = staging.save(listed.groupBy("pair").agg(F.sum("documents").alias("count")), "counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("count").alias("most"))
    judged = counts.join(most, first == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = listed.select(F.col("batch").alias("home"), "pair").join(judged, "pair")
    results = ["doc_id", *FACTS, "groups_sha256", "groups"]
    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in results) + ", n_best long, count_sum long"
    found = aligned.select("batch", *results, "places", "times").groupBy("batch").cogroup(known.groupBy("home")).applyInPandas(_sums, schema)
    order = ["doc_id", *FACTS, "n_best", "count_sum", "groups_sha256"]
    return found.select(*order, *(["groups"] if with_groups else []))
