"""Encoding texts with a SentencePiece model and decoding them, by a lattice of pieces.

Words repeat, so a task encodes each different word once.  The words' substrings of bounded length
are joined to the piece table by hash; the matches are the edges of each word's lattice, and a fold over
the edges gives the segmentation.  Models of the BPE type do not take the path with the best sum of
scores, as Viterbi's fold would find; their fold joins neighbouring edges, best score first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from marketframe.llm.hashing import RollingHash

BLANK = "▁"
NO_EDGE = np.int32(2**31 - 1)
LATTICE_LETTERS = 200_000
# A task holds the words of so many letters at once, and remembers so many words' ids.
SLICE_LETTERS, KNOWN_WORDS = 2_000_000, 400_000


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@dataclass
class PieceTable:
    """A model's pieces: their texts, how early each is joined (0 first), and the ids of single bytes."""

    texts: list[str]
    turns: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    longest: int = 0
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    @classmethod
    def read(cls, path: str) -> PieceTable:
        """Read a model file of the BPE type whose pieces hold blanks only at their start."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in ids]
        byte_ids = np.full(256, model.unk_id(), dtype=np.int32)
        for i in filter(model.is_byte, ids):
            byte_ids[int(texts[i][3:-1], 16)] = i
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(BLANK in texts[i].lstrip(BLANK) for i in usable):
            raise ValueError("pieces with a blank after a letter are not supported")
        scores = np.array([model.get_score(i) for i in ids])
        turns = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        return cls(texts, turns, byte_ids, model.unk_id()).indexed(usable)

    def indexed(self, usable: list[int]) -> PieceTable:
        """Build the join side: piece hashes in order, with a bitmap that tells most other substrings."""
        spelled = [_letters(self.texts[i]) for i in usable]
        self.longest = max(map(len, spelled), default=1)
        ends = np.cumsum([len(x) for x in spelled])
        hashes = RollingHash(np.concatenate(spelled)).slices(np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable, dtype=np.int32)[order]
        return self

    def lattice(self, letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Piece id of each substring: row = first letter, column = length; -1 if there is none.

        ``ends`` has each letter's end of word; substrings do not pass it.
        """
        edges = np.full((len(letters), self.longest + 1), -1, dtype=np.int32)
        seen = np.zeros(1 << 22, dtype=bool)
        seen[self.hashes >> np.uint64(42)] = True
        rolling = RollingHash(letters)
        starts = np.arange(len(letters))
        for length in range(1, self.longest + 1):
            starts = starts[starts + length <= ends[starts]]
            hashes = rolling.slices(starts, starts + length)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            found = self.hashes[place] == hashes[maybe]
            edges[starts[maybe[found]], length] = self.ids[place[found]]
        return edges


def _first_of_each(mask: np.ndarray, word: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(mask)
    out = np.zeros(len(mask), dtype=bool)
    out[at[np.concatenate(([True], word[at][1:] != word[at][:-1]))[: len(at)]]] = True
    return out


def _apart(mask: np.ndarray) -> np.ndarray:
    """Every other one of neighbouring marks, from the left."""
    at = np.flatnonzero(mask)
    begins = np.concatenate(([True], at[1:] != at[:-1] + 1))[: len(at)]
    place = np.arange(len(at))
    run = np.maximum.accumulate(np.where(begins, place, 0)) if len(at) else place
    out = np.zeros(len(mask), dtype=bool)
    out[at[(place - run) % 2 == 0]] = True
    return out


def fold_merges(edges: np.ndarray, turns: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment all words: join neighbouring segments whose union is the word's best edge, until none is.

    Equal joins in a word are made in one round if no join that they open would come before them;
    else the leftmost goes alone.  Returns the segments' starts and ends.
    """
    longest = edges.shape[1] - 1

    def open_turns(start: np.ndarray, end: np.ndarray, own: np.ndarray) -> np.ndarray:
        """When each segment would join the next one."""
        out = np.full(len(start), NO_EDGE, dtype=np.int32)
        near = np.flatnonzero((own[1:] == own[:-1]) & (end[1:] - start[:-1] <= longest))
        ids = edges[start[near], end[near + 1] - start[near]]
        out[near[ids >= 0]] = turns[ids[ids >= 0]]
        return out

    def joined(pick: np.ndarray, start: np.ndarray, end: np.ndarray, own: np.ndarray):
        gone = np.concatenate(([False], pick[:-1]))
        end = np.where(pick, np.concatenate((end[1:], end[-1:])), end)
        return start[~gone], end[~gone], own[~gone], pick[~gone]

    start = np.arange(len(word))
    end, own = start + 1, word
    done: list[tuple[np.ndarray, np.ndarray]] = []
    turn = open_turns(start, end, own)
    while len(start):
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        counts = np.diff(np.concatenate((first, [len(own)])))
        best = np.repeat(np.minimum.reduceat(turn, first), counts)
        closed = best == NO_EDGE
        if closed.any():
            done.append((start[closed], end[closed]))
            start, end, own, turn, best = (x[~closed] for x in (start, end, own, turn, best))
            if not len(start):
                break
        ready = turn == best
        pick = _apart(ready)
        after = joined(pick, start, end, own)
        opened = open_turns(*after[:3])
        best_after = best[~np.concatenate(([False], pick[:-1]))]
        touched = after[3] | np.concatenate((after[3][1:], [False]))
        early = np.unique(after[2][touched & (opened <= best_after) & (opened < NO_EDGE)])
        if len(early):
            alone = np.isin(own, early)
            after = joined(np.where(alone, _first_of_each(ready, own), pick), start, end, own)
            opened = open_turns(*after[:3])
        start, end, own, turn = *after[:3], opened
    starts, ends = (np.concatenate([d[i] for d in done]) if done else np.zeros(0, np.int64) for i in (0, 1))
    order = np.argsort(starts)
    return starts[order], ends[order]


def encode_words(table: PieceTable, words: list[str]) -> list[bytes]:
    """The piece ids of each word, as packed 32-bit numbers; letters without a piece become their bytes' pieces."""
    out: list[bytes] = []
    while len(out) < len(words):
        group, size = [], 0
        for word in words[len(out) :]:
            if group and size + len(word) > LATTICE_LETTERS:
                break
            group.append(word)
            size += len(word)
        lengths = np.array([len(w) for w in group])
        stops = np.cumsum(lengths)
        letters = _letters("".join(group))
        word = np.repeat(np.arange(len(group)), lengths)
        edges = table.lattice(letters, stops[word])
        starts, ends = fold_merges(edges, table.turns, word)
        ids = edges[starts, ends - starts]
        bare = np.flatnonzero(ids < 0)
        owner = word[starts]
        if len(bare):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in letters[starts[bare]]]
            if (table.byte_ids == table.unknown).all():
                spelled = [b"\0"] * len(bare)
            times = np.ones(len(ids), dtype=np.int64)
            times[bare] = [len(b) for b in spelled]
            filled = np.repeat(ids, times)
            filled[filled < 0] = table.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
            ids, owner = filled, np.repeat(owner, times)
        packed = ids.astype(np.int32).tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(group)))).tolist()]
        out.extend(packed[a:b] for a, b in zip(cuts, cuts[1:]))
    return out


def _encoder(table: PieceTable):
    chunk = re.compile(f"{BLANK}+[^{BLANK}\n]*|\n+[^{BLANK}\n]*" if not any("\n" in t for t in table.texts) else f"{BLANK}+[^{BLANK}]*")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}

        def pack(texts: list[str | None]) -> Iterator[np.ndarray]:
            split = [chunk.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
            if len(known) > KNOWN_WORDS:
                known.clear()
            fresh = [w for w in set().union(*split) if w not in known]
            known.update(zip(fresh, encode_words(table, fresh), strict=True))
            for words in split:
                yield np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32)

        for batch in batches:
            texts = batch["text"].tolist()
            cuts = np.cumsum([len(t or "") for t in texts]) // SLICE_LETTERS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(cuts)) + 1):
                yield batch.iloc[part].assign(token_ids=list(pack([texts[i] for i in part])))

    return encode


def _decoder(table: PieceTable):
    spelled = [t.replace(BLANK, " ").encode("utf-8") for t in table.texts]
    for value, i in enumerate(table.byte_ids):
        if i != table.unknown:
            spelled[i] = bytes([value])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            joined = (b"".join([spelled[i] for i in ids]) for ids in batch["token_ids"])
            yield batch.assign(decoded=[b.decode("utf-8", "replace").removeprefix(" ") for b in joined])

    return decode


def round_trips(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass: doc_id, token_ids and round_trip, whether the ids spell the text.

    They do unless the text holds the model's own sign for a blank.  NULL texts count as empty.
    """
    table = PieceTable.read(model_path)

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _decoder(table)(_encoder(table)(batches)):
            same = batch["decoded"] == batch["text"].fillna("")
            yield batch[["doc_id", "token_ids"]].assign(round_trip=same)

    schema = StructType([documents.schema["doc_id"]]).add("token_ids", ArrayType(IntegerType())).add("round_trip", "boolean")
    return documents.select("doc_id", "text").mapInPandas(both, schema)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids``: the piece ids of ``text`` by the model at ``model_path``.

    NULL and empty texts have no ids.  Rows are independent, so repeated rows and ids are fine, and other
    columns stay (one named token_ids is replaced).
    """
    rows = documents.drop("token_ids")
    schema = StructType.fromJson(rows.schema.jsonValue()).add("token_ids", ArrayType(IntegerType()))
    return rows.mapInPandas(_encoder(PieceTable.read(model_path)), schema)


def decode_documents(tokens: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``: the text that ``token_ids`` spell; NULL ids spell an empty text."""
    rows = tokens.drop("decoded").withColumn("token_ids", F.coalesce("token_ids", F.array().cast("array<int>")))
    schema = StructType.fromJson(rows.schema.jsonValue()).add("decoded", "string")
    return rows.mapInPandas(_decoder(PieceTable.read(model_path)), schema)
