"""Removing passages that appeared earlier in the corpus, byte for byte.

The work follows induced suffix sorting.  Sorting all suffixes of a corpus costs many times its
size, so only sampled suffixes are sorted: those that start at a local minimum of a hash, which
equal texts share wherever they stand.  Each carries the values of its common prefix (the bytes
that every passage around the sample has) and of its whole surroundings.  Sorted runs of equal
values show which samples repeat an earlier one, and that induces the answer for the passages
between samples; where surroundings differ but share a side, the same sort is applied again
to the passages themselves.  Sorts run in hash-dealt bins, whose shuffle files lie on disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.hashing import RollingHash
from marketframe.llm.staging import Staging

PASSAGE, CORE = 100, 30
REACH = PASSAGE - CORE
# A passage around a core holds at least so many bytes to the core's left or to its right.
SIDE = REACH // 2
# Samples of a core are compared by side unless a task finds the core in more surroundings than this.
CROWD = 256
BUFFER_BYTES, FLUSH_ROWS = 1 << 20, 500_000
# Bins grow in number with the texts, so that a task holds the samples of about so many bytes.
BIN_BYTES = 8 << 20
REPEAT, PART = 0, 1
COLUMNS = {"core": np.uint64, "around": np.uint64, "sides": np.uint32, "doc": np.int64, "start": np.int32, "size": np.int32}
SPANS = "kind int, doc_id long, starts array<int>, ends array<int>"

Rows = dict[str, np.ndarray]


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The picked value of each window of ``size`` entries."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def sampled_suffixes(docs: np.ndarray, texts: list[bytes]) -> Rows:
    """Samples of texts: at least one lies in every passage, at the same place in equal passages.

    Column start and size tell the bytes up to 70 before and 100 after the sample, within its text.
    Column sides has 16 bits each for the 35 bytes before the core and after it.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    hashes = RollingHash(data)
    weight = (hashes.grams(CORE) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _sliding(weight, REACH + 1, np.minimum)
    for end in ends:
        least[max(0, end - PASSAGE + 1) : end] = 0
    edge = np.zeros(REACH, dtype=np.uint32)
    at = np.flatnonzero(weight == _sliding(np.concatenate((edge, least, edge)), REACH + 1, np.maximum))
    text = np.searchsorted(ends, at, side="right")
    begin = np.concatenate(([0], ends[:-1]))[text]
    start, end = np.maximum(begin, at - REACH), np.minimum(ends[text], at + PASSAGE)
    left = hashes.slices(np.maximum(begin, at - SIDE), at) >> np.uint64(48)
    right = hashes.slices(at + CORE, np.minimum(ends[text], at + CORE + SIDE)) >> np.uint64(48)
    return {
        "core": hashes.slices(at, at + CORE),
        "around": hashes.slices(start, end) + (at - start).astype(np.uint64),
        "sides": (left << np.uint64(16) | right).astype(np.uint32),
        "doc": docs[text], "start": (start - begin).astype(np.int32), "size": (end - start).astype(np.int32),
    }


def _buffers(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    docs, texts, size = [], [], 0
    for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
        data = (text or "").encode("utf-8")
        if len(data) >= PASSAGE:
            docs.append(doc)
            texts.append(data)
            size += len(data)
        if size >= BUFFER_BYTES:
            yield np.array(docs), texts
            docs, texts, size = [], [], 0
    if texts:
        yield np.array(docs), texts


def _shared(core: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which entries have the same core and value as another one."""
    order = np.lexsort((value, core))
    core, value = core[order], value[order]
    same = np.concatenate(([False], (core[1:] == core[:-1]) & (value[1:] == value[:-1]), [False]))
    shared = np.empty(len(order), dtype=bool)
    shared[order] = same[1:] | same[:-1]
    return shared


def _with_shared_side(rows: Rows, whole: np.ndarray) -> Rows:
    """The part of each sample's surroundings whose passages may be equal to some around the same core.

    Every passage holds the whole left or the whole right side of its core, so where no other sample
    shares that side, its passages are unique.  Samples marked ``whole`` stay as they are.
    """
    left = whole | _shared(rows["core"], rows["sides"] >> np.uint32(16))
    right = whole | _shared(rows["core"], rows["sides"] & np.uint32(0xFFFF))
    # Near the ends of a text the sample's place in its surroundings is not known.
    halved = (left != right) & (rows["size"] == REACH + PASSAGE)
    start = rows["start"] + np.where(halved & right, SIDE, 0).astype(np.int32)
    size = rows["size"] - np.where(halved, SIDE, 0).astype(np.int32)
    return {k: v[left | right] for k, v in (rows | {"start": start, "size": size}).items()}


def compare(rows: Rows, local: bool) -> tuple[Rows, Rows, Rows]:
    """Sort samples and split them: those that repeat an earlier one, those to look into, the rest.

    Equal ``around`` values mean that all passages around the sample are equal, so all but the
    first are repeats.  Where one core has different surroundings, some passages may still be
    equal if they share a side.  In a ``local`` comparison the first of all surroundings remain to be
    compared with other tasks' samples.  Of a core with very many only two remain, so no core floods a
    bin; their sides are 0, and all samples of that core are to be looked into.
    """
    order = np.lexsort((rows["start"], rows["doc"], rows["around"], rows["core"]))
    rows = {k: v[order] for k, v in rows.items()}
    change = lambda *names: np.concatenate(([True], np.any([rows[n][1:] != rows[n][:-1] for n in names], axis=0)))
    if not len(order):
        return rows, rows, rows
    core, context = change("core"), change("core", "around")
    same_place = ~change("core", "around", "doc", "start")
    run = np.cumsum(core) - 1
    nth = np.cumsum(context) - np.cumsum(context)[np.flatnonzero(core)][run]
    found = np.bincount(run, weights=context)[run]
    take = lambda mask: {k: v[mask] for k, v in rows.items()}
    repeats = take(~context & ~same_place)
    if local:
        crowded = found > CROWD
        rows["sides"][crowded] = 0
        part = context & crowded & (nth >= 2)
        return repeats, take(part), take(context & ~part)
    several = context & (found > 1)
    crowded = np.bincount(run, weights=rows["sides"] == 0)[run] > 0
    return repeats, _with_shared_side(take(several), crowded[several]), take(context & ~several)


def _joined(rows: Rows) -> Rows:
    """The rows' spans in order, with overlapping and touching ones of a document as one."""
    order = np.lexsort((rows["start"], rows["doc"]))
    doc, start = rows["doc"][order], rows["start"][order].astype(np.int64)
    if not len(doc):
        return rows
    first = np.concatenate(([True], doc[1:] != doc[:-1]))
    lift = (np.cumsum(first) - 1) << 33
    reach = np.maximum.accumulate(start + rows["size"][order] + lift)
    heads = np.flatnonzero(np.concatenate(([True], (start + lift)[1:] > reach[:-1])))
    tails = np.concatenate((heads[1:], [len(doc)])) - 1
    size = (reach - lift)[tails] - start[heads]
    none = {c: np.zeros(len(heads), COLUMNS[c]) for c in ("core", "around", "sides")}
    return none | {"doc": doc[heads], "start": start[heads].astype(np.int32), "size": size.astype(np.int32)}


def _by_document(kind: int, rows: Rows) -> pd.DataFrame:
    rows = _joined(rows)
    cuts = np.flatnonzero(np.concatenate(([True], rows["doc"][1:] != rows["doc"][:-1])))
    return pd.DataFrame({
        "kind": kind, "doc_id": rows["doc"][cuts],
        "starts": np.split(rows["start"], cuts[1:]), "ends": np.split(rows["start"] + rows["size"], cuts[1:]),
    })


def _packed(rows: Rows, known: list[Rows], bins: int) -> Iterator[pd.DataFrame]:
    """Rows dealt into bins by core, and settled ones into bins by document."""
    for kind, settled in enumerate((None, *known)):
        part = rows if settled is None else _joined(settled)
        if not len(part["doc"]):
            continue
        key = part["core"] if settled is None else part["doc"].astype(np.uint64)
        home = (key % np.uint64(bins)).astype(np.int64)
        order = np.lexsort((part["start"], part["doc"], home))
        cuts = np.searchsorted(home[order], np.arange(bins + 1))
        used = [i for i in range(bins) if cuts[i] < cuts[i + 1]]
        planes = _planes({c: part[c][order] for c in COLUMNS}, cuts[used])
        yield pd.DataFrame({"bin": used, "kind": kind - 1, "data": [planes[:, cuts[i] : cuts[i + 1]].tobytes() for i in used]})


def _planes(rows: Rows, heads: np.ndarray) -> np.ndarray:
    """Rows as a table of bytes with one line for each byte of a row, so that shuffles compress them well.

    From each of ``heads`` on, rows are in the order of texts.  Documents are kept as steps from the row
    before, starts as steps within a document: most of their bytes are zero.
    """
    doc, start = rows["doc"].copy(), rows["start"].copy()
    doc[1:] -= rows["doc"][:-1]
    doc[heads] = rows["doc"][heads]
    same = np.concatenate(([False], rows["doc"][1:] == rows["doc"][:-1]))
    same[heads] = False
    start[same] -= rows["start"][np.flatnonzero(same) - 1]
    columns = rows | {"doc": doc, "start": start}
    return np.concatenate([columns[c].astype(t).view(np.uint8).reshape(len(doc), -1).T for c, t in COLUMNS.items()])


def _summed(steps: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Running sums that begin anew at each of ``heads``."""
    sums = np.cumsum(steps, dtype=steps.dtype)
    return sums - np.repeat((sums - steps)[heads], np.diff(np.append(heads, len(steps))))


def _unpacked(parts: list[bytes]) -> Rows:
    width = sum(np.dtype(t).itemsize for t in COLUMNS.values())
    planes = np.concatenate([np.zeros((width, 0), np.uint8), *(np.frombuffer(p, np.uint8).reshape(width, -1) for p in parts)], axis=1)
    rows, line = {}, 0
    for name, kind in COLUMNS.items():
        size = np.dtype(kind).itemsize
        rows[name] = np.ascontiguousarray(planes[line : line + size].T).view(kind).ravel()
        line += size
    heads = np.cumsum([0, *(len(p) // width for p in parts)])[:-1]
    rows["doc"] = _summed(rows["doc"], heads)
    change = np.concatenate(([True], rows["doc"][1:] != rows["doc"][:-1]))[: len(rows["doc"])]
    change[heads] = True
    rows["start"] = _summed(rows["start"], np.flatnonzero(change))
    return rows


def _sorted_in_bins(rows: DataFrame, read: Callable[[pd.DataFrame], Iterator[Rows]], tasks: int) -> DataFrame:
    """Compare the rows that ``read`` finds, first within each task, then across tasks."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            rows = {c: np.concatenate([h.pop(c) for h in held]) for c in COLUMNS}
            repeats, parts, rest = compare(rows, local=True)
            yield from _packed(rest, [repeats, parts], tasks)

        for batch in batches:
            for found in read(batch):
                held.append(found)
                count += len(found["doc"])
                if count >= FLUSH_ROWS:
                    yield from flush()
                    held, count = [], 0
        if held:
            yield from flush()

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[bytes]] = {-1: [], REPEAT: [], PART: []}
        for batch in batches:
            for kind, data in zip(batch["kind"], batch["data"], strict=True):
                held[kind].append(data)
        repeats, parts, _ = compare(_unpacked(held[-1]), local=False)
        both = [{c: np.concatenate((found[c], known[c])) for c in COLUMNS}
                for found, known in ((repeats, _unpacked(held[REPEAT])), (parts, _unpacked(held[PART])))]
        yield from _packed(_unpacked([]), both, tasks)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[bytes]] = {REPEAT: [], PART: []}
        for batch in batches:
            for kind, data in zip(batch["kind"], batch["data"], strict=True):
                held[kind].append(data)
        for kind, parts in held.items():
            if parts:
                yield _by_document(kind, _unpacked(parts))

    packed = "bin int, kind int, data binary"
    settled = rows.mapInPandas(deal, packed).repartitionById(tasks, "bin").mapInPandas(settle, packed)
    return settled.repartitionById(tasks, "bin").mapInPandas(gather, SPANS)


def _passages(batch: pd.DataFrame) -> Iterator[Rows]:
    """Every passage in the spans to look into, as rows whose core and surroundings are the passage."""
    for doc, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"], strict=True):
        data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        inside = np.zeros(len(data) + 1, dtype=np.int32)
        for side, step, less in ((starts, 1, 0), (ends, -1, PASSAGE - 1)):
            for part in side:
                np.add.at(inside, np.asarray(part) - less, step)
        at = np.flatnonzero(np.cumsum(inside))
        value = RollingHash(data).slices(at, at + PASSAGE)
        yield {
            "core": value, "around": np.zeros(len(at), np.uint64), "sides": np.zeros(len(at), np.uint32),
            "doc": np.full(len(at), doc, np.int64), "start": at.astype(np.int32), "size": np.full(len(at), PASSAGE, np.int32),
        }


def _without_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"], strict=True):
            data = (text or "").encode("utf-8")
            gone = np.zeros(len(data) + 1, dtype=np.int32)
            for side, step in ((starts, 1), (ends, -1)):
                for part in side if side is not None else ():
                    np.add.at(gone, np.asarray(part), step)
            covered = np.cumsum(gone)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes())
            removed.append(int(covered.sum()))
            spans.append(int(np.count_nonzero(np.diff(np.concatenate(([False], covered)).astype(np.int8)) == 1)))
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_bytes": [len(k) + r for k, r in zip(kept, removed, strict=True)],
            "n_removed": removed, "n_spans": spans, "kept": kept, "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
        })


def _text_key() -> Column:
    """A key that is never NULL: the document's id as text, empty without an id."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("text_key")


def repeated_spans(spark: SparkSession, documents: DataFrame, texts: DataFrame, staging: Staging) -> DataFrame:
    """Spans of bytes that repeat an earlier 100-byte passage: text_key, starts and ends (arrays of arrays).

    ``texts`` are the documents with their text_key.  A result that joins the spans to the same table
    by text_key shuffles the texts once for both joins.
    """
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    key = F.xxhash64("text")
    ids = rows.groupBy("doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high"), F.max(F.octet_length("text")).alias("size"))
    ids = staging.save(ids.select("size", F.when(F.col("low") != F.col("high"), F.col("doc_id")).alias("unclear")), "ids")
    size, unclear = ids.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("unclear")).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BIN_BYTES)
    if unclear:
        rows = rows.join(ids.where("unclear is not null").select(F.col("unclear").alias("doc_id")), "doc_id", "left_anti")

    def samples(batch: pd.DataFrame) -> Iterator[Rows]:
        return (sampled_suffixes(docs, texts) for docs, texts in _buffers(batch))

    found = staging.save(_sorted_in_bins(rows, samples, tasks), "samples")
    by_text = lambda spans: spans.groupBy(_text_key()).agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))
    parts = by_text(found.where(F.col("kind") == PART))
    passages = _sorted_in_bins(texts.join(parts, "text_key").drop("text_key"), _passages, tasks)
    return by_text(found.union(passages).where(F.col("kind") == REPEAT))


def remove_repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Cut every byte that a 100-byte passage covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same one; passages may
    overlap, never cross documents, and are judged on the texts as given.  Returns doc_id,
    n_bytes, n_removed, n_spans (maximal cut runs), kept (the bytes left, as binary, since a cut can
    fall within a character) and kept_sha256.

    A NULL text is an empty one.  Rows that repeat an id and its text count as one
    document; rows with a NULL id, or with an id that has several texts, are kept whole and compared with nothing.  An empty table gives no rows.  Hashes have 64
    bits: among n passages looked into, a false match has a chance of about n * n / 2**65.
    """
    staging = Staging(spark, "passages")
    texts = documents.select(F.col("doc_id").cast("long"), "text").select("*", _text_key())
    spans = repeated_spans(spark, documents, texts, staging)
    return texts.join(spans, "text_key", "left").drop("text_key").mapInPandas(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
