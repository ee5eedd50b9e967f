"""Joining documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.hashing import mix64, word_hashes
from marketframe.llm.staging import Staging, keyed_rows

BITMAP_WORDS = 8
# So many further members of a group are compared with the members that no link joins to them yet.
MORE_LEADERS = 2
MOST_PARTS = 64
SCAN = "doc_id long, n_shingles long, set_key long, parts array<long>, others int, " + ", ".join(
    f"bits{i} long" for i in range(BITMAP_WORDS)
)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; of all its words if they are fewer."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        grams = mix64(grams + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(grams)


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(band, parts) for each band of set sizes in which a linked set of at most this size can lie.

    Bands grow by two fifths.  Sets that link differ in at most (100 - percent) / percent of the
    smaller one's elements, so with one part more than that some part is the same in both.
    """
    bands, low, band = [], 1, 0
    while low <= size:
        high = max(low, low * 7 // 5)
        if 100 * high >= percent * size:
            bands.append((band, high * (100 - percent) // percent + 1))
        low, band = high + 1, band + 1
    return bands


def part_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of parts of a set, at least one of which two linked sets share, and how many lead to smaller sets.

    The set's own band of sizes comes last; the parts before it serve for sets of lower bands.

    The hash range is cut into equal parts.  Of more than 64 parts the first 64 serve: the
    few differences leave over a third of all parts alone, so the chance that none of 64 is shared is
    below 1e-11.  Empty parts say nothing; where few parts are needed and one is empty, the set
    is dealt anew by another hash.
    """
    out, others = [], 0
    for band, parts in size_bands(len(shingles), percent):
        others = sum(map(len, out))
        for deal in range(8):
            hashes = shingles if not deal else np.sort(mix64(shingles + np.uint64(deal)))
            used = min(parts, MOST_PARTS)
            edges = np.array([(i << 64) // parts for i in range(1, used)], dtype=np.uint64)
            last = len(hashes) if used == parts else np.searchsorted(hashes, np.uint64((used << 64) // parts))
            cuts = np.concatenate(([0], np.searchsorted(hashes, edges), [last])).astype(np.int64)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(hashes))))
            full = cuts[1:] > cuts[:-1]
            place = np.arange(used, dtype=np.uint64) + np.uint64((band * 8 + deal) * MOST_PARTS + 1)
            out.append(mix64((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix64(place))[full])
            if full.all() or parts >= 16:
                break
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), others


def _scan(words: int, percent: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                bits = np.bincount((found >> np.uint64(20)) % np.uint64(BITMAP_WORDS * 64), minlength=BITMAP_WORDS * 64) % 2 == 1
                key = mix64(np.array([np.sum(mix64(found), dtype=np.uint64) + np.uint64(len(found))]))
                parts, others = part_signatures(found, percent)
                rows.append((len(found), *key.view(np.int64), parts.view(np.int64), others, *np.packbits(bits).view(np.int64)))
            names = ["n_shingles", "set_key", "parts", "others", *(f"bits{i}" for i in range(BITMAP_WORDS))]
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    return scan


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps allow a link.

    A bitmap tells for each value of a hash whether an odd number of elements has it, so two
    bitmaps differ in at most as many bits as their sets differ in elements, whatever they share.
    """
    differ = sum((F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(BITMAP_WORDS)), F.lit(0))
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    return (differ * (100 + percent) <= both * (100 - percent)) & (
        100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    )


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose shingle sets have the similarity, by sorted intersection."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: tuple[int | None, np.ndarray] = (None, np.zeros(0, np.uint64))
        for batch in batches:
            keep = []
            for b, one, other in zip(batch["b"], batch["text_a"], batch["text_b"], strict=True):
                if known[0] != b:
                    known = (b, shingle_set(other, words))
                mine = shingle_set(one, words)
                shared = len(np.intersect1d(mine, known[1], assume_unique=True))
                keep.append(100 * shared >= percent * (len(mine) + len(known[1]) - shared))
            yield batch.loc[keep, ["a", "b"]]

    one = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def join_ngrams(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word n-grams have at least ``percent`` hundredths in common.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by links, itself included).

    Equal sets become one.  Sets in the same band of sizes that share a part are candidates.
    First each is compared with the smallest of its group, then with two others if it is in another component than
    they; where a group still spans several components, the members of different components are compared too.  Bitmaps bound the
    overlap before the texts are read, and a sorted intersection decides.  So a large group of
    near copies costs one comparison a document, and no link between components is lost.

    NULL, empty and blank texts have an empty set and link with nothing; repeated rows each get
    a row; an empty table gives none; further columns are ignored.  doc_id is a non-NULL long.
    """
    staging = Staging(spark, "ngrams")
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    scanned = staging.save(rows.mapInPandas(_scan(words, percent), SCAN), "scan")
    some = scanned.where("n_shingles > 0")
    bits = [f"bits{i}" for i in range(BITMAP_WORDS)]
    sets = some.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), *(F.any_value(c).alias(c) for c in ("n_shingles", *bits, "parts", "others"))
    )
    sets = staging.save(sets, "sets")
    # Of two linked sets the smaller has the shared part in its own band of sizes.
    parts = sets.select("set_id", "others", F.posexplode("parts").alias("place", "part")).select(
        "set_id", "part", F.expr("place >= others").alias("own")
    )
    groups = parts.groupBy("part").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"), F.bool_or("own").alias("any_own"))
    groups = groups.where("leader < last AND any_own").drop("any_own")
    members = staging.save(parts.join(groups.drop("last"), "part"), "members")
    facts = sets.drop("parts", "others", "set_key")

    wanted = members.select("set_id").distinct()
    texts = rows.join(wanted, F.col("doc_id") == F.col("set_id"), "left_semi").groupBy(F.col("doc_id").alias("set_id")).agg(F.any_value("text").alias("text"))
    texts = staging.save(texts, "texts")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The links among pairs of sets (a, b)."""
        near = (
            pairs.distinct().join(facts.alias("a"), F.col("a") == F.col("a.set_id")).join(facts.alias("b"), F.col("b") == F.col("b.set_id"))
            .where(_may_link(percent)).select(pairs["a"], pairs["b"])
        )
        return staging.save(_verified(near, texts, words, percent), name)

    links = compared(members.where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")), "links")
    for turn in range(MORE_LEADERS + 1):
        linked = staging.save(connected_components(links, staging, f"links-{turn}"), f"linked-{turn}")
        placed = members.join(linked, F.col("set_id") == F.col("node"), "left").select(
            "part", "own", "set_id", F.coalesce("component", "set_id").alias("component")
        )
        # Another member leads each group that still spans several components.
        chosen = F.min_by(F.struct("set_id", "component"), F.xxhash64(F.lit(turn), "set_id")).alias("leader")
        mixed = placed.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"), chosen).where("low < high")
        if turn < MORE_LEADERS:
            apart = placed.join(mixed, "part").where("component <> leader.component")
            more = apart.select(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b"))
            links = links.union(compared(more, f"links-of-{turn}"))
    rest = staging.save(placed.join(mixed.select("part"), "part").join(facts, "set_id"), "rest")
    # Dealt by number of tasks, not by bytes: a small table of large groups is much work.
    rest = rest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
    once = F.when(F.col("b.own"), F.col("a.component") < F.col("b.component")).otherwise(F.col("a.component") != F.col("b.component"))
    across = (F.col("a.part") == F.col("b.part")) & once & _may_link(percent)
    more = rest.where("own").alias("a").join(rest.alias("b"), across).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    more = staging.save(_verified(more, texts, words, percent), "more-links")
    linked = staging.save(connected_components(links.union(more), staging, "all"), "all-linked")

    classes = sets.select("set_key", "set_id").join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set_id").alias("component_id")
    )
    classes = staging.save(classes, "classes")
    staging.drop("sets", "members", "texts", "links", "rest", "more-links", "all-linked", *(f"{n}-{i}" for n in ("linked", "links-of") for i in range(MORE_LEADERS + 1)))
    result = scanned.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each component, one row with the smallest id stays.

    Rows are told apart by a key of their own, so ids may repeat or be NULL; NULL comes last.
    """
    keyed = keyed_rows(Staging(spark, "kept-ngrams"), documents)
    found = join_ngrams(spark, keyed.select(F.col("row_key").alias("doc_id"), F.col("row.text").alias("text")), **options)
    places = keyed.select("row_key", F.col("row.doc_id").alias("id"))
    placed = places.join(found.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))
    kept = placed.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select("row.*")
