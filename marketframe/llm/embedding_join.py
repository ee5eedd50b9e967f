"""Near duplicates among embedding vectors, by an epsilon grid order join."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.staging import Staging

GRID_AXES, BOX_AXES = 6, 16
BLOCK_ROWS, FAN = 2000, 8
PAIRS_AT_ONCE = 1 << 16
AXES_SAMPLE = 4000
BLOCKS = "part int, turn int, ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def linkable(vector: str):
    """Whether a vector has a direction: no NULL, no NaN or infinity, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stacked(vectors: list, width: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    out = np.zeros((len(vectors), width), kind)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    out = rows / np.abs(rows).max(axis=1, keepdims=True).astype(np.float64)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """The directions in which the sample varies most, one a column."""
    _, axes = np.linalg.eigh(np.cov(sample, rowvar=False) if len(sample) > 1 else np.eye(sample.shape[1]))
    return axes[:, ::-1][:, :BOX_AXES]


def _blocks(width: int, kind: type):
    """Cut each partition's sorted rows into blocks with their bounding boxes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, held = 0, None
        part = TaskContext.get().partitionId()
        for batch in itertools.chain(batches, [None]):
            held = pd.concat([x for x in (held, batch) if x is not None]) if batch is not None else held
            while held is not None and len(held) >= (BLOCK_ROWS if batch is not None else 1):
                block, held = held.iloc[:BLOCK_ROWS], held.iloc[BLOCK_ROWS:]
                places = np.stack(block["place"].to_numpy())
                yield pd.DataFrame({
                    "part": [part], "turn": [turn], "ids": [block["vec_id"].to_numpy(np.int64).tobytes()],
                    "copies": [block["copies"].to_numpy(np.int64).tobytes()],
                    "vectors": [_stacked(list(block["vector"]), width, kind).tobytes()],
                    "low": [places.min(axis=0)], "high": [places.max(axis=0)],
                })
                turn += 1

    return cut


def near_blocks(blocks: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs of blocks (i <= j) whose boxes are at most ``reach`` apart, found from long intervals down.

    Level by level, each pair of intervals that may hold near vectors is split into pairs of
    its parts; intervals that are provably distant are never opened.
    """
    wide = lambda side, pick: F.array(*(pick(F.col(side)[i]) for i in range(BOX_AXES)))
    depth = max(1, math.ceil(math.log(max(count, 2), FAN)))
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))
    for level in range(depth - 1, -1, -1):
        boxes = blocks.groupBy(F.expr(f"seat div {FAN**level}").alias("seat")).agg(
            wide("low", F.min).alias("low"), wide("high", F.max).alias("high")
        )
        part = lambda c: F.explode(F.sequence(F.col(c) * FAN, F.col(c) * FAN + FAN - 1))
        pairs = pairs.select("j", part("i").alias("i")).select("i", part("j").alias("j")).where("i <= j")
        a, b = boxes.alias("a"), boxes.alias("b")
        gap = "greatest(0D, a.low[k] - b.high[k], b.low[k] - a.high[k])"
        far = F.expr(f"aggregate(sequence(0, {BOX_AXES - 1}), 0D, (s, k) -> s + {gap} * {gap})")
        pairs = (
            pairs.join(a, F.col("i") == F.col("a.seat")).join(b, F.col("j") == F.col("b.seat"))
            .where(far <= reach * reach + 1e-9).select("i", "j")
        )
    return pairs


def facing_blocks(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """The two blocks of each pair side by side, columns ending in _i and _j.

    A task reads two stretches of the written blocks, so no block is shuffled once for each partner.
    """
    named = lambda side: blocks.select(*(F.col(c).alias(side if c == "seat" else f"{c}_{side}") for c in blocks.columns))
    partners = pairs.groupBy("i").agg(F.collect_list("j").alias("partners"))
    return named("i").join(partners, "i").join(named("j"), F.expr("array_contains(partners, j)")).drop("partners")


def _near(one: np.ndarray, other: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of unit rows whose cosine, in double precision, is at least ``cosine``.

    Single precision settles every pair that lies farther from the limit than its rounding can reach.
    """
    rough = one.astype(np.float32) @ other.astype(np.float32).T
    slack = (one.shape[1] + 8) * np.finfo(np.float32).eps
    rows, columns = np.nonzero(rough >= np.float32(cosine - slack))
    near = rough[rows, columns] > cosine + slack
    unsure = np.flatnonzero(~near)
    for some in np.array_split(unsure, len(unsure) // PAIRS_AT_ONCE + 1):
        near[some] = np.einsum("ij,ij->i", one[rows[some]], other[columns[some]]) >= cosine
    return rows[near], columns[near]


def _links(width: int, kind: type, cosine: float):
    """Count each vector's links between two blocks, and hang linked vectors below their smallest id."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                one, other = (_unit(np.frombuffer(x, kind).reshape(-1, width)) for x in (row.vectors_i, row.vectors_j))
                ids = [np.frombuffer(x, np.int64) for x in (row.ids_i, row.ids_j)]
                copies = [np.frombuffer(x, np.int64) for x in (row.copies_i, row.copies_j)]
                rows, columns = _near(one, other, cosine)
                if row.i == row.j:
                    rows, columns = rows[rows != columns], columns[rows != columns]
                counts = [np.bincount(rows, copies[1][columns], len(one)), np.bincount(columns, copies[0][rows], len(other))]
                roots = [ids[0].copy(), ids[1].copy()]
                while True:
                    before = roots[0].copy()
                    np.minimum.at(roots[0], rows, roots[1][columns])
                    np.minimum.at(roots[1], columns, roots[0][rows])
                    if row.i == row.j:
                        roots[0] = roots[1] = np.minimum(*roots)
                    if (before == roots[0]).all():
                        break
                for side in (0,) if row.i == row.j else (0, 1):
                    some = counts[side] > 0
                    yield pd.DataFrame({"a": ids[side][some], "b": roots[side][some], "n": counts[side][some].astype(np.int64)})

    return link


def join_embeddings(spark: SparkSession, embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links, itself included) and kept (whether that is the vector itself).

    Equal vectors become one with a count, so a large group of copies costs nothing more.  The
    rest are sorted by grid cells as wide as the largest distance of a link, along the leading
    principal axes; blocks of that order are compared only if their boxes are near enough, and
    read anew for it, so disk grows with the vectors, not with the pairs.  Axes come from at most
    4,000 vectors and steer the work only, never the result.

    Vectors that are NULL, zero, or hold NULL, NaN or infinity link with nothing; shorter vectors count
    as ending in zeros.  Repeated rows get a row each; a NULL vec_id is never linked; an empty table
    gives no rows.
    """
    staging = Staging(spark, "embeddings")
    reach = math.sqrt(2 - 2 * cosine)
    keys = (F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(7), "embedding").alias("key2"))
    usable = linkable("embedding") & F.col("vec_id").isNotNull()
    single = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    number, kind = ("float", np.float32) if single else ("double", np.float64)
    vectors = embeddings.where(usable).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>").alias("vector"), *keys
    )
    groups = vectors.groupBy("key", "key2").agg(
        F.min("vec_id").alias("vec_id"), F.countDistinct("vec_id").alias("copies"), F.any_value("vector").alias("vector")
    )
    groups = staging.save(groups, "groups")
    total, width = groups.agg(F.count("*"), F.max(F.size("vector"))).first()
    everything = embeddings.select(F.col("vec_id").cast("long"), *keys, usable.alias("usable"))
    if not total:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = [r["vector"] for r in groups.orderBy("key").limit(AXES_SAMPLE).collect()]
    axes = principal_axes(_unit(_stacked(sample, width)))
    axes = np.pad(axes, ((0, 0), (0, BOX_AXES - axes.shape[1])))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = _unit(_stacked(list(batch["vector"]), width)) @ axes
            cells = np.floor(places[:, :GRID_AXES] / reach).astype(np.int32)
            yield batch.assign(place=list(places), **{f"cell{i}": cells[:, i] for i in range(GRID_AXES)})

    cells = [f"cell{i}" for i in range(GRID_AXES)]
    shape = f"vec_id long, copies long, vector array<{number}>, place array<double>, " + ", ".join(f"{c} int" for c in cells)
    placed = groups.select("vec_id", "copies", "vector").mapInPandas(place, shape)
    ordered = placed.repartitionByRange(-(-total // BLOCK_ROWS), *cells, "vec_id").sortWithinPartitions(*cells, "vec_id")
    blocks = staging.save(ordered.mapInPandas(_blocks(width, kind), BLOCKS), "blocks")
    seats = blocks.select("part", "turn", "low", "high").withColumn("seat", (F.row_number().over(Window.orderBy("part", "turn")) - 1).cast("long"))
    seats = staging.save(seats, "seats")
    pairs = staging.save(near_blocks(seats, seats.count(), reach), "pairs")
    data = blocks.drop("low", "high").join(seats.drop("low", "high"), ["part", "turn"]).drop("part", "turn")
    found = staging.save(facing_blocks(data, pairs).mapInPandas(_links(width, kind, cosine), "a long, b long, n long"), "links")

    linked = connected_components(found, staging)
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    classes = groups.join(counts, "vec_id", "left").join(linked, F.col("vec_id") == F.col("node"), "left").select(
        F.col("key").alias("_key"), F.col("key2").alias("_key2"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
    )
    classes = staging.save(classes, "classes")
    same = F.col("usable") & (F.col("key") == F.col("_key")) & (F.col("key2") == F.col("_key2"))
    component = F.coalesce("component_id", "vec_id")
    return everything.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
