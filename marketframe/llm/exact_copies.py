"""Exact copies of documents, found by sorting their contents.

Texts are dealt to ranges of their bytes by sampled splitters and sorted there on disk, which puts
equal texts side by side; each is then compared in full with the one before it.  The identifier is
the last part of the order, so a text with very many copies fills several ranges, and only the texts
at the ends of ranges need to be compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.llm.staging import Staging

BLANKS = r"[\x20\x09-\x0D]+"
# Splitters hold so many characters of a text and a hash of the whole, so they stay small.
HEAD_LETTERS = 24


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted range.

    Each row gets its run and whether it is the run's first.  Rows with an ``edge`` follow: the texts
    of runs that may go on in a neighbouring range.
    """
    count, before, first_key, last_key = TaskContext.get().partitionId() << 40, None, None, None
    opening: dict[int, str] = {}
    closing: dict[int, str] = {}
    kind = None
    for batch in batches:
        if not batch.num_rows:
            continue
        text, key, kind = batch["content"], batch["key"].to_numpy(), batch["row"].type
        fresh = np.ones(len(text), dtype=bool)
        fresh[1:] = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        fresh[0] = text[0].as_py() != before
        run = count + np.cumsum(fresh)
        first_key = key[0] if first_key is None else first_key
        if key[-1] != last_key:
            last_key, closing = key[-1], {}
        for edge, value in ((opening, first_key), (closing, last_key)):
            edge.update((int(run[i]), text[i].as_py()) for i in np.flatnonzero(fresh & (key == value)).tolist())
        count, before = int(run[-1]), text[-1].as_py()
        columns = [pa.array(run), pa.array(fresh), pa.nulls(len(text), pa.string()), batch["row"]]
        yield pa.RecordBatch.from_arrays(columns, ["run", "first", "edge", "row"])
    if kind is not None:
        edges = opening | closing
        runs, texts = pa.array(list(edges), pa.int64()), pa.array(list(edges.values()), pa.string())
        columns = [runs, pa.nulls(len(edges), pa.bool_()), texts, pa.nulls(len(edges), kind)]
        yield pa.RecordBatch.from_arrays(columns, ["run", "first", "edge", "row"])


def _sorted_runs(documents: DataFrame, row: Column) -> DataFrame:
    """All documents in the order of their contents: run, first, edge and ``row``."""
    keyed = documents.select(normalised().alias("content"), F.col("doc_id").alias("id"), row.alias("row"))
    keyed = keyed.withColumns({"head": F.left("content", F.lit(HEAD_LETTERS)), "key": F.xxhash64("content")})
    last = F.col("id").asc_nulls_last()
    ordered = keyed.repartitionByRange("head", "key", last).sortWithinPartitions("head", "key", "content", last)
    schema = StructType().add("run", "long").add("first", "boolean").add("edge", "string").add("row", keyed.schema["row"].dataType)
    return ordered.select("content", "key", "row").mapInArrow(_mark_runs, schema)


def _stays() -> Column:
    """Orders rows of equal texts: smallest identifier, NULL last, then the earliest run."""
    return F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("doc_id"), "run")


def group_exact_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns doc_id, keep_id (the group's smallest doc_id), group_size, kept (true for one row of each
    group, that with keep_id) and text_sha256 (of the text with single spaces, in UTF-8).

    A NULL text counts as empty, and all empty texts are equal.  Rows that repeat an id get a row
    each, of which one is kept if their texts are equal.  A NULL doc_id comes after all others.  An empty
    table gives no rows; further columns are ignored.
    """
    row = F.struct("doc_id", F.sha2(normalised(), 256).alias("text_sha256"))
    marked = Staging(spark, "exact-copies").save(_sorted_runs(documents, row), "runs")
    rows = marked.where("edge is null")
    runs = rows.groupBy("run").agg(F.count("*").alias("size"), F.min(_stays()).alias("stays"))
    equal = Window.partitionBy("edge")
    edges = marked.where("edge is not null").select("run", "edge").join(runs, "run").select(
        F.col("run").alias("_run"), F.sum("size").over(equal).alias("_size"), F.min("stays").over(equal).alias("_stays")
    )
    groups = runs.join(edges, F.col("run") == F.col("_run"), "left").select(
        "run", F.coalesce("_size", "size").alias("group_size"), F.coalesce("_stays", "stays").alias("stays")
    )
    return rows.join(groups, "run").select(
        "row.doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("first") & (F.col("run") == F.col("stays.run"))).alias("kept"), "row.text_sha256",
    )


def without_exact_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with one row, that of the smallest doc_id, for each group of equal texts.

    Odd rows count as in :func:`group_exact_copies`.  All columns stay, whatever their names.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    marked = _sorted_runs(documents, row).where("first or edge is not null")
    marked = Staging(spark, "without-exact-copies").save(marked, "firsts")
    firsts = marked.where("edge is null")
    edges = marked.where("edge is not null").select("run", "edge").join(firsts.select("run", _stays().alias("stays")), "run")
    later = edges.withColumn("stays", F.min("stays").over(Window.partitionBy("edge"))).where("run <> stays.run")
    return firsts.join(later.select("run"), "run", "left_anti").select("row.*")
