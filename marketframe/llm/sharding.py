"""Dealing documents into shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.ranking import running_totals, seeded_unit
from marketframe.llm.staging import Staging

BLOCK_ROWS = 1000


def shard_documents(
    spark: SparkSession, documents: DataFrame, shards: int = 8, seed: int = 17
) -> DataFrame:
    """Proportional stratified interleaving: one row per document with its shard and slot.

    Rows of a source are shuffled by a seeded hash and ranked; sorting all rows by
    (rank + 0.5) / source size spreads every source evenly, and equal cuts of that order
    give shards whose row counts differ by at most one.  Returns doc_id, source, size (UTF-8
    bytes plus 1), text_crc32, shard and slot (0, 1, ... within the shard).

    A NULL text counts as an empty one; a NULL source is a source; rows that repeat are dealt
    one by one; an empty table gives no rows; further columns are ignored.
    """
    staging = Staging(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = staging.save(
        documents.select(
            "doc_id", "source",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            seeded_unit(seed, "doc_id", "text").alias("draw"),
        ),
        "rows",
    )
    sources = rows.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("source_rows"))
    total = rows.count()
    counted = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    counted = counted.withColumn(
        "block", F.floor(F.col("draw") * F.ceil(F.col("source_rows") / BLOCK_ROWS))
    )
    order = [F.col("draw"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    ranked = running_totals(counted, ["source"], "block", order, {"rank": F.lit(1)})
    cells = -(-total // BLOCK_ROWS)
    spread = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("source_rows")).withColumn(
        "cell", F.floor(F.col("share") * cells)
    )
    spread = staging.save(spread.select(*rows.columns, "share", "cell").withColumn("all", F.lit(0)), "spread")
    order = [F.col("share"), F.col("source"), *order]
    placed = running_totals(spread, ["all"], "cell", order, {"place": F.lit(1)})
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot")
    )


def write_shards(documents: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the documents below ``folder``, one directory a shard, in slot order.

    ``documents`` must have unique ids.
    """
    keys = placed.select("doc_id", "shard", "slot")
    rows = documents.join(keys, "doc_id")
    rows.repartition("shard", F.expr("slot div 100000")).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
