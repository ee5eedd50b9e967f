"""The corpus queries: each applies one operator to a whole table and derives its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.embedding_join import join_embeddings
from marketframe.llm.exact_copies import group_exact_copies
from marketframe.llm.mixing import mix_sources
from marketframe.llm.ngram_join import join_ngrams
from marketframe.llm.personal_data import KINDS, personal_data, span_list
from marketframe.llm.quality import score_quality
from marketframe.llm.repeated_passages import remove_repeated_passages
from marketframe.llm.sharding import shard_documents
from marketframe.llm.token_alignment import align_tokens
from marketframe.llm.tokenizing import round_trips
from marketframe.llm.toxicity import score_toxicity


PIECES, BYTE_PAIRS = "piece_bpe_32k.model", "byte_bpe_50k.json"


def model_path(folder: str | None = None, name: str = PIECES) -> str:
    """The SentencePiece model (or another file) in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    takes = mix_sources(spark, documents(spark, folder))
    return takes.groupBy("row_key", "doc_id", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")
    ).select("doc_id", "size", "source_size", "target", "taken", "shards")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, with equal row counts a shard."""
    placed = shard_documents(spark, documents(spark, folder))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    rows = documents(spark, folder).select("doc_id", F.xxhash64("text").alias("text_key"))
    found = personal_data(spark, documents(spark, folder)).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    counts = {
        f"n_{kind}": F.coalesce(F.expr(f"size(filter(base, s -> s.kind = '{kind}'))"), F.lit(0)).cast("long")
        for kind in KINDS
    }
    return joined.select(
        "doc_id", *(c.alias(n) for n, c in counts.items()),
        F.sha2(F.coalesce(span_list("base"), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(span_list("spans"), F.lit("")).alias("spans"),
    )


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are nine tenths alike."""
    return join_ngrams(spark, documents(spark, folder), words=3, percent=90)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without the passages that appeared earlier."""
    return remove_repeated_passages(spark, documents(spark, folder)).drop("kept")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of vectors with a cosine of at least 0.9."""
    return join_embeddings(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def _judged(scores: DataFrame, fold: Column) -> DataFrame:
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text, learned without the fifth of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return _judged(score_quality(spark, documents(spark, folder), _labels(spark, folder, "quality"), ~held_out), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text, learned without the quarter of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return _judged(score_toxicity(spark, documents(spark, folder), _labels(spark, folder, "toxic"), ~held_out), held_out)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each text, and whether they decode to the same text."""
    encoded = round_trips(documents(spark, folder), model_path())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return group_exact_copies(spark, documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in each document."""
    return align_tokens(spark, documents(spark, folder), model_path(name=BYTE_PAIRS), model_path())
