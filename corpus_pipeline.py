"""The corpus pipeline: from raw documents to the tokens of a clean, mixed corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is written and read
again as the next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.mixing import mixed_documents
from marketframe.llm.ngram_join import one_of_each
from marketframe.llm.personal_data import redacted_documents
from marketframe.llm.quality import without_low_quality
from marketframe.llm.queries import model_path
from marketframe.llm.staging import Staging
from marketframe.llm.tokenizing import encode_documents


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return without_low_quality(spark, docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(spark, docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redacted_documents(spark, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(spark, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, source and token_ids."""
    return encode_documents(docs.select("doc_id", "source", "text"), model_path()).drop("text")


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram join", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = staging.save(stage(spark, docs, sf_dir), str(place))
        staging.drop(str(place - 1))
    return docs
