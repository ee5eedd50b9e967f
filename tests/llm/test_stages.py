"""The corpus pipeline's stages in order, over a table whose column names could clash with theirs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm.repeated_passages import remove_repeated_passages

NAMES = ["_row", "_copies", "_id", "_key", "row_id", "row", "row_key", "copies", "spans", "merged", "label", "statistics"]


def test_columns_pass_through_all_stages(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(120)]
    # Made-up personal data.
    texts += [f"{texts[0]} again", texts[1], None, "", "Write to jane@example.org or call +1 212 555 0143 today " + texts[2][:90]]
    rows = [(i if i % 40 else None, t, "en", ["web", "books", None][i % 3], 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in NAMES:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    folder = str(tmp_path)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, []
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        assert place == len(corpus_pipeline.STAGES) - 1 or result.columns == columns
        result.write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
        counts.append(docs.count())
        if place < len(corpus_pipeline.STAGES) - 1:
            for name in NAMES:
                own = F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
                assert docs.where(F.col(f"`{name}`") != own).isEmpty()
    assert counts[0] == len(texts) and counts[1] == len(texts) - 2 and counts[2] == counts[1]
    redacted = spark.read.parquet(f"{folder}/2")
    assert redacted.where("text like '%[EMAIL]%[PHONE]%'").count() == 1


def test_an_id_with_two_texts_is_kept_whole(spark):
    passage = "0123456789" * 12
    rows = [(1, passage), (2, passage), (3, f"x{passage}"), (3, "another text")]
    found = {(r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The first text repeats itself every ten bytes, so only its first ten stay.
    assert found == {(1, 120, 110), (2, 120, 120), (3, 121, 0), (3, 12, 0)}
