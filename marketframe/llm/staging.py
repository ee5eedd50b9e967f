"""Written intermediate tables in the folder that all executors share.

A staged table cuts lineage: a lost executor recomputes from it, not from the texts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.tables import fresh_dir


class Staging:
    """Tables of one run, in a folder of their own under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = fresh_dir(spark, label)
        self._written: set[str] = set()

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` once and return the written table."""
        path = f"{self._folder}/{name}"
        frame.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote and that no returned result still reads."""
        context = self._spark.sparkContext
        for name in self._written.intersection(names):
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)


def keyed_rows(staging: Staging, documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` as one struct ``row``, with a ``row_key`` that stays the same in every scan.

    Rows read straight from files are told apart by file and position there, hashed to 64 bits, and are not
    copied; any other rows are numbered and written once.  No column name can clash with the key.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    try:
        return documents.select(row, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))
    except AnalysisException:
        return staging.save(documents.select(row, F.monotonically_increasing_id().alias("row_key")), "rows")
