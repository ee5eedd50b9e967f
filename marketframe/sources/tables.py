"""Reading and writing the stored tables as Parquet.

Tables are folders (or single files) of Parquet read with an explicit schema,
so a missing column is a NULL column rather than an inference surprise, and
filters and projections are pushed into the scan.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketframe.schemas import ASSET_METRICS, ASSET_PRICES, TABLE_SCHEMAS


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table, stored as ``name.parquet`` or ``name``, with its declared schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    try:
        return reader.parquet(os.path.join(folder, f"{name}.parquet"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
    return reader.parquet(os.path.join(folder, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared working folder, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment; only a local-mode
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="marketframe-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared working folder."""
    return os.path.join(shared_dir(spark), "marketframe", f"{label}-{uuid.uuid4().hex}")


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh staging table in the shared folder and read it back."""
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


VERSION, COMPLETE = "version-", "_complete"


@dataclass(frozen=True)
class TableStore:
    """The stored prices and metrics tables, as Parquet folders under ``root``.

    A full refresh overwrites a table and an incremental load appends files to
    it; both are plain Spark writes, so any shared file system or object store
    Spark can write to works.  Tables that must change together are written as a new
    version in a folder of its own, which counts once it is marked complete.
    """

    root: str

    def location(self, name: str) -> str:
        """The folder of table ``name`` in the newest complete version, or under ``root`` without one."""
        numbers = self._versions(SparkSession.active(), f"/{COMPLETE}")
        return os.path.join(self.root, *([f"{VERSION}{max(numbers)}"] if numbers else []), name)

    def _versions(self, spark: SparkSession, file: str = "") -> list[int]:
        """Numbers of the version folders, or of those that hold ``file``."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{VERSION}*{file}")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return [int(str(f.getPath()).removesuffix(file).rpartition(VERSION)[2]) for f in found]

    @contextmanager
    def new_version(self, spark: SparkSession) -> Iterator[TableStore]:
        """A store for the tables of the next version, which takes effect when the block ends without an error.

        Older versions stay for readers that still use them.
        """
        root = os.path.join(self.root, f"{VERSION}{max(self._versions(spark), default=0) + 1}")
        yield TableStore(root)
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{COMPLETE}")
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()

    @staticmethod
    def schema(name: str) -> StructType:
        return {"prices": ASSET_PRICES, "metrics": ASSET_METRICS, "quarantine": ASSET_PRICES}[name]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The table's rows; an empty frame when it was never written."""
        try:
            return spark.read.schema(self.schema(name)).parquet(self.location(name))
        except AnalysisException as error:
            if is_missing_path(error):
                return spark.createDataFrame([], self.schema(name))
            raise

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite table ``name`` with ``df``."""
        df.select(*self.schema(name).fieldNames()).write.mode("overwrite").parquet(self.location(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to table ``name``, creating it on first use."""
        df.select(*self.schema(name).fieldNames()).write.mode("append").parquet(self.location(name))


def create_tables(spark: SparkSession, store: TableStore) -> None:
    """Declare both stored tables idempotently: create each empty table only if missing."""
    for name in ("prices", "metrics"):
        empty = spark.createDataFrame([], TableStore.schema(name))
        empty.write.mode("ignore").parquet(store.location(name))


def union_assets(frames: list[DataFrame], schema: StructType | None = None) -> DataFrame | None:
    """UNION ALL of per-asset frames by column name; ``None`` (or empty ``schema``) when none.

    For files, prefer one multi-path ``spark.read.parquet(*paths)`` scan, which is
    the same union planned as a single source.
    """
    if not frames:
        return None if schema is None else SparkSession.active().createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
