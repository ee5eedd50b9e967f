"""Tables kept current by a stream: a log of changed rows, of which the newest of each key counts.

Each micro-batch writes the changed rows to a folder of its own and touches no other.  A batch
that is replayed after a crash replaces its own folder, so rows are neither lost nor repeated.
A table's folder belongs to one checkpoint, whose batch numbers order the changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketframe.sources.tables import is_missing_path

BATCH = "batch_id"


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the Parquet table at ``path`` (empty if it was never written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Log a micro-batch's new and changed rows."""
    changes.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_current(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest row of each key."""
    log = read_table_or_empty(spark, path, StructType([*schema.fields, StructField(BATCH, LongType())]))
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), BATCH).alias("row"))
    return newest.select("row.*")
