"""Index of event ids for streams, split into buckets by a hash of the id.

A micro-batch looks up only the buckets that its own ids fall into, and of those only the
indexed columns. Choose ``buckets`` for the size the table will reach: a
batch of a few ids then reads a few small buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tessera.sources.sinks import path_exists

BATCH = "_batch"
BUCKET = "_bucket"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; no rows where nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch as partitions of its own; repeating a batch replaces them."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


class EventIndex:
    """``columns`` of stored events, among them ``key``, found by key."""

    def __init__(self, path: str, key: str, columns: StructType, buckets: int = 32):
        self.path = path
        self.key = key
        self.columns = columns.names
        self.buckets = buckets
        self.schema = StructType([*columns.fields]).add(BUCKET, IntegerType()).add(BATCH, LongType())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Index the events that a micro-batch stores."""
        rows = events.select(*self.columns).withColumn(BUCKET, self._bucket())
        write_batch(rows.repartition(BUCKET), self.path, batch_id, [BUCKET])

    def find(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Entries of earlier batches in the buckets that the keys of ``events`` fall into."""
        touched = [r[0] for r in events.select(self._bucket()).distinct().collect()]
        stored = read_or_empty(events.sparkSession, self.path, self.schema)
        return stored.where(F.col(BUCKET).isin(touched) & (F.col(BATCH) < batch_id)).select(*self.columns)
