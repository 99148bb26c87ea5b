"""Exactly-once bronze ingest of event streams with quarantine and re-delivery removal.

Each micro-batch is handled by :class:`DedupIngest` inside ``foreachBatch``:

1. records that did not decode go to the quarantine table;
2. among the good records, one per event id survives: the first by the
   given ordering (for broker messages the smallest partition and offset);
3. survivors whose event id an earlier batch already stored are dropped,
   unless the new record ranks first, in which case the stored one is
   recorded in a small ``superseded`` table and hidden when the events table
   is read.

Every write replaces the partition ``_batch=<batch id>`` (dynamic partition
overwrite), so a micro-batch that Spark re-executes after a failure rewrites
its own output instead of adding to it, and the lookup reads only earlier
batches. Stored ids are found through an :class:`EventIndex` beside the events
table: two deliveries of an event may differ in anything but the id. The
events table is also partitioned by the UTC event date for readers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from tessera.functions.scalars import utc_date
from tessera.operators.relational import earliest_per_key
from tessera.sources.sinks import path_exists
from tessera.streaming.index import BATCH, EventIndex, read_or_empty, write_batch

EVENT_DATE = "_event_date"


class DedupIngest:
    """``foreachBatch`` handler that appends decoded events and quarantines bad records.

    ``on_change``, if given, gets what each micro-batch adds to the events table and what it
    supersedes there (key, position and ``carried`` columns), and the batch id.
    """

    def __init__(self, events_path: str, quarantine_path: str,
                 decode: Callable[[DataFrame], DataFrame], is_bad: Column,
                 quarantine_columns: Sequence[Column | str], event_schema: StructType,
                 order_by: Sequence[str] = (), key: str = "event_id", time_col: str = "event_time",
                 superseded_path: str | None = None, carried: Sequence[str] = (),
                 on_change: Callable[[DataFrame, DataFrame, int], None] | None = None):
        self.events_path = events_path
        self.quarantine_path = quarantine_path
        self.superseded_path = superseded_path
        self.decode = decode
        self.is_bad = is_bad
        self.quarantine_columns = list(quarantine_columns)
        self.event_schema = event_schema
        self.order_by = list(order_by)
        self.key = key
        self.time_col = time_col
        self.on_change = on_change
        self.position = StructType([event_schema[c] for c in (key, *order_by)])
        self.index = EventIndex(f"{events_path.rstrip('/')}_index", key,
                                StructType([event_schema[c] for c in (key, *order_by, *carried)]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.decode(batch).persist()
        try:
            write_batch(decoded.where(self.is_bad).select(*self.quarantine_columns), self.quarantine_path, batch_id)
            good = decoded.where(~self.is_bad & F.col(self.key).isNotNull()).select(*self.event_schema.names)
            if self.order_by:
                firsts = earliest_per_key(good, [self.key], self.order_by)
            else:
                firsts = good.dropDuplicates([self.key])
            firsts = firsts.withColumn(EVENT_DATE, utc_date(self.time_col)).persist()
            fresh, beaten = self._against_stored(firsts, batch_id)
            write_batch(fresh, self.events_path, batch_id, [EVENT_DATE])
            if self.superseded_path is not None:
                write_batch(beaten.select(*self.position.names), self.superseded_path, batch_id)
            if self.on_change is not None:
                self.on_change(fresh, beaten, batch_id)
            self.index.add(fresh, batch_id)
            firsts.unpersist()
        finally:
            decoded.unpersist()

    def _against_stored(self, firsts: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Events to store, and the stored ones that they replace."""
        stored = self.index.find(firsts, batch_id)
        if not self.order_by:
            return firsts.join(stored, self.key, "left_anti"), stored.limit(0)
        best = earliest_per_key(stored.join(firsts.select(self.key), self.key, "left_semi"), [self.key], self.order_by)
        old = best.select(F.col(self.key), F.struct(*self.order_by).alias("_old"), F.struct("*").alias("_stored"))
        joined = firsts.withColumn("_new", F.struct(*self.order_by)).join(old, self.key, "left")
        ranks_first = F.col("_new") < F.col("_old")
        return (joined.where(F.col("_old").isNull() | ranks_first).select(*firsts.columns),
                joined.where(ranks_first).select("_stored.*"))

    def read_events(self, spark: SparkSession) -> DataFrame:
        """The events table: stored survivors minus superseded records."""
        events = read_or_empty(spark, self.events_path, StructType([*self.event_schema.fields])
                               .add(EVENT_DATE, DateType()).add(BATCH, LongType()))
        if self.superseded_path is not None:
            gone = read_or_empty(spark, self.superseded_path, self.position)
            events = events.join(gone, self.position.names, "left_anti")
        return events.select(*self.event_schema.names)

    def read_quarantine(self, spark: SparkSession) -> DataFrame | None:
        """The records that did not decode, or None before the first of them."""
        if not path_exists(spark, self.quarantine_path):
            return None
        try:
            return spark.read.parquet(self.quarantine_path).drop(BATCH)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # only batches without any
                return None
            raise
