"""Structured Streaming jobs over click events.

All jobs are checkpointed: stopping and restarting a job with the same
checkpoint folder resumes where it stopped, files already processed are not
read again, and the file and ``foreachBatch`` sinks are idempotent per
micro-batch. ``trigger_once`` runs a job until the input present at start is
processed (``availableNow``), which is how a scheduled job drains a folder.

* :func:`run_click_lines_ingest` picks up JSON-lines files as they arrive,
  quarantines malformed lines and appends one row per event id to bronze.
* :func:`session_rollup_stream` sessionises per user with an inactivity gap
  and a watermark, dropping re-delivered event ids, and appends each
  session once it is closed.
* :func:`run_funnel_stream` keeps a narrow table of funnel-step events
  (session, step, time, id) up to date; the ordered funnel is read from it
  with the batch operator. Re-delivered copies need no state: the earliest
  next step of a session is the same with or without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.json_codec import CLICK_EVENT_SCHEMA, CORRUPT_COLUMN
from tessera.operators.sessions import FUNNEL_STEPS, VALUE, ordered_funnel
from tessera.plans.clicks import decode_click_lines
from tessera.streaming.ingest import DedupIngest
from tessera.streaming.runner import finish, limited, with_trigger


# -- JSON-lines ingest -----------------------------------------------------------

def click_lines_ingest(events_path: str, quarantine_path: str) -> DedupIngest:
    return DedupIngest(
        events_path, quarantine_path,
        decode=lambda lines: decode_click_lines(lines, "value").withColumn("_line", F.col(CORRUPT_COLUMN)),
        is_bad=F.col(CORRUPT_COLUMN).isNotNull(),
        quarantine_columns=[F.col("_line").alias("line")],
        event_schema=CLICK_EVENT_SCHEMA)


def run_click_lines_ingest(spark: SparkSession, source_dir: str, events_path: str, quarantine_path: str,
                           checkpoint: str, files_per_trigger: int | None = None, trigger_once: bool = True,
                           interval: str = "1 minute", wait: bool = True) -> StreamingQuery:
    """Stream new JSON-lines files from ``source_dir`` into the bronze and quarantine tables."""
    lines = limited(spark.readStream, files_per_trigger).text(source_dir)
    sink = click_lines_ingest(events_path, quarantine_path)
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger_once, interval).start(), wait)


# -- sessions ----------------------------------------------------------------------

def session_rollup_stream(events: DataFrame, gap: str = "30 minutes", delay: str = "1 hour") -> DataFrame:
    """Closed sessions per user: start, end (last event + gap), events, purchases, value.

    Event ids already seen within the watermark are dropped; events older
    than the watermark when they arrive may be dropped.
    """
    deduped = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["event_id"])
    sessions = deduped.groupBy("user_id", F.session_window("event_time", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.sum(F.when(F.col("event_type") == "purchase", F.col("total_value"))).alias("_v"))
    return sessions.select(
        "user_id", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
        F.col("events").cast("bigint").alias("events"), F.col("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.col("_v"), F.lit(0)).cast(VALUE).alias("purchase_value"))


def run_session_rollup_stream(spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
                              files_per_trigger: int | None = None, gap: str = "30 minutes", delay: str = "1 hour",
                              trigger_once: bool = True, interval: str = "1 minute",
                              wait: bool = True) -> StreamingQuery:
    """Append closed sessions of the click files in ``source_dir`` to a Parquet table."""
    events = limited(spark.readStream.schema(CLICK_EVENT_SCHEMA), files_per_trigger).parquet(source_dir)
    writer = (session_rollup_stream(events, gap, delay).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger_once, interval).start(sink_path), wait)


# -- funnel --------------------------------------------------------------------------

def funnel_events(events: DataFrame) -> DataFrame:
    """The narrow projection the ordered funnel needs: step events only."""
    return events.where(F.col("event_type").isin(FUNNEL_STEPS)).select(
        "session_id", "event_type", "event_time", "event_id")


def run_funnel_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      files_per_trigger: int | None = None, trigger_once: bool = True, interval: str = "1 minute",
                      wait: bool = True) -> StreamingQuery:
    """Keep the funnel-step table of the click files in ``source_dir`` up to date."""
    events = limited(spark.readStream.schema(CLICK_EVENT_SCHEMA), files_per_trigger).parquet(source_dir)
    writer = (funnel_events(events).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger_once, interval).start(table_path), wait)


def read_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """The ordered funnel over everything the stream has delivered so far."""
    return ordered_funnel(spark.read.parquet(table_path))
