"""Structured Streaming jobs over broker messages of e-commerce events.

* :func:`run_shop_ingest` reads messages (a Kafka topic, or any stream with
  the broker's columns), decodes them, quarantines null and malformed
  values, and appends one row per event id (the message with the smallest
  partition and offset) to the bronze events table, exactly once across
  restarts.
* :func:`publish_events` writes keyed messages to a topic. The Kafka sink
  places a key's messages in one partition; a file topic does the same by
  hashing the key into ``num_partitions`` folders. Client options are passed
  through with the ``kafka.`` prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType, TimestampType

from tessera.functions.json_codec import CORRUPT_COLUMN, SHOP_EVENT_SCHEMA
from tessera.plans.shop import decode_messages, encode_events, good_events
from tessera.sources.store import shared_folder
from tessera.streaming.index import read_or_empty
from tessera.streaming.ingest import DedupIngest
from tessera.streaming.runner import finish, limited, with_trigger

EVENT_SCHEMA = (StructType([*SHOP_EVENT_SCHEMA.fields]).add("partition", IntegerType()).add("offset", LongType())
                .add("broker_time", TimestampType()))

# Columns of a message as the broker source delivers it.
MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                  "timestamp timestamp, timestampType int")

# Columns of a file topic.
TOPIC_SCHEMA = (StructType().add("topic", StringType()).add("partition", IntegerType()).add("key", BinaryType())
                .add("value", BinaryType()))


def kafka_source_options(servers: str, topic: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a topic's stream; a topic is read from its start unless ``options`` say otherwise."""
    return {"startingOffsets": "earliest", **(options or {}), "kafka.bootstrap.servers": servers, "subscribe": topic}


def kafka_sink_options(topic: str, checkpoint: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a stream into a topic; producer settings get the prefix that the sink asks for."""
    producer = {k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in (options or {}).items()}
    return {**producer, "topic": topic, "checkpointLocation": checkpoint}


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """A streaming read of a Kafka topic (needs the Kafka connector on the classpath).

    ``options`` are passed as given: source options such as
    ``startingOffsets`` or ``maxOffsetsPerTrigger`` by name, consumer
    properties (security, timeouts) with their ``kafka.`` prefix.
    """
    return spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, options)).load()


def shop_ingest(events_path: str, quarantine_path: str, superseded_path: str, carried: Sequence[str] = (),
                on_change: Callable[[DataFrame, DataFrame, int], None] | None = None) -> DedupIngest:
    bad = ~F.col("_has_value") | F.col(CORRUPT_COLUMN).isNotNull()
    return DedupIngest(
        events_path, quarantine_path,
        decode=lambda m: decode_messages(m, keep_presence=True, keep_raw=True),
        is_bad=bad,
        quarantine_columns=["partition", "offset", "broker_time", "raw_value"],
        event_schema=EVENT_SCHEMA, order_by=["partition", "offset"],
        superseded_path=superseded_path, carried=carried, on_change=on_change)


def run_shop_ingest(messages: DataFrame, events_path: str, quarantine_path: str, superseded_path: str,
                    checkpoint: str, trigger_once: bool = True, interval: str = "1 minute",
                    wait: bool = True) -> StreamingQuery:
    """Ingest a stream of broker messages into the bronze events and quarantine tables."""
    sink = shop_ingest(events_path, quarantine_path, superseded_path)
    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger_once, interval).start(), wait)


def file_messages(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of broker messages stored as Parquet files with the broker's columns."""
    return limited(spark.readStream.schema(MESSAGE_SCHEMA), files_per_trigger).parquet(folder)


def publish_events(messages: DataFrame, topic: str, checkpoint: str, fmt: str = "kafka",
                   path: str | None = None, options: Mapping[str, str] | None = None,
                   num_partitions: int = 12, trigger_once: bool = True, interval: str = "1 minute",
                   wait: bool = True) -> StreamingQuery:
    """Publish ``key``/``value`` messages to a topic with checkpointed, restartable delivery.

    With ``fmt="kafka"`` the options (``bootstrap.servers``, ``acks``,
    ``linger.ms``, ``batch.size``, security settings, ...) go to the producer
    with the ``kafka.`` prefix. With a file format the topic is the folder
    ``path``, partitioned so that one key always lands in one partition.
    """
    if fmt == "kafka":
        writer = messages.select("key", "value").writeStream.format("kafka").options(
            **kafka_sink_options(topic, checkpoint, options))
        return finish(with_trigger(writer, trigger_once, interval).start(), wait)
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("key"), F.lit(num_partitions)))
    out = messages.select(F.lit(topic).alias("topic"), part.cast("int").alias("partition"), "key", "value")
    writer = (out.writeStream.format(fmt).partitionBy("partition").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger_once, interval).start(path), wait)


def encoded_good_events(messages: DataFrame) -> DataFrame:
    """Keyed JSON messages of every well-formed event in a message stream or table."""
    return encode_events(good_events(decode_messages(messages, keep_presence=True)))


def stored_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream of the messages in the table ``name``, be it a single file or a folder of files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if any(f.endswith(f"/{name}.parquet") for f in spark.read.parquet(path).inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def shop_publish_stream(spark: SparkSession, root: str, num_partitions: int = 12) -> DataFrame:
    """Stream the well-formed events of the broker-message table back out as keyed JSON
    messages to a file topic, and return what was published.

    The topic is a new folder under the shared checkpoint folder, one
    subfolder per partition; every message of a session key lands in the
    same partition.
    """
    base = shared_folder(spark, "shop-topic")
    source = stored_messages(spark, root, "shop_messages")
    publish_events(encoded_good_events(source), "shop-events", f"{base}/checkpoint", fmt="parquet",
                   path=f"{base}/topic", num_partitions=num_partitions)
    return read_or_empty(spark, f"{base}/topic", TOPIC_SCHEMA)
