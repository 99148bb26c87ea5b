"""Payments per hour and method, kept right over a stream of broker messages.

Messages are ingested with one event per id. Each micro-batch also writes what it changes in the
totals: payments that it stores add their share, and where it replaces a stored payment by a
copy that ranks before it, that share is taken back. The totals are the sum of all changes, so neither the
order of arrival nor re-deliveries matter, and a repeated micro-batch replaces its own changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.index import read_or_empty, write_batch
from tessera.streaming.runner import finish, with_trigger
from tessera.streaming.shop import shop_ingest

TOTALS = "hour timestamp, payment_method string, payments long, revenue decimal(38,2)"
SHARE = ["event_type", "event_time", "payment_method", "price", "quantity"]


def utc_hour(time: str) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    hour = 3_600_000_000
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hour)))


def payment_totals(events: DataFrame, sign: int = 1) -> DataFrame:
    """``payments`` and exact ``revenue`` per UTC ``hour`` and ``payment_method``; null ones are groups.

    A payment without a price or quantity counts but adds no revenue.
    """
    amount = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0)) * sign
    return (events.where("event_type = 'payment'").groupBy(utc_hour("event_time").alias("hour"), "payment_method")
            .agg(F.sum(F.lit(sign)).alias("payments"), F.sum(amount).cast("decimal(38,2)").alias("revenue")))


def run_payments_stream(messages: DataFrame, folder: str, trigger_once: bool = True, interval: str = "1 minute",
                        wait: bool = True) -> StreamingQuery:
    """Ingest broker messages into ``folder`` and keep the hourly totals of their payments there."""
    def change(fresh: DataFrame, beaten: DataFrame, batch_id: int) -> None:
        changes = payment_totals(fresh).union(payment_totals(beaten, -1))
        write_batch(changes.coalesce(1), f"{folder}/totals", batch_id)

    sink = shop_ingest(f"{folder}/events", f"{folder}/quarantine", f"{folder}/superseded", SHARE, change)
    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")
    return finish(with_trigger(writer, trigger_once, interval).start(), wait)


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The totals over everything that the stream has taken in."""
    changes = read_or_empty(spark, f"{folder}/totals", spark.createDataFrame([], TOTALS).schema)
    return (changes.groupBy("hour", "payment_method")
            .agg(F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .where("payments > 0"))
