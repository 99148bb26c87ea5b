"""E-commerce events read from a message broker: decode, validate and encode.

Messages carry the session id as key and a 10-field JSON object as value.
Decoding keeps every message (re-deliveries included), types the fields and
flags values that are not a complete JSON object or have a field that does
not fit its type. The event rules count value-domain violations per rule, and
encoding is the inverse of decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json_codec import (CORRUPT_COLUMN, SHOP_EVENT_SCHEMA, decode_json, utf8_text,
                                          encode_keyed_json, field_names)
from tessera.functions.scalars import utc_date
from tessera.operators.quality import Rule, domain_rule, range_rule, required_rule, rule_counts
from tessera.sources.tables import read_table

SHOP_FIELDS = list(field_names(SHOP_EVENT_SCHEMA))

# Value domains of e-commerce event fields, as published with the event format.
EVENT_TYPES = ["page_view", "product_view", "add_to_cart", "checkout", "payment"]
PAYMENT_METHODS = ["credit_card", "paypal", "pix", "debit_card"]


PARSEABLE = Rule("parseable", f"{CORRUPT_COLUMN} IS NULL")
EVENT_RULES = [
    required_rule("required_fields", ["event_id", "event_time", "session_id", "user_id", "product_id"]),
    domain_rule("valid_event_type", "event_type", EVENT_TYPES),
    range_rule("valid_price", "price", 20, 800),
    range_rule("valid_quantity", "quantity", 1, 3),
    Rule("payment_fields",
         f"CASE WHEN event_type = 'payment' THEN {domain_rule('method', 'payment_method', PAYMENT_METHODS).predicate}"
         " AND status = 'confirmed' ELSE payment_method IS NULL AND status IS NULL END"),
    Rule("key_matches_session", "message_key = session_id"),
]


def decode_messages(messages: DataFrame, keep_presence: bool = False, keep_raw: bool = False) -> DataFrame:
    """One row per message: position, broker time, key text, the 10 fields and ``corrupt_record``.

    With ``keep_presence`` a ``_has_value`` column tells a null value apart
    from a value that did not parse; ``keep_raw`` adds the value text as
    ``raw_value``.
    """
    text = utf8_text(F.col("value"))
    parsed = messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        utf8_text(F.col("key")).alias("message_key"),
        F.col("value").isNotNull().alias("_has_value"), text.alias("raw_value"),
        decode_json(text, SHOP_EVENT_SCHEMA).alias("_e"))
    extra = (["_has_value"] if keep_presence else []) + (["raw_value"] if keep_raw else [])
    return parsed.select("partition", "offset", "broker_time", "message_key",
                         *[F.col(f"_e.{c}").alias(c) for c in SHOP_FIELDS + [CORRUPT_COLUMN]], *extra)


def good_events(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_messages` (with presence) that are neither corrupt nor null-valued."""
    return decoded.where(F.col("_has_value") & F.col(CORRUPT_COLUMN).isNull())


def validate_events(decoded: DataFrame) -> DataFrame:
    """``rule, checked, failed``: parseability over valued messages, the rest over good rows."""
    valued = decoded.where("_has_value")
    good = valued.where(F.col(CORRUPT_COLUMN).isNull())
    parse = rule_counts(valued, [PARSEABLE])
    rest = rule_counts(good, EVENT_RULES)
    return parse.unionByName(rest).select("rule", F.col("evaluated").alias("checked"), "failed")


def encode_events(events: DataFrame) -> DataFrame:
    """Keyed messages: UTF-8 session id (null if null) and the 10-field JSON value."""
    return events.select(*encode_keyed_json(SHOP_EVENT_SCHEMA, "session_id"))


def late_arrivals(decoded: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per partition and UTC broker date: well-formed messages with an event time, how many reached
    the broker more than ``late_after_seconds`` after their event time, and the largest delay."""
    timed = good_events(decoded).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return (timed.groupBy("partition", utc_date("broker_time").alias("date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("messages"),
                 F.count_if(delay > late_after_seconds).cast("bigint").alias("late_messages"),
                 F.max(delay).cast("double").alias("max_delay_seconds")))


# -- queries over a folder of tables ---------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_messages")


def shop_message_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(_messages(spark, root))


def shop_event_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate_events(decode_messages(_messages(spark, root), keep_presence=True))


def shop_message_encode(spark: SparkSession, root: str) -> DataFrame:
    return encode_events(good_events(decode_messages(_messages(spark, root), keep_presence=True)))


def shop_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(decode_messages(_messages(spark, root), keep_presence=True))
