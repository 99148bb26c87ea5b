"""JSON wire formats of the two event streams.

Events travel as flat JSON objects: e-commerce events (10 fields, keyed by
session id) and clickstream events (16 fields). Encoding writes every field
in a fixed order, nulls included, timestamps as UTC ISO-8601 with six
fraction digits and money with two decimals. Decoding is the inverse and
never fails: a record that is not a complete JSON object yields null fields,
and a field that does not fit its type yields a null field; either way the
raw text is kept in ``corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

from tessera.functions.scalars import ISO_MICROS_FORMAT

CORRUPT_COLUMN = "corrupt_record"

MONEY = DecimalType(18, 2)

# The 10 fields of an e-commerce event, in wire order.
SHOP_EVENT_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("event_time", TimestampType()),
    StructField("event_type", StringType()),
    StructField("session_id", StringType()),
    StructField("user_id", StringType()),
    StructField("product_id", StringType()),
    StructField("price", MONEY),
    StructField("quantity", IntegerType()),
    StructField("payment_method", StringType()),
    StructField("status", StringType()),
])

# The 16 fields of a clickstream event, in wire order.
CLICK_EVENT_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("event_time", TimestampType()),
    StructField("user_id", StringType()),
    StructField("session_id", StringType()),
    StructField("event_type", StringType()),
    StructField("page", StringType()),
    StructField("product_id", StringType()),
    StructField("product_category", StringType()),
    StructField("price", MONEY),
    StructField("quantity", IntegerType()),
    StructField("total_value", MONEY),
    StructField("device", StringType()),
    StructField("browser", StringType()),
    StructField("traffic_source", StringType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
])

ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_MICROS_FORMAT,
    "timeZone": "UTC",
}

#: ISO-8601 date and time in UTC; the fraction and the Z may be left out.
UTC_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timeZone": "UTC",
}


def with_corrupt_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType())])


def json_object(schema: StructType) -> Column:
    """Compact JSON text of the schema's fields, in schema order, nulls written."""
    fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return F.to_json(F.struct(*fields), ENCODE_OPTIONS)


def encode_keyed_json(schema: StructType, key: str | None = "session_id") -> list[Column]:
    """``key`` and ``value`` as UTF-8 bytes; the key is null when its field is."""
    out = []
    if key is not None:
        out.append(F.encode(F.col(key), "UTF-8").alias("key"))
    out.append(F.encode(json_object(schema), "UTF-8").alias("value"))
    return out


def utf8_text(value: Column) -> Column:
    """Text of UTF-8 bytes, with the replacement character for those that are none."""
    return F.make_valid_utf8(value.cast("string"))


def decode_json(text: Column, schema: StructType) -> Column:
    """Parse JSON text into a struct of ``schema`` plus ``corrupt_record``.

    Text that is not one complete JSON object gives null fields. A field that
    does not fit its type is null alone; timestamps must be ISO-8601 in UTC. In
    both cases ``corrupt_record`` holds the text. Null text gives null.
    """
    times = {f.name for f in schema.fields if isinstance(f.dataType, TimestampType)}
    as_read = StructType([StructField(f.name, StringType() if f.name in times else f.dataType)
                          for f in schema.fields])
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    complete = F.coalesce((F.size(items) == 1) & F.get(items, F.lit(0)).isNotNull()
                          & text.rlike(r"^\s*\{"), F.lit(False))

    def typed(e: Column) -> Column:
        instants = {n: F.when(e[n].rlike(UTC_TIME), F.concat(F.rtrim(e[n], F.lit("Z")), F.lit("Z")))
                    .try_cast("timestamp") for n in times}
        misfits = reduce(Column.__or__, [e[n].isNotNull() & t.isNull() for n, t in instants.items()], F.lit(False))
        return F.struct(*[instants.get(f.name, e[f.name]).alias(f.name) for f in schema.fields],
                        F.when(misfits, text).otherwise(e[CORRUPT_COLUMN]).alias(CORRUPT_COLUMN))

    parsed = F.from_json(text, with_corrupt_column(as_read), DECODE_OPTIONS)
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
                       text.alias(CORRUPT_COLUMN))
    # The one-element array has the text parsed once for all fields.
    return F.when(complete, F.transform(F.array(parsed), typed)[0]).when(text.isNotNull(), nothing)


def decode_events(messages, schema: StructType, value_col: str = "value"):
    """The fields of ``schema`` and ``corrupt_record`` decoded from a text or binary value column.

    Works on batch and streaming frames alike; other columns are kept.
    """
    value = F.col(value_col)
    text = utf8_text(value) if dict(messages.dtypes)[value_col] == "binary" else value
    parsed = messages.withColumn("_e", decode_json(text, schema))
    keep = [c for c in messages.columns if c != value_col]
    return parsed.select(*keep, *[F.col(f"_e.{f.name}").alias(f.name) for f in schema.fields],
                         F.col(f"_e.{CORRUPT_COLUMN}").alias(CORRUPT_COLUMN))


def field_names(schema: StructType) -> Sequence[str]:
    return [f.name for f in schema.fields]
