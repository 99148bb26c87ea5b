"""Malformed broker values must be flagged, whatever a lenient JSON parser makes of them."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions.scalars import utc_date, whole_seconds
from tessera.plans.shop import decode_messages

# Deliberately malformed values, made up for the test.
BROKEN = [b'{"event_id":"a"} garbage', b'{"event_id":"a"},{"event_id":"b"}', b'{"event_id":"a"}{"event_id":"b"}',
          b"", b"  ", b"[]", b'[{"event_id":"a"}]', b"5", b'"text"', b"null", b'{"event_id":"a"', b"\xff\xfe"]
WRONG_TIMES = [b"1700000000", b'"2026-03-01"', b'"2026-03-01 10:00:00"', b'"2026-03-01T10:00:00+02:00"',
               b'"01/03/2026 10:00"']


def decoded(spark, values):
    rows = [(b"k", v, "t", 0, i, datetime(2026, 3, 1), 0) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp timestamp, timestampType int")
    return decode_messages(frame, keep_presence=True).orderBy("offset").collect()


def test_incomplete_objects_are_corrupt(spark):
    for value, row in zip(BROKEN, decoded(spark, BROKEN), strict=True):
        assert row.corrupt_record is not None and row.event_id is None and row._has_value, value


def test_other_time_formats_are_null_and_flagged(spark):
    values = [b'{"event_id":"a","event_time":' + t + b"}" for t in WRONG_TIMES]
    for value, row in zip(values, decoded(spark, values), strict=True):
        assert (row.event_id, row.event_time, row.corrupt_record) == ("a", None, value.decode())


@pytest.mark.parametrize("text", ["2026-03-01T10:00:00", "2026-03-01T10:00:00.5Z"])
def test_utc_times_are_read(spark, text):
    row, none = decoded(spark, [b'{"event_id":"a","event_time":"%s"}' % text.encode(), None])
    assert row.event_time is not None and row.corrupt_record is None
    assert none.corrupt_record is None and not none._has_value


def test_last_moment_of_year_9999_keeps_its_date(spark):
    last = F.expr("timestamp_micros(253402300799999999)")
    row = spark.range(1).select(utc_date(last).cast("string").alias("d"), whole_seconds(last).alias("s")).first()
    assert (row.d, row.s) == ("9999-12-31", 253402300799)
