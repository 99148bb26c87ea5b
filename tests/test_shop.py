"""Broker-message decoding, rules and encoding against a plain-Python decoder."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, data_dir
from tessera.plans import shop as S

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?$")
TEXT = ["event_id", "event_type", "session_id", "user_id", "product_id", "payment_method", "status"]


def _time(v):
    m = ISO.match(v) if isinstance(v, str) else None
    if not m:
        raise ValueError(v)
    frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    return datetime(*map(int, m.groups()[:6]), frac, tzinfo=timezone.utc)


def _price(v):
    if isinstance(v, bool) or v is None:
        raise ValueError(v)
    try:
        d = Decimal(str(v)) if isinstance(v, (int, float, str)) else None
    except InvalidOperation as exc:
        raise ValueError(v) from exc
    if d is None:
        raise ValueError(v)
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _quantity(v):
    if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
        raise ValueError(v)
    return v


def py_decode(row):
    out = {"partition": row["partition"], "offset": row["offset"], "broker_time": row["timestamp"],
           "message_key": row["key"].decode("utf-8", "replace") if row["key"] is not None else None}
    fields = dict.fromkeys(S.SHOP_FIELDS)
    corrupt = None
    if row["value"] is not None:
        text = row["value"].decode("utf-8", "replace")
        try:
            obj = json.loads(text, parse_float=str, parse_int=int)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            corrupt = text
        else:
            for name in S.SHOP_FIELDS:
                v = obj.get(name)
                if v is None:
                    continue
                try:
                    if name == "event_time":
                        fields[name] = _time(v)
                    elif name == "price":
                        fields[name] = _price(v)
                    elif name == "quantity":
                        fields[name] = _quantity(v)
                    else:
                        fields[name] = v if isinstance(v, str) else json.dumps(v)
                except ValueError:
                    corrupt = text
    return tuple(out.values()) + tuple(fields.values()) + (corrupt,)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_decode_matches_python(spark, root):
    rows = pq.read_table(f"{root}/shop_messages.parquet").to_pylist()
    assert_same_rows(S.shop_message_decode(spark, root), [py_decode(r) for r in rows])


def test_rules_match_python(spark, root):
    decoded = [py_decode(r) for r in pq.read_table(f"{root}/shop_messages.parquet").to_pylist()]
    cols = ["partition", "offset", "broker_time", "message_key"] + S.SHOP_FIELDS + ["corrupt_record"]
    rows = [dict(zip(cols, d)) for d in decoded]
    raw = pq.read_table(f"{root}/shop_messages.parquet", columns=["value"]).column(0).to_pylist()
    valued = [r for r, v in zip(rows, raw) if v is not None]
    good = [r for r in valued if r["corrupt_record"] is None]
    checks = {
        "required_fields": lambda r: all(r[c] is not None for c in
                                         ("event_id", "event_time", "session_id", "user_id", "product_id")),
        "valid_event_type": lambda r: r["event_type"] in S.EVENT_TYPES,
        "valid_price": lambda r: r["price"] is not None and 20 <= r["price"] <= 800,
        "valid_quantity": lambda r: r["quantity"] is not None and 1 <= r["quantity"] <= 3,
        "payment_fields": lambda r: (r["payment_method"] in S.PAYMENT_METHODS and r["status"] == "confirmed")
        if r["event_type"] == "payment" else (r["event_type"] is not None and r["payment_method"] is None
                                              and r["status"] is None),
        "key_matches_session": lambda r: r["message_key"] is not None and r["message_key"] == r["session_id"],
    }
    want = [("parseable", len(valued), sum(1 for r in valued if r["corrupt_record"] is not None))]
    want += [(k, len(good), sum(1 for r in good if not f(r))) for k, f in checks.items()]
    assert_same_rows(S.shop_event_validation(spark, root), want)


def test_encode_round_trips(spark, root):
    enc = S.shop_message_encode(spark, root)
    back = S.decode_messages(enc.selectExpr("0 as partition", "0L as offset", "current_timestamp() as timestamp",
                                            "key", "value"))
    good = S.good_events(S.decode_messages(spark.read.parquet(f"{root}/shop_messages.parquet"), keep_presence=True))
    assert_same_rows(back.select(*S.SHOP_FIELDS), [tuple(r) for r in good.select(*S.SHOP_FIELDS).collect()])
    assert back.where("corrupt_record IS NOT NULL").count() == 0


def test_late_arrivals_match_python(spark, root):
    from collections import defaultdict
    raw = pq.read_table(f"{root}/shop_messages.parquet").to_pylist()
    groups = defaultdict(list)
    for r in raw:
        d = dict(zip(["partition", "offset", "broker_time", "message_key"] + S.SHOP_FIELDS + ["corrupt_record"],
                     py_decode(r)))
        if r["value"] is None or d["corrupt_record"] is not None or d["event_time"] is None:
            continue
        delay = (d["broker_time"] - d["event_time"]).total_seconds()
        groups[(d["partition"], d["broker_time"].astimezone(timezone.utc).date())].append(delay)
    want = [(p, day, len(v), sum(1 for x in v if x > 3600), max(v)) for (p, day), v in groups.items()]
    assert_same_rows(S.shop_late_arrivals(spark, root), want)


def test_broker_options_reach_the_client():
    from tessera.streaming.shop import kafka_sink_options, kafka_source_options
    # Made-up broker addresses and settings for the test.
    source = kafka_source_options("broker:9093", "events", {"kafka.security.protocol": "SASL_SSL",
                                                            "startingOffsets": "latest"})
    assert source == {"kafka.bootstrap.servers": "broker:9093", "subscribe": "events", "startingOffsets": "latest",
                      "kafka.security.protocol": "SASL_SSL"}
    sink = kafka_sink_options("events", "/checkpoint", {"bootstrap.servers": "broker:9093", "kafka.acks": "all"})
    assert sink == {"kafka.bootstrap.servers": "broker:9093", "kafka.acks": "all", "topic": "events",
                    "checkpointLocation": "/checkpoint"}
