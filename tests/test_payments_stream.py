"""Hourly payments over a stream against the same messages taken at once. All messages are made up."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tessera.streaming.payments import read_payments, run_payments_stream
from tessera.streaming.shop import MESSAGE_SCHEMA, file_messages

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
FIELDS = ["event_id", "event_time", "event_type", "session_id", "user_id", "product_id", "price", "quantity",
          "payment_method", "status"]


def made_up_messages() -> list[tuple]:
    """Payments, other events and re-deliveries that differ from the first copy in anything but the id."""
    draw, rows = random.Random(7), []
    for offset in range(400):
        time = None if draw.random() < 0.05 else (T0 + timedelta(minutes=draw.randrange(300))).strftime("%Y-%m-%dT%H:%M:%S")
        values = [f"e{draw.randrange(250)}", time, draw.choice(["payment", "payment", "checkout"]), "s", "u", "p",
                  draw.choice([None, 20.5, 99.99]), draw.choice([None, 1, 3, -2]), draw.choice([None, "pix", "paypal"]), None]
        value = json.dumps(dict(zip(FIELDS, values, strict=True))) if draw.random() > 0.03 else "{broken"
        rows.append((b"s", value.encode(), "shop-events", draw.randrange(3), offset, T0, 0))
    return rows


def expected(rows: list[tuple]) -> dict:
    first = {}
    for _, value, _, partition, offset, *_ in rows:
        if value != b"{broken":
            event = json.loads(value)
            first[event["event_id"]] = min(first.get(event["event_id"], (9, 0, None)), (partition, offset, event),
                                           key=lambda x: x[:2])
    payments, revenue = Counter(), defaultdict(Decimal)
    for *_, event in first.values():
        if event["event_type"] == "payment":
            key = event["event_time"] and event["event_time"][:13], event["payment_method"]
            payments[key] += 1
            revenue[key] += Decimal(str(event["price"] or 0)) * (event["quantity"] or 0)
    return {key: (n, revenue[key]) for key, n in payments.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_split_and_restart_give_the_batch_result(spark, tmp_path, seed):
    rows = made_up_messages()
    arriving = random.Random(seed).sample(rows, len(rows))
    folder = str(tmp_path)
    for part in range(3):
        some = spark.createDataFrame(arriving[part::3], MESSAGE_SCHEMA)
        some.repartition(2).write.mode("append").parquet(f"{folder}/source")
        # Two files, so two micro-batches; then the job stops and starts again from its checkpoint.
        run_payments_stream(file_messages(spark, f"{folder}/source", files_per_trigger=1), folder)
    hour = "date_format(hour, \"yyyy-MM-dd'T'HH\") AS hour"
    found = read_payments(spark, folder).selectExpr(hour, "payment_method", "payments", "revenue").collect()
    assert {(r.hour, r.payment_method): (r.payments, r.revenue) for r in found} == expected(rows)
