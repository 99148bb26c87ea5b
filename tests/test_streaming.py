"""Streaming jobs on small hand-built inputs: restarts, replayed micro-batches, late copies."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tessera.functions.json_codec import CLICK_EVENT_SCHEMA
from tessera.operators.sessions import gap_sessions, ordered_funnel
from tessera.plans.clicks import encode_clicks, write_click_lines
from tessera.sources.store import shared_folder
from tessera.streaming import clicks as CS
from tessera.streaming import shop as SS

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _clicks(spark, rows):
    # Made-up click events for the test: (event_id, minutes after T0, user, session, type).
    full = [(eid, T0 + timedelta(minutes=m), u, s, t, "home", "p", "books", None, 1, None, "mobile",
             "Chrome", "email", "X", "Y") for eid, m, u, s, t in rows]
    return spark.createDataFrame(full, CLICK_EVENT_SCHEMA)


def test_session_stream_restarts_and_drops_copies(spark):
    base = shared_folder(spark, "test-session-stream")
    src, sink, cp = f"{base}/src", f"{base}/sink", f"{base}/cp"
    first = [("a", 0, "u1", "s1", "page_view"), ("b", 10, "u1", "s1", "purchase"), ("c", 45, "u1", "s1", "page_view"),
             ("d", 5, "u2", "s2", "page_view")]
    second = [("b", 10, "u1", "s1", "purchase"), ("e", 200, "u2", "s3", "page_view"),
              ("f", 400, "u3", "s4", "page_view"), ("g", 20, "u9", "s9", "page_view")]
    _clicks(spark, first).coalesce(1).write.mode("append").parquet(src)
    CS.run_session_rollup_stream(spark, src, sink, cp)
    _clicks(spark, second).coalesce(1).write.mode("append").parquet(src)
    CS.run_session_rollup_stream(spark, src, sink, cp)
    got = spark.read.parquet(sink)
    every = _clicks(spark, first + second).dropDuplicates(["event_id"])
    closed = gap_sessions(every).where(F.col("session_end") <= F.lit(T0 + timedelta(minutes=400 - 60)))
    # Event "g" arrives behind the watermark, so its session is not fixed; all others are.
    assert Counter(got.where("user_id <> 'u9'").collect()) == Counter(closed.where("user_id <> 'u9'").collect())
    assert got.count() == got.select("user_id", "session_start").distinct().count()


def test_funnel_stream_counts_copies_once(spark):
    base = shared_folder(spark, "test-funnel-stream")
    src, table, cp = f"{base}/src", f"{base}/table", f"{base}/cp"
    rows = [("a", 0, "u", "s", "page_view"), ("b", 1, "u", "s", "product_click"), ("c", 2, "u", "s", "add_to_cart")]
    _clicks(spark, rows).coalesce(1).write.mode("append").parquet(src)
    CS.run_funnel_stream(spark, src, table, cp)
    _clicks(spark, rows[1:]).coalesce(1).write.mode("append").parquet(src)
    CS.run_funnel_stream(spark, src, table, cp)
    got = {r.step_no: r.sessions for r in CS.read_funnel(spark, table).collect()}
    want = {r.step_no: r.sessions for r in ordered_funnel(_clicks(spark, rows)).collect()}
    assert got == want == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}


def test_click_lines_ingest_quarantines_and_resumes(spark):
    base = shared_folder(spark, "test-lines-stream")
    src, events, quarantine, cp = f"{base}/src", f"{base}/events", f"{base}/q", f"{base}/cp"
    rows = [("a", 0, "u", "s", "page_view"), ("b", 1, "u", "s", "product_click")]
    lines = encode_clicks(_clicks(spark, rows)).select(F.col("value").cast("string").alias("value"))
    # A truncated line, made up for the test.
    lines.union(spark.createDataFrame([('{"event_id": "zz", "event',)], "value string")) \
        .coalesce(1).write.mode("append").text(src)
    CS.run_click_lines_ingest(spark, src, events, quarantine, cp)
    lines.coalesce(1).write.mode("append").text(src)
    CS.run_click_lines_ingest(spark, src, events, quarantine, cp)
    sink = CS.click_lines_ingest(events, quarantine)
    assert sorted(r.event_id for r in sink.read_events(spark).collect()) == ["a", "b"]
    assert [r.line for r in sink.read_quarantine(spark).collect()] == ['{"event_id": "zz", "event']


def test_compressed_click_lines_are_ingested_like_plain_ones(spark):
    base = shared_folder(spark, "test-compressed-lines")
    for name, compression in (("a", "none"), ("b", "gzip")):
        write_click_lines(_clicks(spark, [(name, 0, "u", "s", "page_view")]), f"{base}/src/{name}", compression)
    CS.run_click_lines_ingest(spark, f"{base}/src/*", f"{base}/events", f"{base}/q", f"{base}/cp")
    found = CS.click_lines_ingest(f"{base}/events", f"{base}/q").read_events(spark)
    assert sorted(r.event_id for r in found.collect()) == ["a", "b"]


def _messages(spark, rows):
    # Made-up broker messages for the test: (partition, offset, event_id).
    out = []
    for p, o, eid in rows:
        value = (f'{{"event_id": "{eid}", "event_time": "2026-03-01T00:00:00", "event_type": "page_view", '
                 f'"session_id": "s", "user_id": "u", "product_id": "p", "price": 25.00, "quantity": 1, '
                 f'"payment_method": null, "status": null}}')
        out.append((b"s", value.encode(), "shop-events", p, o, T0, 0))
    return spark.createDataFrame(out, SS.MESSAGE_SCHEMA)


def test_shop_ingest_keeps_smallest_position_across_batches(spark):
    base = shared_folder(spark, "test-shop-ingest")
    sink = SS.shop_ingest(f"{base}/events", f"{base}/q", f"{base}/gone")
    sink(_messages(spark, [(5, 1, "x"), (5, 2, "y")]), 0)
    later = _messages(spark, [(3, 9, "x"), (5, 3, "y"), (6, 0, "z")])
    sink(later, 1)
    sink(later, 1)  # the same micro-batch executed again after a failure
    got = {r.event_id: (r.partition, r.offset) for r in sink.read_events(spark).collect()}
    assert got == {"x": (3, 9), "y": (5, 2), "z": (6, 0)}
    assert sink.read_events(spark).count() == 3


def test_shop_ingest_quarantines_bad_values(spark):
    base = shared_folder(spark, "test-shop-quarantine")
    sink = SS.shop_ingest(f"{base}/events", f"{base}/q", f"{base}/gone")
    bad = spark.createDataFrame([(b"k", b"not json", "t", 0, 1, T0, 0), (b"k", None, "t", 0, 2, T0, 0)],
                                SS.MESSAGE_SCHEMA)
    sink(bad.unionByName(_messages(spark, [(0, 3, "ok")])), 0)
    q = sorted((r.offset, r.raw_value) for r in sink.read_quarantine(spark).collect())
    assert q == [(1, "not json"), (2, None)]
    assert [r.event_id for r in sink.read_events(spark).collect()] == ["ok"]
