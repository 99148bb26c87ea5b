"""Clickstream jobs against reference SQL and brute-force Python versions."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, data_dir, duck
from tessera.plans import clicks as K
from tessera.operators.sessions import FUNNEL_STEPS, ordered_funnel


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,sql", [
    ("click_cart_abandonment", K.CART_ABANDONMENT_SQL),
    ("click_device_conversion", K.DEVICE_CONVERSION_SQL),
    ("click_dedup_events", K.DEDUP_SQL),
    ("click_user_retention", K.RETENTION_SQL),
    ("click_event_validation", K.VALIDATION_SQL),
    ("click_session_rollup", K.ROLLUP_SQL),
    ("click_session_outcome_shares", K.OUTCOME_SHARES_SQL),
    ("click_user_gap_sessions", K.GAP_SESSIONS_SQL),
])
def test_matches_reference_sql(spark, root, name, sql):
    assert_same_rows(getattr(K, name)(spark, root), duck(root, sql))


def expected_json(row):
    """Independent encoder: compact JSON in field order, nulls written, fixed formats."""
    parts = []
    for c in K.CLICK_COLUMNS:
        v = row[c]
        if v is None:
            text = "null"
        elif c == "event_time":
            text = '"' + v.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + '"'
        elif isinstance(v, Decimal):
            text = f"{v:.2f}"
        elif isinstance(v, int):
            text = str(v)
        else:
            text = json.dumps(v, ensure_ascii=False)
        parts.append(f'"{c}":{text}')
    return "{" + ",".join(parts) + "}"


def _brute_funnel(rows):
    by_session = defaultdict(set)
    for r in rows:
        by_session[r["session_id"]].add((r["event_time"], r["event_id"], r["event_type"]))
    reach = [0] * len(FUNNEL_STEPS)
    for evs in by_session.values():
        k = 0
        for _, _, t in sorted(evs):
            if k < len(FUNNEL_STEPS) and t == FUNNEL_STEPS[k]:
                k += 1
        for i in range(k):
            reach[i] += 1
    out = []
    for i, step in enumerate(FUNNEL_STEPS):
        prev = reach[i - 1] if i else None
        conv = None if not prev else reach[i] / prev
        out.append((i + 1, step, reach[i], conv, 0 if prev is None else prev - reach[i]))
    return out


def test_funnel_matches_brute_force(spark, root):
    rows = pq.read_table(f"{root}/click_events.parquet").to_pylist()
    assert_same_rows(K.click_funnel(spark, root), _brute_funnel(rows))


def test_funnel_handworked_sessions(spark):
    # Made-up sessions for the test, one per outcome row of the session model.
    kinds = {
        "a": ["page_view", "page_view", "product_click"],
        "b": ["page_view", "page_view", "product_click", "add_to_cart", "cart_abandon"],
        "c": ["page_view", "page_view", "product_click", "add_to_cart", "checkout_start", "cart_abandon"],
        "d": ["page_view", "page_view", "product_click", "add_to_cart", "checkout_start", "purchase"],
        "e": ["purchase", "page_view"],
    }
    rows = [(s, f"{s}{i}", f"2026-03-01 00:00:0{i}", t) for s, ts in kinds.items() for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "session_id string, event_id string, event_time string, event_type string") \
        .selectExpr("session_id", "event_id", "cast(event_time as timestamp) as event_time", "event_type")
    got = {r.step_no: r.sessions for r in ordered_funnel(df).collect()}
    assert got == {1: 5, 2: 4, 3: 3, 4: 2, 5: 1}


def test_daily_active_within_error(spark, root):
    exact = {r[0]: (r[1], r[2]) for r in duck(root, K.DAILY_ACTIVE_EXACT_SQL)}
    got = K.approx_daily_active_users(spark, root).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        u, s = exact[r.date]
        assert abs(r.users - u) <= 0.1 * u and abs(r.sessions - s) <= 0.1 * s


def test_encode_round_trip(spark, root):
    enc = K.click_event_encode(spark, root)
    assert enc.count() == pq.read_metadata(f"{root}/click_events.parquet").num_rows
    want = sorted((r["session_id"].encode(), expected_json(r).encode())
                  for r in pq.read_table(f"{root}/click_events.parquet").to_pylist())
    assert sorted((bytes(r.key), bytes(r.value)) for r in enc.collect()) == want
    decoded = K.decode_click_lines(enc.selectExpr("cast(value as string) as value")).drop("corrupt_record")
    assert_same_rows(decoded, [tuple(x.values()) for x in pq.read_table(f"{root}/click_events.parquet").to_pylist()])


def test_json_lines_write_and_read(spark, root):
    lines = K.click_json_lines_write(spark, root)
    enc = K.click_event_encode(spark, root).selectExpr("cast(value as string) as line")
    assert sorted(r.line for r in lines.collect()) == sorted(r.line for r in enc.collect())
    assert all("\n" not in r.line for r in lines.limit(50).collect())


def test_decode_flags_malformed(spark):
    # Made-up malformed lines for the test: truncated object, wrong type, bad time format.
    lines = spark.createDataFrame([
        ('{"event_id": "x", "event_time": "2026-03-01T00:00:00.5", "quantity": 2}',),
        ('{"event_id": "y", "event_time": "2026-03-01T00:0',),
        ('{"event_id": "z", "quantity": "many"}',),
        ('{"event_id": "w", "event_time": "01/03/2026 10:00"}',),
    ], "value string")
    got = {r.event_id: r for r in K.decode_click_lines(lines).collect()}
    assert got["x"].corrupt_record is None and got["x"].quantity == 2
    assert got["x"].event_time.replace(tzinfo=timezone.utc).microsecond == 500000
    assert None in got and got[None].corrupt_record.startswith('{"event_id": "y"')
    assert got["z"].quantity is None and got["z"].corrupt_record is not None
    assert got["w"].event_time is None and got["w"].corrupt_record is not None


def test_funnel_by_source_matches_brute_force(spark, root):
    rows = pq.read_table(f"{root}/click_events.parquet").to_pylist()
    first = {}
    for r in rows:
        k = (r["event_time"], r["event_id"])
        if r["session_id"] not in first or k < first[r["session_id"]][0]:
            first[r["session_id"]] = (k, r["traffic_source"])
    groups = defaultdict(list)
    for r in rows:
        groups[first[r["session_id"]][1]].append(r)
    want = [(g,) + t for g, rs in groups.items() for t in _brute_funnel(rs)]
    assert_same_rows(K.click_funnel_by_source(spark, root), want)
