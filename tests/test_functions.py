"""Column functions: UTC dates and ISO text regardless of the session zone, totals, load time."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from tessera.functions.scalars import date_parts, iso_timestamp, line_total, load_time, ts_literal


def test_utc_values_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            t = ts_literal(datetime(2026, 3, 1, 1, 30, 0, 120, tzinfo=timezone.utc))
            day, year, month = date_parts(t)
            row = spark.range(1).select(iso_timestamp(t).alias("iso"), day, year, month).first()
            assert row.iso == "2026-03-01T01:30:00.000120"
            assert (row.date, row.year, row.month) == (date(2026, 3, 1), 2026, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_line_total_is_exact_unless_rounded(spark):
    df = spark.createDataFrame([(3, Decimal("1.005"))], "q int, p decimal(18,3)")
    row = df.select(line_total("q", "p").alias("exact"), line_total("q", "p", 2).alias("money")).first()
    assert row.exact == Decimal("3.015") and row.money == Decimal("3.02")


def test_load_time_is_one_value_per_query(spark):
    fixed = spark.range(3).select(load_time("2026-01-01T00:00:00Z").alias("t")).distinct().collect()
    assert len(fixed) == 1
    clock = spark.range(1000).repartition(4).select(load_time().alias("t")).distinct().count()
    assert clock == 1
