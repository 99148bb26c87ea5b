"""Small hand-worked cases: type-2 loads under both hashes, and length of stay."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tessera.functions.scalars import duration_hours
from tessera.operators.scd import scd2_load
from tessera.plans import customers as C

T1, T2, T3 = (datetime(2026, 1, d, tzinfo=timezone.utc) for d in (1, 2, 3))

# Made-up customer records for the test: keys 1-5 in the first batch; the second
# batch changes case (1), adds a trailing space (2), changes the phone (3),
# changes only the birthdate (4), drops key 5 and adds key 6.
BATCH1 = [("1", "Ana", "a@x", "555", date(1990, 1, 1)), ("2", "Bo", "b@x", "556", date(1991, 1, 1)),
          ("3", "Cy", "c@x", "557", date(1992, 1, 1)), ("4", "Di", "d@x", "558", date(1993, 1, 1)),
          ("5", "Ed", "e@x", "559", date(1994, 1, 1))]
BATCH2 = [("1", "ANA", "a@x", "555", date(1990, 1, 1)), ("2", "Bo ", "b@x", "556", date(1991, 1, 1)),
          ("3", "Cy", "c@x", "999", date(1992, 1, 1)), ("4", "Di", "d@x", "558", date(2000, 1, 1)),
          ("6", "Fa", "f@x", "560", date(1995, 1, 1))]
SCHEMA = "customer_id string, customer_name string, email string, phone string, birthdate date"


def _casefold(spark, rows):
    return C.casefold_hash(spark.createDataFrame(rows, SCHEMA))


def _trimmed(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "customer_id", "customer_name", "email as customer_email", "phone as customer_phone")
    return C.trimmed_hash(df, "customer_email", "customer_phone")


def test_casefold_dimension(spark):
    d1 = scd2_load(None, _casefold(spark, BATCH1), C.CASEFOLD_SPEC, T1).cache()
    d2 = scd2_load(d1, _casefold(spark, BATCH2), C.CASEFOLD_SPEC, T2).cache()
    rows = d2.collect()
    assert len(rows) == 8 and sum(r.is_current for r in rows) == 6
    opened = {r.customer_id for r in d2.where(F.col("effective_from") == F.lit(T2)).collect()}
    assert opened == {"2", "3", "6"}
    key4 = [r for r in rows if r.customer_id == "4"]
    assert len(key4) == 1 and key4[0].birthdate == date(1993, 1, 1)
    d3 = scd2_load(d2, _casefold(spark, BATCH2), C.CASEFOLD_SPEC, T3)
    assert sorted(d3.collect()) == sorted(rows)


def test_single_pass_lags_one_run(spark):
    d1 = scd2_load(None, _casefold(spark, BATCH1), C.CASEFOLD_SPEC, T1).cache()
    d2 = scd2_load(d1, _casefold(spark, BATCH2), C.CASEFOLD_SPEC, T2, single_pass=True).cache()
    assert d2.count() == 6 and d2.where("is_current").count() == 4
    d3 = scd2_load(d2, _casefold(spark, BATCH2), C.CASEFOLD_SPEC, T3, single_pass=True)
    opened = {r.customer_id for r in d3.where(F.col("effective_from") == F.lit(T3)).collect()}
    assert opened == {"2", "3"}


def test_trimmed_dimension_with_keys(spark):
    d1 = scd2_load(None, _trimmed(spark, BATCH1), C.SURROGATE_SPEC, T1).cache()
    d2 = scd2_load(d1, _trimmed(spark, BATCH2), C.SURROGATE_SPEC, T2).collect()
    assert len(d2) == 7 and sum(r.is_current for r in d2) == 6
    assert sorted((r.customer_sk, r.customer_id) for r in d2 if r.is_current and r.customer_sk > 5) == \
        [(6, "3"), (7, "6")]


def test_length_of_stay(spark):
    rows = [("2026-01-01 10:00:00", "2026-01-01 11:30:00"), ("2026-01-01 10:00:00.9", "2026-01-01 10:00:01.1"),
            ("2026-01-01 10:00:00", None), ("2026-01-01 12:00:00", "2026-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        duration_hours(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("h"))
    got = [r.h for r in df.collect()]
    assert got[0] == 1.5 and abs(got[1] - 1 / 3600) < 1e-12 and got[2] is None and got[3] == -2.0
