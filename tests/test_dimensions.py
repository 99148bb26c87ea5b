"""Stored dimensions: what a load writes, and what readers see after a failure. All rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import row_hash_exact
from tessera.operators.dimensions import StoredDimension
from tessera.operators.scd import Scd2Spec, scd2_load
from tessera.sources.sinks import path_exists
from tessera.sources.store import TableStore

SPECS = [Scd2Spec(("id",), ("name",)), Scd2Spec(("id",), ("name",), surrogate="sk", ingestion="loaded")]
LOADS = [[(1, "a"), (2, "b"), (3, None)], [(1, "a"), (2, "c"), (4, "d")], [(1, "a"), (2, "c"), (4, "d")],
         [(1, "z"), (2, "b"), (3, "x"), (5, None)]]


def day(n: int) -> datetime:
    return datetime(2026, 1, n, tzinfo=timezone.utc)


def staged(spark, rows):
    return spark.createDataFrame(rows, "id int, name string").withColumn("row_hash", row_hash_exact(["name"]))


@pytest.mark.parametrize("spec", SPECS)
@pytest.mark.parametrize("single_pass", [False, True])
def test_loads_equal_a_full_rewrite(spark, tmp_path, spec, single_pass):
    stored, whole = StoredDimension(TableStore(spark, str(tmp_path)), "dim", spec), None
    for n, rows in enumerate(LOADS, 1):
        assert stored.load(staged(spark, rows), day(n), f"load{n}", single_pass)
        assert not stored.load(staged(spark, rows), day(n), f"load{n}", single_pass)
        whole = scd2_load(whole, staged(spark, rows), spec, day(n), single_pass=single_pass).cache()
        assert Counter(stored.read().select(*whole.columns).collect()) == Counter(whole.collect())


def test_load_without_changes_writes_no_history(spark, tmp_path):
    stored = StoredDimension(TableStore(spark, str(tmp_path)), "dim", SPECS[0])
    for n, rows in enumerate(LOADS[:1] * 2, 1):
        stored.load(staged(spark, rows), day(n), f"load{n}")
    assert not path_exists(spark, stored.history)


def test_history_of_an_unfinished_load_is_not_read(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    stored = StoredDimension(store, "dim", SPECS[0])
    stored.load(staged(spark, LOADS[0]), day(1), "load1")
    before = Counter(stored.read().collect())

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(store, "replace", fail)
        stored.load(staged(spark, LOADS[1]), day(2), "load2")
    assert path_exists(spark, stored.history) and Counter(stored.read().collect()) == before
    stored.load(staged(spark, LOADS[1]), day(2), "load2")
    assert stored.read().where(~F.col("is_current")).count() == 1
