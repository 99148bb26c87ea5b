"""The versioned table store: commit markers, tags, replace-while-reading and appends."""

from __future__ import annotations

import os

from tessera.plans.common import run_store


def test_only_committed_versions_are_visible(spark):
    store = run_store(spark, "store-test")
    df = spark.range(5).withColumnRenamed("id", "x")
    v1 = store.replace(df, "t", tag="first")
    assert store.latest("t") == v1 and store.has_tag("t", "first")
    # A version folder without a commit marker, as a failed write leaves it.
    os.makedirs(store.table_path("t").replace("file:", "") + "/000002-broken", exist_ok=True)
    assert store.latest("t") == v1
    v3 = store.replace(store.read("t").selectExpr("x + 10 as x"), "t", tag="second")
    assert v3.startswith("000003") and sorted(r.x for r in store.read("t").collect()) == [10, 11, 12, 13, 14]
    assert sorted(r.x for r in store.read_tagged("t", "first").collect()) == [0, 1, 2, 3, 4]


def test_append_adds_to_the_newest_version(spark):
    store = run_store(spark, "store-append")
    store.append(spark.range(3).withColumnRenamed("id", "x"), "t")
    store.append(spark.range(3, 5).withColumnRenamed("id", "x"), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    assert len(store.versions("t")) == 1
