"""Tables read by name alone while their stored versions come and go."""

from __future__ import annotations

import pytest

from tessera.sources.catalog import expire_versions, publish, published_folder, table_scan
from tessera.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def test_name_follows_versions_and_old_ones_go(spark, store):
    name = "test_layer.numbers"
    store.replace(spark.range(3), "numbers")
    publish(store, "numbers", name)
    first = published_folder(spark, name)
    assert table_scan(spark, name).count() == 3

    # A new version, even with other columns, shows only once it is published.
    store.replace(spark.range(5).selectExpr("id", "id * 2 AS twice"), "numbers")
    assert table_scan(spark, name).columns == ["id"] and table_scan(spark, name).count() == 3
    assert expire_versions(store, ["numbers"], [name]) == []

    publish(store, "numbers", name)
    assert table_scan(spark, name).columns == ["id", "twice"] and table_scan(spark, name).count() == 5
    assert expire_versions(store, ["numbers"], [name]) == [first]
    assert table_scan(spark, name).count() == 5 and len(store.versions("numbers")) == 1
    assert expire_versions(store, ["numbers"], [name]) == []


def test_versions_of_other_runs_stay(spark, store):
    store.replace(spark.range(1), "numbers")
    later = TableStore(spark, store.root)
    later.replace(spark.range(2), "numbers")
    later.replace(spark.range(3), "numbers")
    assert len(expire_versions(later, ["numbers"])) == 1
    assert [store.read("numbers", v).count() for v in store.versions("numbers")] == [1, 3]


def test_unpublished_names_have_no_folder(spark):
    assert published_folder(spark, "test_layer.nothing") is None
