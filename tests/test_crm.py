"""CRM change capture, change-feed reads, merges and dimensions against reference SQL and laws."""

from __future__ import annotations

from collections import Counter

import pytest

from table_checks import assert_same_rows, data_dir, duck
from tessera.plans import crm as M
from tessera.operators.changes import apply_changes, capture_changes
from tessera.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,sql", [
    ("crm_change_capture", M.CHANGE_CAPTURE_SQL),
    ("crm_change_feed_read", M.CHANGE_FEED_READ_SQL),
    ("crm_apply_changes", M.APPLY_CHANGES_SQL),
    ("crm_history_from_changes", M.HISTORY_SQL),
    ("crm_merge_update", M.MERGE_UPDATE_SQL),
    ("crm_merge_insert", M.MERGE_INSERT_SQL),
    ("crm_merge_upsert", M.MERGE_UPSERT_SQL),
    ("crm_scd1_apply", M.SCD1_SQL),
])
def test_matches_reference_sql(spark, root, name, sql):
    assert_same_rows(getattr(M, name)(spark, root), duck(root, sql))


def test_applying_each_version_gives_the_next_snapshot(spark, root):
    snaps = read_table(spark, root, "crm_snapshots")
    changes = M.crm_changes(snaps).cache()
    for v in (2, 3, 4):
        rebuilt = apply_changes(M.snapshot(snaps, v - 1), changes.where(f"_commit_version = {v}"),
                                M.KEYS, M.VALUES, after_version=v - 1)
        assert Counter(rebuilt.collect()) == Counter(M.snapshot(snaps, v).collect())


def test_change_feed_read_prunes_partitions(spark, root):
    plan = M.crm_change_feed_read(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_commit_version" in plan


def test_handworked_case(spark):
    # Made-up rows for the test: a city change, a delete and an insert.
    before = [(1, 1, "Ana", "Rio"), (1, 2, "Bo", None), (1, 3, "Cy", "Lima")]
    after = [(2, 1, "Ana", "Rio"), (2, 2, "Bo", "Oslo"), (2, 4, "Di", "Rome")]
    snaps = spark.createDataFrame(before + after, "version long, id int, name string, city string")
    got = capture_changes(snaps, ["id"], ["name", "city"]).where("_commit_version = 2").collect()
    assert Counter((r.id, r._change_type) for r in got) == Counter(
        {(2, "update_preimage"): 1, (2, "update_postimage"): 1, (3, "delete"): 1, (4, "insert"): 1})


def test_change_summary(spark, root):
    assert_same_rows(M.crm_change_summary(spark, root), duck(root, M.CHANGE_SUMMARY_SQL))


def test_scd1_keys_are_stable_and_replay_is_a_no_op(spark, root):
    from tessera.operators.scd import scd1_apply
    from tessera.plans.common import run_store
    store = run_store(spark, "scd1-laws")
    snaps = read_table(spark, root, "crm_snapshots")
    final = M.scd1_versions(store, snaps)
    keys = {}
    for version in store.versions("dim_crm"):
        for r in store.read("dim_crm", version).collect():
            assert keys.setdefault(r.id, r.crm_sk) == r.crm_sk
    again = scd1_apply(final, M.snapshot(snaps, 4), M.KEYS, M.VALUES, "crm_sk")
    assert Counter(again.collect()) == Counter(final.collect())
