"""CRM table snapshots: change capture, change-feed reads, merges and dimensions.

The CRM export is a full snapshot per version. Change capture turns the
snapshots into change rows stored partitioned by version; readers take the
rows from a starting version; applying the rows to the first snapshot
rebuilds the latest one; the rows also yield a type-2 history. The merge
jobs upsert one snapshot into another (update only, insert only, or both in
one pass), and the type-1 dimension applies every snapshot in turn with
stable surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changes import (apply_changes, capture_changes, change_feed_scan,
                                       history_from_changes, snapshot_versions, write_change_table)
from tessera.operators.merge import merge_insert, merge_update, merge_upsert
from tessera.operators.scd import scd1_apply
from tessera.plans.common import run_store
from tessera.sources.store import TableStore
from tessera.sources.tables import read_table

KEYS = ["id"]
VALUES = ["name", "city"]
CHANGE_SCHEMA = "id int, name string, city string, _change_type string, _commit_version bigint"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_snapshots")


def snapshot(snapshots: DataFrame, version: int) -> DataFrame:
    """Distinct rows of one version (pushed to the scan)."""
    return snapshots.where(F.col("version") == version).select(*KEYS, *VALUES).distinct()


def crm_changes(snapshots: DataFrame) -> DataFrame:
    return capture_changes(snapshots, KEYS, VALUES, "version")


def store_changes(store: TableStore, snapshots: DataFrame) -> str:
    """Write the change rows partitioned by ``_commit_version``; returns their folder."""
    path = f"{store.table_path('crm_changes')}/000001"
    write_change_table(crm_changes(snapshots), path)
    return path


def _differs(*cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    return cond


def scd1_versions(store: TableStore, snapshots: DataFrame) -> DataFrame:
    """Apply every snapshot in version order as a type-1 upsert, storing the dimension each time."""
    for v in snapshot_versions(snapshots, "version"):
        tag = f"version{v}"
        if store.has_tag("dim_crm", tag):
            continue
        dim = store.read("dim_crm") if store.exists("dim_crm") else None
        store.replace(scd1_apply(dim, snapshot(snapshots, v), KEYS, VALUES, "crm_sk"), "dim_crm", tag=tag)
    if not store.exists("dim_crm"):  # no snapshot yet
        return scd1_apply(None, snapshots, KEYS, VALUES, "crm_sk")
    return store.read("dim_crm")


# -- queries over a folder of tables ---------------------------------------------

def crm_change_capture(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "crm")
    path = store_changes(store, _snapshots(spark, root))
    return change_feed_scan(spark, path, CHANGE_SCHEMA)


def crm_change_feed_read(spark: SparkSession, root: str, starting_version: int = 3) -> DataFrame:
    store = run_store(spark, "crm")
    path = store_changes(store, _snapshots(spark, root))
    return change_feed_scan(spark, path, CHANGE_SCHEMA, starting_version)


def crm_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    snaps = _snapshots(spark, root)
    first = min(snapshot_versions(snaps, "version"), default=0)
    return apply_changes(snapshot(snaps, first), crm_changes(snaps), KEYS, VALUES, after_version=first)


def crm_history_from_changes(spark: SparkSession, root: str) -> DataFrame:
    return history_from_changes(crm_changes(_snapshots(spark, root)), KEYS, VALUES)


def crm_merge_update(spark: SparkSession, root: str) -> DataFrame:
    snaps = _snapshots(spark, root)
    return merge_update(snapshot(snaps, 1), snapshot(snaps, 2), KEYS, _differs("city"),
                        {"city": F.col("s.city")})


def crm_merge_insert(spark: SparkSession, root: str) -> DataFrame:
    snaps = _snapshots(spark, root)
    return merge_insert(snapshot(snaps, 1), snapshot(snaps, 2), KEYS)


def crm_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    snaps = _snapshots(spark, root)
    return merge_upsert(snapshot(snaps, 1), snapshot(snaps, 2), KEYS, _differs(*VALUES),
                        {c: F.col(f"s.{c}") for c in VALUES}, action_column="action")


def change_summary(changes: DataFrame) -> DataFrame:
    """Change rows per version and change type, and distinct ids touched per version."""
    return (changes.groupBy("_commit_version", "_change_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.countDistinct(*KEYS).cast("bigint").alias("ids")))


def crm_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return change_summary(crm_changes(_snapshots(spark, root)))


def crm_scd1_apply(spark: SparkSession, root: str) -> DataFrame:
    return scd1_versions(run_store(spark, "crm"), _snapshots(spark, root))


# -- reference SQL (DuckDB) --------------------------------------------------------

_SNAP = "(SELECT DISTINCT id, name, city, version FROM crm_snapshots)"

CHANGE_CAPTURE_SQL = f"""
WITH s AS {_SNAP},
vs AS (SELECT version AS v, lag(version) OVER (ORDER BY version) AS pv
       FROM (SELECT DISTINCT version FROM crm_snapshots)),
n AS (SELECT s.*, vs.pv FROM s JOIN vs ON s.version = vs.v),
o AS (SELECT s.id, s.name, s.city, vs.v FROM s JOIN vs ON s.version = vs.pv)
SELECT n.id, n.name, n.city, 'insert' AS _change_type, n.version AS _commit_version FROM n
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.id = n.id AND o.v = n.version)
UNION ALL
SELECT o.id, o.name, o.city, 'delete', o.v FROM o
  WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.id = o.id AND n.version = o.v)
UNION ALL
SELECT o.id, o.name, o.city, 'update_preimage', o.v FROM o JOIN n ON n.id = o.id AND n.version = o.v
  WHERE n.name IS DISTINCT FROM o.name OR n.city IS DISTINCT FROM o.city
UNION ALL
SELECT n.id, n.name, n.city, 'update_postimage', n.version FROM o JOIN n ON n.id = o.id AND n.version = o.v
  WHERE n.name IS DISTINCT FROM o.name OR n.city IS DISTINCT FROM o.city
"""

CHANGE_FEED_READ_SQL = f"SELECT * FROM ({CHANGE_CAPTURE_SQL}) WHERE _commit_version >= 3"

APPLY_CHANGES_SQL = """
SELECT DISTINCT id, name, city FROM crm_snapshots
WHERE version = (SELECT max(version) FROM crm_snapshots)
"""

HISTORY_SQL = f"""
SELECT id, name, city, _commit_version AS valid_from,
       lead(_commit_version) OVER (PARTITION BY id ORDER BY _commit_version) AS valid_to,
       lead(_commit_version) OVER (PARTITION BY id ORDER BY _commit_version) IS NULL AS is_current
FROM ({CHANGE_CAPTURE_SQL}) WHERE _change_type IN ('insert', 'update_postimage')
"""

_V1 = "(SELECT DISTINCT id, name, city FROM crm_snapshots WHERE version = 1)"
_V2 = "(SELECT DISTINCT id, name, city FROM crm_snapshots WHERE version = 2)"

MERGE_UPDATE_SQL = f"""
SELECT t.id, t.name, CASE WHEN s.id IS NOT NULL AND t.city IS DISTINCT FROM s.city THEN s.city
                          ELSE t.city END AS city
FROM {_V1} t LEFT JOIN {_V2} s ON t.id = s.id
"""

MERGE_INSERT_SQL = f"""
SELECT * FROM {_V1}
UNION ALL
SELECT * FROM {_V2} s WHERE NOT EXISTS (SELECT 1 FROM {_V1} t WHERE t.id = s.id)
"""

MERGE_UPSERT_SQL = f"""
SELECT coalesce(t.id, s.id) AS id,
  CASE WHEN t.id IS NULL THEN s.name WHEN s.id IS NOT NULL AND (t.name IS DISTINCT FROM s.name OR
       t.city IS DISTINCT FROM s.city) THEN s.name ELSE t.name END AS name,
  CASE WHEN t.id IS NULL THEN s.city WHEN s.id IS NOT NULL AND (t.name IS DISTINCT FROM s.name OR
       t.city IS DISTINCT FROM s.city) THEN s.city ELSE t.city END AS city,
  CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NOT NULL AND (t.name IS DISTINCT FROM s.name OR
       t.city IS DISTINCT FROM s.city) THEN 'updated' ELSE 'unchanged' END AS action
FROM {_V1} t FULL OUTER JOIN {_V2} s ON t.id = s.id
"""

SCD1_SQL = """
WITH s AS (SELECT DISTINCT id, name, city, version FROM crm_snapshots),
f AS (SELECT id, min(version) AS first_v, max(version) AS last_v FROM s GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY f.first_v, f.id) AS BIGINT) AS crm_sk, f.id, s.name, s.city
FROM f JOIN s ON s.id = f.id AND s.version = f.last_v
"""

CHANGE_SUMMARY_SQL = f"""
SELECT _commit_version, _change_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM ({CHANGE_CAPTURE_SQL}) GROUP BY ALL
"""
