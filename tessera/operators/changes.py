"""Change capture between table snapshots, and the change rows put back to use.

``capture_changes`` diffs every snapshot against the one before it in a
single pass: each row is also shifted to the version that follows its own,
and one full outer join on (key, version) pairs old and new state for all
versions at once, instead of one join per pair of snapshots run from the
driver. The change rows carry ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``) and
``_commit_version``, and are stored partitioned by version so that a read
from a starting version prunes the older partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
INSERT, PRE, POST, DELETE = "insert", "update_preimage", "update_postimage", "delete"


def snapshot_versions(snapshots: DataFrame, version_col: str) -> list[int]:
    """The distinct snapshot versions, ascending (one value per snapshot taken)."""
    return sorted(r[0] for r in snapshots.select(version_col).distinct().collect())


def capture_changes(snapshots: DataFrame, keys: Sequence[str], values: Sequence[str],
                    version_col: str = "version", versions: Sequence[int] | None = None) -> DataFrame:
    """Change rows of every snapshot relative to the previous one (the first vs. empty).

    A snapshot is the set of distinct rows of its version. Values are compared
    null-safely; unchanged keys produce nothing.
    """
    keys, values = list(keys), list(values)
    snap = snapshots.select(version_col, *keys, *values).distinct()
    versions = list(versions) if versions is not None else snapshot_versions(snapshots, version_col)
    if not versions:
        return snap.select(*keys, *values, F.lit(None).cast("string").alias(CHANGE_TYPE),
                           F.col(version_col).cast("bigint").alias(COMMIT_VERSION)).limit(0)
    following = F.create_map(*[x for a, b in zip(versions, versions[1:]) for x in (F.lit(a), F.lit(b))]) \
        if len(versions) > 1 else None
    new = snap.select(*keys, *[F.col(v).alias(f"n_{v}") for v in values],
                      F.col(version_col).alias("_v"), F.lit(True).alias("_n"))
    old_v = F.element_at(following, F.col(version_col)) if following is not None else F.lit(None)
    old = (snap.select(*keys, *[F.col(v).alias(f"o_{v}") for v in values], old_v.alias("_v"),
                       F.lit(True).alias("_o"))
           .where(F.col("_v").isNotNull()))
    joined = new.join(old, [*keys, "_v"], "full_outer")
    in_n = F.coalesce(F.col("_n"), F.lit(False))
    in_o = F.coalesce(F.col("_o"), F.lit(False))
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"n_{v}").eqNullSafe(F.col(f"o_{v}"))

    def row(prefix: str, kind: str) -> list:
        return [F.col(k) for k in keys] + [F.col(f"{prefix}_{v}").alias(v) for v in values] + [
            F.lit(kind).alias(CHANGE_TYPE), F.col("_v").cast("bigint").alias(COMMIT_VERSION)]

    options = F.array(
        F.when(in_n & ~in_o, F.struct(*row("n", INSERT))),
        F.when(in_o & ~in_n, F.struct(*row("o", DELETE))),
        F.when(in_n & in_o & differs, F.struct(*row("o", PRE))),
        F.when(in_n & in_o & differs, F.struct(*row("n", POST))),
    )
    return joined.select(F.inline(F.filter(options, lambda x: x.isNotNull())))


def write_change_table(changes: DataFrame, path: str) -> None:
    """Store change rows partitioned by commit version."""
    changes.write.mode("errorifexists").partitionBy(COMMIT_VERSION).parquet(path)


def change_feed_scan(spark: SparkSession, path: str, schema: str, starting_version: int | None = None,
                     ending_version: int | None = None) -> DataFrame:
    """Stored change rows from ``starting_version`` onward, inclusive; older partitions are not read.

    A change table without rows has no files to tell its columns, so readers name them in ``schema``.
    """
    df = spark.read.schema(schema).parquet(path)
    if starting_version is not None:
        df = df.where(F.col(COMMIT_VERSION) >= starting_version)
    if ending_version is not None:
        df = df.where(F.col(COMMIT_VERSION) <= ending_version)
    return df


def _type_rank() -> F.Column:
    return (F.when(F.col(CHANGE_TYPE) == DELETE, 3).when(F.col(CHANGE_TYPE) == POST, 2)
            .when(F.col(CHANGE_TYPE) == INSERT, 1).otherwise(0))


def apply_changes(base: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str],
                  after_version: int) -> DataFrame:
    """Table after applying, in version order, the change rows newer than ``after_version`` to ``base``.

    Inserts and post-images carry the whole row, so the state of a key is its
    last change: one aggregation per key instead of a loop over versions.
    """
    keys, values = list(keys), list(values)
    start = base.select(*keys, *values, F.lit(after_version).cast("bigint").alias(COMMIT_VERSION),
                        F.lit(INSERT).alias(CHANGE_TYPE))
    later = (changes.where((F.col(COMMIT_VERSION) > after_version) & (F.col(CHANGE_TYPE) != PRE))
             .select(*keys, *values, COMMIT_VERSION, CHANGE_TYPE))
    both = start.unionByName(later).withColumn("_rank", _type_rank())
    packed = F.struct(F.col(COMMIT_VERSION), F.col("_rank"), F.struct(*values, CHANGE_TYPE).alias("_row"))
    last = both.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return (last.where(F.col(f"_last._row.{CHANGE_TYPE}") != DELETE)
            .select(*keys, *[F.col(f"_last._row.{v}").alias(v) for v in values]))


def history_from_changes(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Type-2 history: each insert or post-image opens a version and closes the previous one.

    Deletes close nothing. A key has at most one row per version, so the
    per-key window is bounded by the number of versions.
    """
    keys, values = list(keys), list(values)
    opens = changes.where(F.col(CHANGE_TYPE).isin(INSERT, POST))
    w = Window.partitionBy(*keys).orderBy(COMMIT_VERSION)
    nxt = F.lead(COMMIT_VERSION).over(w)
    return opens.select(*keys, *values, F.col(COMMIT_VERSION).alias("valid_from"),
                        nxt.alias("valid_to"), nxt.isNull().alias("is_current"))
