"""Stored type-2 dimensions whose closed versions are written once and never again.

The current version of every key lies in the table ``<name>``, which each load replaces. Versions
that a load closes are added to ``<name>_history`` as a partition of their own. A load joins the
staged rows to the current versions once and keeps what is new or changed; everything after that
works with these few rows, so what a load reads and writes does not grow with the history.

The history partition is written before the current table commits. Readers take only
partitions up to the newest committed load, and a load that is repeated after a failure
overwrites the partition it had begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tessera.functions.scalars import ts_literal
from tessera.operators.keys import number_rows
from tessera.operators.scd import Scd2Spec, check_as_of, detect_changes, dimension_stats, open_versions
from tessera.sources.sinks import path_exists
from tessera.sources.store import TableStore, shared_base

LOAD = "_load"


class StoredDimension:
    """The dimension ``name`` of a table store, laid out by ``spec``."""

    def __init__(self, store: TableStore, name: str, spec: Scd2Spec):
        self.store = store
        self.name = name
        self.spec = spec
        self.history = store.table_path(f"{name}_history")

    def _last_load(self) -> int:
        newest = self.store.latest(self.name)
        return int(newest.split("-", 1)[0]) if newest else 0

    def read(self) -> DataFrame:
        """All versions, current and closed."""
        current = self.store.read(self.name)
        if not path_exists(self.store.spark, self.history):
            return current
        closed = self.store.spark.read.schema(StructType([*current.schema.fields]).add(LOAD, LongType()))
        return current.unionByName(
            closed.parquet(self.history).where(F.col(LOAD) <= self._last_load()).select(*current.columns))

    def load(self, staged: DataFrame, as_of, tag: str, single_pass: bool = False) -> bool:
        """Apply one load of staged rows (one per key, with the hash column); False if ``tag`` was loaded before.

        With ``single_pass`` a changed key's version is only closed; the next one opens in the next load.
        """
        if self.store.has_tag(self.name, tag):
            return False
        spec, columns, keys = self.spec, self.spec.columns(), list(self.spec.keys)
        current, start, fresh = None, 0, staged
        if self.store.exists(self.name):
            last, start = dimension_stats(self.read(), spec)
            check_as_of(last, as_of)
            current = self.store.read(self.name)
            shared_base(self.store.spark)
            fresh = detect_changes(staged, current, spec).checkpoint()
        only_new = current is not None and single_pass
        opened = open_versions(fresh.where("change_kind = 'new'") if only_new else fresh, spec, as_of)
        if spec.surrogate:
            opened = number_rows(opened.drop(spec.surrogate), keys, spec.surrogate, start=start).select(*columns)
        if current is not None:
            changed = fresh.where("change_kind = 'changed'").select(*keys)
            partition = f"{self.history}/{LOAD}={self._last_load() + 1}"
            if not changed.isEmpty() or path_exists(self.store.spark, partition):
                closed = current.join(changed, keys, "left_semi").select(*columns).withColumns(
                    {spec.valid_to: ts_literal(as_of), spec.current: F.lit(False)})
                closed.write.mode("overwrite").parquet(partition)
            opened = current.join(changed, keys, "left_anti").select(*columns).unionByName(opened)
        self.store.replace(opened, self.name, tag=tag)
        return True
