"""Writers: typed empty tables, write-once bootstraps, overwrite and append, rule-checked
materialisation and JSON-lines output for batch or streaming frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.json_codec import json_object
from tessera.operators.quality import (DROP, FAIL, Rule, RuleViolation, expect_or_drop, expect_or_fail,
                                       observe_rules, observed_counts)
from tessera.sources.store import TableStore


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def create_table(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> None:
    """Create an empty, typed Parquet table in the catalog; does nothing if it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{where}")


def bootstrap_table(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` only if nothing is there yet; True if it was written."""
    if path_exists(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(path)
    return True


def materialize(df: DataFrame, store: TableStore, name: str, rules: Sequence[Rule] = (),
                dataset: str | None = None, tag: str | None = None) -> list[dict]:
    """Store ``df`` as the next version of ``name`` under its rules; returns per-rule counts.

    Rules are counted in the pass that writes the table, before any row is
    dropped. A fail rule is an assertion inside the write, checked on every
    row before the drop rules: a violation aborts the job before the new
    version commits, and :class:`RuleViolation` names the rule. Rows
    breaking a drop rule are not stored.
    """
    rules = list(rules)
    observed, obs = observe_rules(df, rules) if rules else (df, None)
    fail_rules = [r for r in rules if r.action == FAIL]
    checked = expect_or_fail(observed, fail_rules) if fail_rules else observed
    kept = expect_or_drop(checked, [r for r in rules if r.action == DROP])
    try:
        store.replace(kept, name, tag=tag)
    except Exception as exc:
        broken = [r.name for r in fail_rules if f"rule {r.name} failed" in str(exc)]
        if broken:
            raise RuleViolation(broken[0], -1) from exc
        raise
    return observed_counts(obs, rules, dataset or name) if obs is not None else []


def write_json_lines(df: DataFrame, schema: StructType, path: str, checkpoint: str | None = None,
                     available_now: bool = True, compression: str = "none") -> StreamingQuery | None:
    """Write one compact JSON object per row (fields of ``schema``, nulls written) as text lines.

    A streaming frame needs ``checkpoint`` and returns its query. Readers open files of any
    ``compression`` alike; one task reads a whole gzip file.
    """
    lines = df.select(json_object(schema).alias("value"))
    if not df.isStreaming:
        lines.write.mode("errorifexists").text(path, compression=compression)
        return None
    writer = (lines.writeStream.format("text").option("checkpointLocation", checkpoint)
              .option("compression", compression))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)
