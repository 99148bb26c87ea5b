"""Merges of a source into a target, returning the target's next state.

These are the row semantics of ``MERGE INTO`` on plain Parquet: a join on
the match keys plus per-column ``when`` expressions, written out as a new
table version. Conditions and values are ``Column`` expressions over the
aliases ``t`` (target, as it was before the merge) and ``s`` (source); SQL
strings are accepted too. Null keys never match. A target row may be updated
by at most one source row; :func:`assert_unique` checks that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def _match(on: Sequence[str]) -> Column:
    cond = None
    for k in on:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    return cond


def assert_unique(df: DataFrame, keys: Sequence[str], label: str = "source") -> None:
    """Raise if two rows of ``df`` share the non-null key ``keys``."""
    non_null = df
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    dup = non_null.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{label} has more than one row for key {dict(dup[0].asDict())}")


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[str],
                 condition: Column | str | None, set_values: Mapping[str, Column | str],
                 check_unique: bool = True) -> DataFrame:
    """Update matched target rows that meet ``condition``; all other rows unchanged."""
    if check_unique:
        assert_unique(source, on)
    s = source.withColumn("_matched", F.lit(True)).alias("s")
    joined = target.alias("t").join(s, _match(on), "left")
    hit = F.coalesce(F.col("s._matched"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(_expr(condition), F.lit(False))
    cols = []
    for c in target.columns:
        if c in set_values:
            cols.append(F.when(hit, _expr(set_values[c])).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


def merge_insert(target: DataFrame, source: DataFrame, on: Sequence[str],
                 values: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Insert source rows with no matching target row; unlisted columns are null."""
    s = source.alias("s")
    fresh = s.join(target.alias("t"), _match(on), "left_anti")
    if values is None:
        values = {c: F.col(f"s.{c}") for c in target.columns if c in source.columns}
    inserted = fresh.select(*[_expr(v).alias(k) for k, v in values.items()])
    return target.unionByName(inserted, allowMissingColumns=True).select(*target.columns)


def merge_upsert(target: DataFrame, source: DataFrame, on: Sequence[str],
                 condition: Column | str | None, set_values: Mapping[str, Column | str],
                 values: Mapping[str, Column | str] | None = None,
                 action_column: str | None = None, check_unique: bool = True) -> DataFrame:
    """Update matched rows meeting ``condition`` and insert unmatched source rows, in one pass.

    A source row updates or inserts, never both; target rows without a
    source row are kept. With ``action_column`` each row says whether it was
    ``updated``, ``inserted`` or left ``unchanged``.
    """
    if check_unique:
        assert_unique(source, on)
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    joined = t.join(s, _match(on), "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    updated = in_t & in_s
    if condition is not None:
        updated = updated & F.coalesce(_expr(condition), F.lit(False))
    inserted = ~in_t & in_s
    if values is None:
        values = {c: F.col(f"s.{c}") for c in target.columns if c in source.columns}
    cols = []
    for c in target.columns:
        keep = F.col(f"t.{c}")
        out = F.when(updated, _expr(set_values[c])) if c in set_values else None
        ins = _expr(values[c]) if c in values else F.lit(None)
        expr = (out.when(inserted, ins) if out is not None else F.when(inserted, ins)).otherwise(keep)
        cols.append(expr.cast(target.schema[c].dataType).alias(c))
    if action_column:
        cols.append(F.when(updated, "updated").when(inserted, "inserted")
                    .otherwise("unchanged").alias(action_column))
    return joined.select(*cols)
