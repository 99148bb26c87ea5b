"""Type-2 and type-1 slowly changing dimensions.

A load compares staged rows (one per business key, with a change hash) to
the current versions of the dimension:

* a key with no current version opens one;
* a key whose hash differs closes its current version at ``as_of`` and
  opens the next one, in the same write (``single_pass=True`` only closes,
  so the successor opens on the next run);
* an equal hash, or a key absent from staging, changes nothing.

Closed history is carried through unchanged; only the current versions are
joined to the staging (one shuffle on the business key, which is unique on
both sides, so no key is hot). Intervals are half-open ``[from, to)`` and
both ends of a change use the one ``as_of`` value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import epoch_micros, ts_literal
from tessera.operators.keys import max_key, number_rows


@dataclass(frozen=True)
class Scd2Spec:
    """Column layout of a type-2 dimension."""

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    hash_col: str = "row_hash"
    valid_from: str = "effective_from"
    valid_to: str = "end_date"
    current: str = "is_current"
    surrogate: str | None = None
    ingestion: str | None = None
    column_order: tuple[str, ...] = field(default=())

    def columns(self) -> list[str]:
        if self.column_order:
            return list(self.column_order)
        cols = ([self.surrogate] if self.surrogate else []) + list(self.keys) + list(self.attributes)
        cols += [self.hash_col, self.current, self.valid_from, self.valid_to]
        return cols + ([self.ingestion] if self.ingestion else [])


def _output_types(staged: DataFrame, spec: Scd2Spec) -> dict[str, T.DataType]:
    types = {c: staged.schema[c].dataType for c in (*spec.keys, *spec.attributes)}
    types[spec.hash_col] = T.StringType()
    types[spec.current] = T.BooleanType()
    types[spec.valid_from] = T.TimestampType()
    types[spec.valid_to] = T.TimestampType()
    if spec.surrogate:
        types[spec.surrogate] = T.LongType()
    if spec.ingestion:
        types[spec.ingestion] = T.TimestampType()
    return types


def open_versions(staged: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """Stamp staged rows as new current versions (the first load of a dimension)."""
    types = _output_types(staged, spec)
    stamp = {
        spec.current: F.lit(True),
        spec.valid_from: ts_literal(as_of),
        spec.valid_to: F.lit(None),
    }
    if spec.surrogate:
        stamp[spec.surrogate] = F.lit(None)
    if spec.ingestion:
        stamp[spec.ingestion] = ts_literal(as_of)
    cols = [(stamp[c] if c in stamp else F.col(c)).cast(types[c]).alias(c) for c in spec.columns()]
    return staged.select(*cols)


def current_rows(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """The open version of every key."""
    return dim.where(F.coalesce(F.col(spec.current), F.lit(False)))


def rows_as_of(dim: DataFrame, spec: Scd2Spec, instant) -> DataFrame:
    """The version of every key that was valid at ``instant`` (half-open intervals)."""
    t = ts_literal(instant)
    return dim.where((F.col(spec.valid_from) <= t)
                     & (F.col(spec.valid_to).isNull() | (t < F.col(spec.valid_to))))


def detect_changes(staged: DataFrame, dim: DataFrame, spec: Scd2Spec,
                   kind_column: str = "change_kind") -> DataFrame:
    """Staged rows that are new keys (``new``) or differ from the current version (``changed``)."""
    cur = current_rows(dim, spec).select(*spec.keys, F.col(spec.hash_col).alias("_cur_hash"))
    joined = staged.join(cur, list(spec.keys), "left")
    kind = (F.when(F.col("_cur_hash").isNull(), F.lit("new"))
            .when(~F.col("_cur_hash").eqNullSafe(F.col(spec.hash_col)), F.lit("changed")))
    return (joined.withColumn(kind_column, kind).where(F.col(kind_column).isNotNull())
            .select(*staged.columns, kind_column))


def scd2_apply(dim: DataFrame | None, staged: DataFrame, spec: Scd2Spec, as_of,
               single_pass: bool = False) -> DataFrame:
    """Next state of the dimension after one load; new versions have a null surrogate key.

    ``staged`` must hold at most one row per business key, with the hash column.
    """
    if dim is None:
        return open_versions(staged, spec, as_of)
    types = _output_types(staged, spec)
    cols = spec.columns()
    history = dim.where(~F.coalesce(F.col(spec.current), F.lit(False))).select(*cols)
    cur = current_rows(dim, spec).withColumn("_c", F.lit(True)).alias("c")
    stg = (staged.select(*spec.keys, *spec.attributes, spec.hash_col)
           .withColumn("_s", F.lit(True)).alias("s"))
    joined = cur.join(stg, list(spec.keys), "full_outer")
    in_c = F.coalesce(F.col("c._c"), F.lit(False))
    in_s = F.coalesce(F.col("s._s"), F.lit(False))
    differs = in_c & in_s & ~F.col(f"c.{spec.hash_col}").eqNullSafe(F.col(f"s.{spec.hash_col}"))
    opens = (in_s & ~in_c) | (differs if not single_pass else F.lit(False))
    t = ts_literal(as_of)

    def from_current(c: str) -> Column:
        if c in spec.keys:
            v = F.col(c)
        elif c == spec.valid_to:
            v = F.when(differs, t).otherwise(F.col(f"c.{c}"))
        elif c == spec.current:
            v = F.when(differs, F.lit(False)).otherwise(F.col(f"c.{c}"))
        else:
            v = F.col(f"c.{c}")
        return v.cast(types[c]).alias(c)

    def from_staged(c: str) -> Column:
        if c in spec.keys:
            v = F.col(c)
        elif c in (spec.valid_from, spec.ingestion):
            v = t
        elif c == spec.valid_to or c == spec.surrogate:
            v = F.lit(None)
        elif c == spec.current:
            v = F.lit(True)
        else:
            v = F.col(f"s.{c}")
        return v.cast(types[c]).alias(c)

    kept = F.when(in_c, F.struct(*[from_current(c) for c in cols]))
    opened = F.when(opens, F.struct(*[from_staged(c) for c in cols]))
    rows = joined.select(F.inline(F.filter(F.array(kept, opened), lambda x: x.isNotNull())))
    return history.unionByName(rows.select(*cols))


def assign_version_keys(dim: DataFrame, spec: Scd2Spec, start: int) -> DataFrame:
    """Give versions without a surrogate key the next keys, in business-key order."""
    if not spec.surrogate:
        return dim
    keyed = dim.where(F.col(spec.surrogate).isNotNull())
    fresh = dim.where(F.col(spec.surrogate).isNull()).drop(spec.surrogate)
    numbered = number_rows(fresh, list(spec.keys), spec.surrogate, start=start)
    return keyed.unionByName(numbered.select(*dim.columns))


def dimension_stats(dim: DataFrame, spec: Scd2Spec) -> tuple[int | None, int]:
    """Latest interval boundary (epoch microseconds) and largest surrogate key, in one pass."""
    latest = F.max(F.unix_micros(F.greatest(F.col(spec.valid_from), F.col(spec.valid_to))))
    top = F.max(F.col(spec.surrogate)) if spec.surrogate else F.lit(0)
    last, biggest = dim.agg(latest, top).first()
    return last, int(biggest or 0)


def scd2_load(dim: DataFrame | None, staged: DataFrame, spec: Scd2Spec, as_of,
              single_pass: bool = False, check_time: bool = True) -> DataFrame:
    """One full load: check the load time, apply it and number the new versions.

    A load whose ``as_of`` is not later than every recorded change is rejected.
    """
    start = 0
    if dim is not None:
        last, start = dimension_stats(dim, spec)
        if check_time:
            check_as_of(last, as_of)
    nxt = scd2_apply(dim, staged, spec, as_of, single_pass=single_pass)
    return assign_version_keys(nxt, spec, start)


def check_as_of(last_micros: int | None, as_of) -> None:
    """Reject a load whose ``as_of`` is not later than the last recorded change."""
    if last_micros is not None and epoch_micros(as_of) <= last_micros:
        raise ValueError(f"load time {as_of} is not later than the last recorded change")


def versions_by_record_time(records: DataFrame, spec: Scd2Spec, record_time: str) -> DataFrame:
    """The whole history of every key from all its records, wherever they were delivered.

    ``records`` holds at most one row per key and ``record_time``, with the hash column. Records follow
    each other by that time, a null one first. A record opens a version where its hash differs from the
    record before it and is valid until the next version opens, so a late record splits
    the interval it belongs to.
    """
    types = _output_types(records, spec)
    by_time = Window.partitionBy(*spec.keys).orderBy(F.col(record_time).asc_nulls_first())
    opens = F.row_number().over(by_time) == 1
    opens = opens | ~F.col(spec.hash_col).eqNullSafe(F.lag(spec.hash_col).over(by_time))
    opened = records.withColumn("_opens", opens).where("_opens")
    stamp = {spec.valid_from: F.col(record_time), spec.valid_to: F.lead(record_time).over(by_time),
             spec.current: F.lead(F.lit(True)).over(by_time).isNull()}
    return opened.select(*[stamp.get(c, F.col(c)).cast(types[c]).alias(c) for c in spec.columns()])


def integrity_report(dim: DataFrame, spec: Scd2Spec, key: str | None = None) -> DataFrame:
    """Keys whose versions break the type-2 invariants, one row per (key, problem).

    Problems: ``no_current``, ``many_current``, ``current_closed`` (a current
    row with an end, or a closed row without one), ``overlap`` (intervals that
    intersect) and ``gap`` (an end that is not the next version's start).
    Per-key windows are bounded by the number of loads, so no key is hot.
    """
    key = key or spec.keys[0]
    vf, vt, cur = F.col(spec.valid_from), F.col(spec.valid_to), F.coalesce(F.col(spec.current), F.lit(False))
    w = Window.partitionBy(key).orderBy(vf.asc_nulls_first(), vt.asc_nulls_last())
    prev_max_end = F.max(F.coalesce(vt, F.timestamp_micros(F.lit(2**62)))).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = dim.select(
        key,
        cur.alias("_cur"),
        ((cur & vt.isNotNull()) | (~cur & vt.isNull())).alias("_closed_bad"),
        (prev_max_end.isNotNull() & (vf < prev_max_end)).alias("_overlap"),
        (F.lead(vf).over(w).isNotNull() & ~vt.eqNullSafe(F.lead(vf).over(w))).alias("_gap"),
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_cur").alias("_n_current"),
        F.max("_closed_bad").alias("current_closed"),
        F.max("_overlap").alias("overlap"),
        F.max("_gap").alias("gap"),
    )
    problems = F.array(
        F.when(F.col("_n_current") == 0, F.lit("no_current")),
        F.when(F.col("_n_current") > 1, F.lit("many_current")),
        F.when(F.col("current_closed"), F.lit("current_closed")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("gap"), F.lit("gap")),
    )
    return (per_key.select(key, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
                           F.col("versions").cast("bigint").alias("versions")))


def scd1_apply(dim: DataFrame | None, source: DataFrame, keys: Sequence[str],
               attributes: Sequence[str], surrogate: str) -> DataFrame:
    """Type-1 load: overwrite changed attributes, add new keys with the next surrogate keys.

    Keys absent from the source stay as they are. New keys are numbered in
    ascending key order after the largest existing surrogate key.
    """
    from tessera.operators.merge import merge_upsert
    src = source.select(*keys, *attributes)
    if dim is None:
        return number_rows(src, list(keys), surrogate).select(surrogate, *keys, *attributes)
    start = max_key(dim, surrogate)
    changed = None
    for a in attributes:
        c = ~F.col(f"t.{a}").eqNullSafe(F.col(f"s.{a}"))
        changed = c if changed is None else changed | c
    merged = merge_upsert(dim, src, list(keys), changed,
                          {a: F.col(f"s.{a}") for a in attributes})
    return assign_version_keys(merged, Scd2Spec(tuple(keys), tuple(attributes), surrogate=surrogate),
                               start).select(surrogate, *keys, *attributes)
