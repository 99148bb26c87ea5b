"""Patient and department dimensions and admission facts from a change feed.

The feed holds one row per admission per commit: inserts, update pre- and
post-images and deletes, with ``_commit_version``. A load reads a version
range and reduces it to the *net* state of each admission (last change per
patient and admission time; pre-images ignored; deleted admissions
dropped), then

* stages each patient's latest admission, hashes gender and age exactly and
  applies a type-2 load to ``dim_patient`` (identity keys in patient order);
* adds unseen (department, hospital) pairs to ``dim_department`` with the
  next keys;
* appends admission facts with the current patient key, the department key,
  length of stay and load time, skipping facts whose (patient, admission
  time) is already stored.

Every step of a run is tagged with the run's version range and load time,
so a rerun after a failure skips the steps that committed and repeats the
rest; the fact append is idempotent by its grain. Optionally the run then
rewrites ``dim_patient`` clustered on patient_id and ``fact_admission`` on
patient_sk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import row_hash_exact
from tessera.functions.scalars import duration_hours, ts_literal, utc_date
from tessera.operators.dimensions import StoredDimension
from tessera.operators.facts import append_new_facts, lookup_composite_key, lookup_current_key
from tessera.operators.keys import max_key, number_rows
from tessera.operators.layout import zorder_rewrite
from tessera.operators.relational import latest_per_key
from tessera.operators.scd import Scd2Spec, current_rows, scd2_load
from tessera.plans.common import run_store
from tessera.sources.store import TableStore
from tessera.sources.tables import read_table

ADMISSION_COLUMNS = ["patient_id", "gender", "age", "department", "hospital_id",
                     "admission_time", "discharge_time"]
FACT_COLUMNS = ADMISSION_COLUMNS + ["patient_sk", "department_sk", "length_of_stay_hours", "event_time"]
FACT_GRAIN = ["patient_id", "admission_time"]

PATIENT_SPEC = Scd2Spec(
    keys=("patient_id",), attributes=("gender", "age"), valid_from="effective_from",
    valid_to="effective_to", surrogate="surrogate_key",
    column_order=("surrogate_key", "patient_id", "gender", "age", "row_hash", "effective_from",
                  "effective_to", "is_current"))

# Precedence of change types committed in the same version: a delete wins over
# an update post-image, which wins over an insert.
CHANGE_RANK = {"delete": 3, "update_postimage": 2, "insert": 1}


def utc_midnight(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


# -- operators ---------------------------------------------------------------

def feed_range(feed: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Change rows with ``first <= _commit_version <= last`` (pushed to the scan)."""
    if first is not None:
        feed = feed.where(F.col("_commit_version") >= first)
    if last is not None:
        feed = feed.where(F.col("_commit_version") <= last)
    return feed


def net_changes(feed: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Net state of each admission in a version range; deleted admissions are dropped."""
    rank = F.lit(0)
    for kind, value in CHANGE_RANK.items():
        rank = F.when(F.col("_change_type") == kind, F.lit(value)).otherwise(rank)
    rows = (feed_range(feed, first, last).where(F.col("_change_type") != "update_preimage")
            .select(*ADMISSION_COLUMNS, "_commit_version", "_change_type", rank.alias("_rank")))
    last_change = latest_per_key(rows, FACT_GRAIN, [
        "_commit_version", "_rank", "discharge_time", "department", "gender", "age", "hospital_id"])
    return (last_change.where(F.col("_change_type") != "delete")
            .select(*ADMISSION_COLUMNS, "_commit_version"))


def latest_admission(net: DataFrame) -> DataFrame:
    """Each patient's admission with the greatest admission time."""
    return latest_per_key(net, ["patient_id"], ["admission_time"])


def patient_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("row_hash", row_hash_exact(["gender", "age"]))


def stage_patients(net: DataFrame) -> DataFrame:
    return patient_hash(latest_admission(net)).select("patient_id", "gender", "age", "row_hash")


def scd2_from_changes(dim: DataFrame | None, changes: DataFrame, as_of, first: int | None = None,
                      last: int | None = None) -> DataFrame:
    """Next patient dimension from a range of change rows: net changes, latest admission, load."""
    return scd2_load(dim, stage_patients(net_changes(changes, first, last)), PATIENT_SPEC, as_of)


def department_pairs(net: DataFrame) -> DataFrame:
    return net.select("department", "hospital_id").distinct()


def add_departments(dim: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """Dimension plus pairs not yet present (null-safe), numbered after the largest key."""
    if dim is None:
        return number_rows(pairs, ["department", "hospital_id"], "department_sk").select(
            "department_sk", "department", "hospital_id")
    known = dim.select("department", "hospital_id")
    cond = (pairs["department"].eqNullSafe(known["department"])
            & pairs["hospital_id"].eqNullSafe(known["hospital_id"]))
    unseen = pairs.join(known, cond, "left_anti")
    numbered = number_rows(unseen, ["department", "hospital_id"], "department_sk",
                           start=max_key(dim, "department_sk"))
    return dim.unionByName(numbered.select("department_sk", "department", "hospital_id"))


def build_facts(rows: DataFrame, patients: DataFrame, departments: DataFrame, as_of) -> DataFrame:
    """Admissions with current patient key, department key, length of stay and load time."""
    current = current_rows(patients, PATIENT_SPEC)
    out = lookup_current_key(rows.select(*ADMISSION_COLUMNS), current, ["patient_id"],
                             "surrogate_key", "patient_sk")
    out = lookup_composite_key(out, departments, ["department", "hospital_id"], "department_sk")
    return (out.withColumn("length_of_stay_hours", duration_hours("admission_time", "discharge_time"))
            .withColumn("event_time", ts_literal(as_of))
            .select(*FACT_COLUMNS))


# -- jobs ----------------------------------------------------------------------

@dataclass(frozen=True)
class FeedLoad:
    first: int
    last: int
    as_of: datetime

    @property
    def tag(self) -> str:
        return f"v{self.first:06d}-{self.last:06d}-{self.as_of:%Y%m%dT%H%M%S}"


def patient_dimension(store: TableStore) -> StoredDimension:
    """The stored patient dimension; its table ``dim_patient`` alone has the current versions."""
    return StoredDimension(store, "dim_patient", PATIENT_SPEC)


def load_patients(store: TableStore, net: DataFrame, load: FeedLoad) -> None:
    patient_dimension(store).load(stage_patients(net), load.as_of, load.tag)


def load_departments(store: TableStore, net: DataFrame, load: FeedLoad) -> None:
    if store.has_tag("dim_department", load.tag):
        return
    dim = store.read("dim_department") if store.exists("dim_department") else None
    store.replace(add_departments(dim, department_pairs(net)), "dim_department", tag=load.tag)


def run_admissions(store: TableStore, feed: DataFrame, load: FeedLoad, all_admissions: bool = False,
                   cluster: bool = False) -> DataFrame:
    """One run: read the version range once, update both dimensions, append new facts.

    The range is held in executor memory (spilling to disk) for the run; if
    an executor is lost, its part is recomputed from the immutable feed.

    Safe to rerun after a failure: committed steps are skipped and the fact
    append skips stored grains. With ``cluster`` the patient dimension is
    rewritten clustered on patient_id and the facts on patient_sk.
    """
    changes = feed_range(feed, load.first, load.last).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        net = net_changes(changes)
        load_patients(store, net, load)
        load_departments(store, net, load)
        rows = net if all_admissions else latest_admission(net)
        candidates = build_facts(rows, store.read("dim_patient"), store.read("dim_department"), load.as_of)
        append_new_facts(store, "fact_admission", candidates, FACT_GRAIN)
    finally:
        changes.unpersist()
    if cluster:
        ctag = f"{load.tag}-clustered"
        if not store.has_tag("dim_patient", ctag):
            zorder_rewrite(store, "dim_patient", ["patient_id"], store.files_for("dim_patient"), tag=ctag)
        if not store.has_tag("fact_admission", ctag):
            zorder_rewrite(store, "fact_admission", ["patient_sk"], store.files_for("fact_admission"), tag=ctag)
    return store.read("fact_admission")


def last_loaded_version(store: TableStore) -> int | None:
    """Last feed version recorded by a committed patient-dimension load."""
    tags = [v.split("-", 1)[-1] for v in store.versions("dim_patient")]
    ends = [int(t.split("-")[1]) for t in tags if t.startswith("v") and t.count("-") >= 2]
    return max(ends) if ends else None


def load_patients_in_batches(store: TableStore, feed: DataFrame, batch_size: int, first_as_of: datetime,
                             step: timedelta = timedelta(days=1), max_batches: int | None = None) -> DataFrame:
    """Keep the patient dimension current by loading the feed in fixed-size version batches.

    Each batch starts after the last version that a committed load read and
    covers at most ``batch_size`` versions, the last one as many as the feed has
    by then. The n-th batch runs at ``first_as_of + n*step``. So a stopped job
    resumes where it was, versions that arrive later are never skipped, and a
    further run with nothing new loads nothing.
    """
    top = feed.agg(F.max("_commit_version")).first()[0]
    done = last_loaded_version(store)
    first = 0 if done is None else done + 1
    earlier, ran = len(store.versions("dim_patient")), 0
    while top is not None and first <= top and (max_batches is None or ran < max_batches):
        load = FeedLoad(first, min(first + batch_size - 1, top), first_as_of + (earlier + ran) * step)
        load_patients(store, net_changes(feed, load.first, load.last), load)
        first = load.last + 1
        ran += 1
    if not store.exists("dim_patient"):  # the feed has no changes yet
        return scd2_from_changes(None, feed, first_as_of)
    return patient_dimension(store).read()


# -- queries over a folder of tables ---------------------------------------------

TWO_LOADS = [FeedLoad(0, 59, utc_midnight(2026, 1, 1)), FeedLoad(60, 119, utc_midnight(2026, 1, 2))]
THREE_RUNS = TWO_LOADS + [FeedLoad(60, 119, utc_midnight(2026, 1, 3))]


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patient_feed")


def patient_feed_net_changes(spark: SparkSession, root: str) -> DataFrame:
    return net_changes(_feed(spark, root))


def patient_latest_admission(spark: SparkSession, root: str) -> DataFrame:
    return latest_admission(net_changes(_feed(spark, root)))


def patient_hash_exact(spark: SparkSession, root: str) -> DataFrame:
    return patient_hash(net_changes(_feed(spark, root))).select("patient_id", "admission_time", "row_hash")


def patient_dim_scd2(spark: SparkSession, root: str) -> DataFrame:
    store, feed = run_store(spark, "admissions"), _feed(spark, root)
    for load in TWO_LOADS:
        load_patients(store, net_changes(feed, load.first, load.last), load)
    return patient_dimension(store).read()


def patient_dim_incremental_versions(spark: SparkSession, root: str) -> DataFrame:
    return load_patients_in_batches(run_store(spark, "admissions"), _feed(spark, root), 20,
                                    utc_midnight(2026, 1, 1))


def department_dim(spark: SparkSession, root: str) -> DataFrame:
    store, feed = run_store(spark, "admissions"), _feed(spark, root)
    for load in TWO_LOADS:
        load_departments(store, net_changes(feed, load.first, load.last), load)
    return store.read("dim_department")


def _single_load_facts(spark: SparkSession, root: str, all_admissions: bool, last: int = 119) -> DataFrame:
    store = run_store(spark, "admissions")
    return run_admissions(store, _feed(spark, root), FeedLoad(0, last, utc_midnight(2026, 1, 1)),
                          all_admissions=all_admissions)


def admission_fact_build(spark: SparkSession, root: str) -> DataFrame:
    return _single_load_facts(spark, root, all_admissions=False)


def admission_fact_all(spark: SparkSession, root: str) -> DataFrame:
    return _single_load_facts(spark, root, all_admissions=True)


def _three_runs(spark: SparkSession, root: str, cluster: bool, runs: Sequence[FeedLoad] = THREE_RUNS) -> DataFrame:
    store, feed = run_store(spark, "admissions"), _feed(spark, root)
    for load in runs:
        run_admissions(store, feed, load, cluster=cluster)
    return store.read("fact_admission")


def admission_fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    return _three_runs(spark, root, cluster=False)


def admissions_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _three_runs(spark, root, cluster=True)


def stay_by_department(facts: DataFrame) -> DataFrame:
    """Admissions, open admissions and mean / longest stay in hours per department and hospital."""
    return (facts.groupBy("department_sk", "department", "hospital_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("admissions"),
                 F.count_if(F.col("discharge_time").isNull()).cast("bigint").alias("open_admissions"),
                 F.avg("length_of_stay_hours").alias("mean_stay_hours"),
                 F.max("length_of_stay_hours").alias("max_stay_hours")))


def readmissions(net: DataFrame, within_days: int = 30) -> DataFrame:
    """Per department and UTC month of admission: admissions, and readmissions, that is admissions
    starting within ``within_days`` after the same patient's previous discharge.

    The previous admission comes from a window per patient; a patient's
    admissions are few, so no window partition is hot.
    """
    w = Window.partitionBy("patient_id").orderBy("admission_time")
    prev_discharge = F.lag("discharge_time").over(w)
    gap = F.unix_micros("admission_time") - F.unix_micros(prev_discharge)
    flagged = net.select("department", utc_date("admission_time").alias("_day"),
                         (gap.isNotNull() & (gap >= 0) & (gap <= F.lit(within_days * 86_400_000_000)))
                         .alias("_readmit"))
    month = F.trunc("_day", "month").alias("month")
    return (flagged.groupBy("department", month)
            .agg(F.count(F.lit(1)).cast("bigint").alias("admissions"),
                 F.count_if("_readmit").cast("bigint").alias("readmissions"))
            .withColumn("readmission_rate", (F.col("readmissions") / F.col("admissions")).cast("double")))


def patient_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Readmissions within 30 days per department and month, over the net admissions of the whole feed."""
    return readmissions(net_changes(_feed(spark, root)))


def admission_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay per department over the facts of every net admission."""
    last = _feed(spark, root).agg(F.max("_commit_version")).first()[0]
    return stay_by_department(_single_load_facts(spark, root, all_admissions=True, last=last or 0))


def daily_census(net: DataFrame) -> DataFrame:
    """Patients admitted, discharged and in house at the end of each day, per department and hospital.

    Only days with an admission or a discharge have a row. Admissions discharged before they
    began are left out. The running total sees one row per day of a department in a hospital.
    """
    valid = net.where("discharge_time IS NULL OR discharge_time >= admission_time")
    move = lambda time, came, left: F.struct(
        utc_date(time).alias("date"), F.lit(came).alias("came"), F.lit(left).alias("left"))
    moves = valid.select("department", "hospital_id", F.inline(F.array(
        move("admission_time", 1, 0), move("discharge_time", 0, 1)))).where("date IS NOT NULL")
    so_far = Window.partitionBy("department", "hospital_id").orderBy("date")
    return (moves.groupBy("department", "hospital_id", "date")
            .agg(F.sum("came").alias("admitted"), F.sum("left").alias("discharged"))
            .withColumn("in_house", F.sum(F.col("admitted") - F.col("discharged")).over(so_far)))


def hospital_daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Daily census over the net admissions of the whole feed, for bed planning."""
    return daily_census(net_changes(_feed(spark, root)))


# -- reference SQL (DuckDB) --------------------------------------------------------

NET_CHANGES_SQL = """
SELECT patient_id, gender, age, department, hospital_id, admission_time, discharge_time, _commit_version
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, admission_time ORDER BY
    _commit_version DESC,
    CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END DESC,
    discharge_time DESC NULLS LAST, department DESC NULLS LAST, gender DESC NULLS LAST,
    age DESC NULLS LAST, hospital_id DESC NULLS LAST) AS rn
  FROM patient_feed WHERE _change_type <> 'update_preimage')
WHERE rn = 1 AND _change_type <> 'delete'
"""

LATEST_ADMISSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admission_time DESC) AS rn
  FROM ({NET_CHANGES_SQL})) WHERE rn = 1
"""

PATIENT_HASH_SQL = f"""
SELECT patient_id, admission_time,
       sha256(coalesce(gender, 'NA') || '||' || coalesce(CAST(age AS VARCHAR), 'NA')) AS row_hash
FROM ({NET_CHANGES_SQL})
"""

_NET_RANGE_SQL = NET_CHANGES_SQL.replace(
    "WHERE _change_type <> 'update_preimage'",
    "WHERE _change_type <> 'update_preimage' AND _commit_version BETWEEN {a} AND {b}")

DEPARTMENT_DIM_SQL = f"""
WITH p1 AS (SELECT DISTINCT department, hospital_id FROM ({_NET_RANGE_SQL.format(a=0, b=59)})),
p2 AS (SELECT DISTINCT department, hospital_id FROM ({_NET_RANGE_SQL.format(a=60, b=119)})),
k1 AS (SELECT CAST(row_number() OVER (ORDER BY department NULLS FIRST, hospital_id NULLS FIRST) AS BIGINT)
         AS department_sk, department, hospital_id FROM p1),
new2 AS (SELECT * FROM p2 WHERE NOT EXISTS (SELECT 1 FROM p1 WHERE p1.department IS NOT DISTINCT FROM
         p2.department AND p1.hospital_id IS NOT DISTINCT FROM p2.hospital_id))
SELECT * FROM k1
UNION ALL
SELECT CAST((SELECT count(*) FROM k1) + row_number() OVER (ORDER BY department NULLS FIRST,
       hospital_id NULLS FIRST) AS BIGINT), department, hospital_id FROM new2
"""

READMISSIONS_SQL = f"""
WITH n AS ({NET_CHANGES_SQL}),
f AS (SELECT department, CAST(timezone('UTC', admission_time) AS DATE) AS day,
        epoch_us(admission_time) - epoch_us(lag(discharge_time) OVER (PARTITION BY patient_id
                                                                       ORDER BY admission_time)) AS gap
      FROM n)
SELECT department, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count_if(coalesce(gap BETWEEN 0 AND 30 * 86400000000, false)) AS BIGINT) AS readmissions,
       CAST(count_if(coalesce(gap BETWEEN 0 AND 30 * 86400000000, false)) AS DOUBLE) / count(*) AS readmission_rate
FROM f GROUP BY ALL
"""

CENSUS_SQL = f"""
WITH n AS (SELECT department, hospital_id, CAST(timezone('UTC', admission_time) AS DATE) AS came,
             CAST(timezone('UTC', discharge_time) AS DATE) AS went
           FROM ({NET_CHANGES_SQL}) WHERE discharge_time IS NULL OR discharge_time >= admission_time),
d AS (SELECT department, hospital_id, came AS date FROM n
      UNION SELECT department, hospital_id, went FROM n WHERE went IS NOT NULL)
SELECT d.department, d.hospital_id, d.date, count_if(came = date) AS admitted,
       count_if(coalesce(went = date, false)) AS discharged,
       count_if(came <= date AND coalesce(went > date, true)) AS in_house
FROM d JOIN n ON d.department IS NOT DISTINCT FROM n.department
             AND d.hospital_id IS NOT DISTINCT FROM n.hospital_id
GROUP BY ALL
"""
