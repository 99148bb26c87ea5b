"""Customer dimension loads from the customer record feed.

Each load stages the newest record per customer among the rows delivered
up to that load, hashes the tracked attributes and applies a type-2 load to
the stored dimension, which keeps closed versions apart from current ones. Loads are
tagged, so an interrupted sequence resumes at the first load that has not committed. Two layouts are kept:

* the case-insensitive dimension (hash over lower-cased name, email and
  phone; birthdate stored but not tracked), and
* the surrogate-key dimension (hash over trimmed, lower-cased name and email
  and the raw phone; ``customer_sk`` per version, and an ingestion time).

Helpers read the current version, the version valid at an instant, an
integrity report and a Z-ordered rewrite of the stored dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import row_hash_casefold, row_hash_trimmed
from tessera.operators.dimensions import StoredDimension
from tessera.operators.keys import number_rows
from tessera.operators.layout import zorder_layout
from tessera.operators.relational import latest_per_key
from tessera.operators.scd import (Scd2Spec, current_rows, detect_changes, integrity_report,
                                   rows_as_of, scd2_load, versions_by_record_time)
from tessera.plans.common import run_store
from tessera.sources.store import TableStore
from tessera.sources.tables import read_table

RECORD_COLUMNS = ["customer_id", "customer_name", "email", "phone", "birthdate", "regis_date", "batch_id"]

CASEFOLD_SPEC = Scd2Spec(
    keys=("customer_id",), attributes=("customer_name", "email", "phone", "birthdate"),
    column_order=("customer_id", "customer_name", "email", "phone", "birthdate", "row_hash",
                  "is_current", "effective_from", "end_date"))

SURROGATE_SPEC = Scd2Spec(
    keys=("customer_id",), attributes=("customer_name", "customer_email", "customer_phone"),
    valid_from="effective_date", valid_to="end_date", surrogate="customer_sk",
    ingestion="ingestion_date",
    column_order=("customer_sk", "customer_id", "customer_name", "customer_email", "customer_phone",
                  "row_hash", "effective_date", "end_date", "is_current", "ingestion_date"))


def load_time(load: int) -> datetime:
    """Load k runs at midnight UTC of 2026-01-0k."""
    return datetime(2026, 1, load, tzinfo=timezone.utc)


# -- staging -----------------------------------------------------------------

# Which of a customer's records with one record time counts: the highest in these columns, nulls lowest.
TIE_BREAKERS = ["customer_name", "email", "phone", "birthdate", "batch_id"]


def latest_records(records: DataFrame, load: int | None = None) -> DataFrame:
    """Newest record per customer among rows delivered up to ``load`` (all rows by default).

    Ranked by regis_date, then name, email, phone, birthdate and batch, nulls lowest.
    """
    if load is not None:
        records = records.where(F.col("batch_id") <= load)
    return latest_per_key(records.select(*RECORD_COLUMNS), ["customer_id"],
                          ["regis_date", *TIE_BREAKERS])


def casefold_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("row_hash", row_hash_casefold(["customer_name", "email", "phone"]))


def trimmed_hash(df: DataFrame, email: str = "email", phone: str = "phone") -> DataFrame:
    return df.withColumn("row_hash", row_hash_trimmed(["customer_name", email], [phone]))


def stage_casefold(records: DataFrame, load: int | None) -> DataFrame:
    return casefold_hash(latest_records(records, load))


def stage_surrogate(records: DataFrame, load: int | None) -> DataFrame:
    staged = latest_records(records, load).select(
        "customer_id", "customer_name", F.col("email").alias("customer_email"),
        F.col("phone").alias("customer_phone"))
    return trimmed_hash(staged, "customer_email", "customer_phone")


# -- loads -------------------------------------------------------------------

def run_loads(store: TableStore, name: str, records: DataFrame, loads: Sequence[tuple[int, datetime]],
              spec: Scd2Spec, single_pass: bool = False) -> DataFrame:
    """Apply each (load, as_of) in turn, storing the dimension after every load.

    A load whose tagged version already committed is skipped, so rerunning
    after a failure continues where the previous run stopped.
    """
    stage = stage_surrogate if spec.surrogate else stage_casefold
    dimension = StoredDimension(store, name, spec)
    for load, as_of in loads:
        dimension.load(stage(records, load), as_of, f"load{load}-{as_of:%Y%m%dT%H%M%S}", single_pass)
    return dimension.read()


def bootstrap(store: TableStore, name: str, records: DataFrame, as_of: datetime,
              spec: Scd2Spec = CASEFOLD_SPEC) -> bool:
    """Create the dimension from load 1 only if it does not exist yet; True if written."""
    if store.exists(name):
        return False
    store.replace(scd2_load(None, stage_casefold(records, 1), spec, as_of), name, tag="bootstrap")
    return True


def rebuild_history(store: TableStore, name: str, records: DataFrame) -> DataFrame:
    """Store the dimension anew from all records by record time, so that late ones land where they belong."""
    counted = latest_per_key(records.select(*RECORD_COLUMNS), ["customer_id", "regis_date"], TIE_BREAKERS)
    store.replace(versions_by_record_time(casefold_hash(counted), CASEFOLD_SPEC, "regis_date"), name, tag="backfill")
    return store.read(name)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_records")


def _dimension(spark: SparkSession, root: str, loads: Sequence[int], replay: Sequence[tuple[int, datetime]] = (),
               spec: Scd2Spec = CASEFOLD_SPEC) -> tuple[TableStore, DataFrame]:
    store = run_store(spark, "customers")
    plan = [(k, load_time(k)) for k in loads] + list(replay)
    return store, run_loads(store, "dim_customer", _records(spark, root), plan, spec)


def change_attribution(dim: DataFrame, spec: Scd2Spec = CASEFOLD_SPEC,
                       tracked: tuple[str, ...] = ("customer_name", "email", "phone")) -> DataFrame:
    """Per load time: versions opened, how many for new keys and for changed keys, and how many
    changed versions differ from their predecessor in each tracked column (compared as the hash
    compares them: lower-cased, nulls equal).

    The predecessor comes from a window per business key, whose size is the
    number of loads, so no key is hot.
    """
    w = Window.partitionBy(*spec.keys).orderBy(spec.valid_from)
    prev = {c: F.lag(F.lower(F.col(c))).over(w) for c in tracked}
    first = F.lag(spec.valid_from).over(w).isNull()
    marked = dim.select(F.col(spec.valid_from).alias("load_time"), first.alias("_new"),
                        *[(~first & ~F.lower(F.col(c)).eqNullSafe(prev[c])).alias(f"_d_{c}") for c in tracked])
    return marked.groupBy("load_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("opened"),
        F.count_if("_new").cast("bigint").alias("new_keys"),
        F.count_if(~F.col("_new")).cast("bigint").alias("changed_keys"),
        *[F.count_if(f"_d_{c}").cast("bigint").alias(f"{c}_changes") for c in tracked])


# -- queries over a folder of tables ---------------------------------------------

def latest_customer_record(spark: SparkSession, root: str) -> DataFrame:
    return latest_records(_records(spark, root))


def customer_hash_casefold(spark: SparkSession, root: str) -> DataFrame:
    return casefold_hash(_records(spark, root)).select("customer_id", "regis_date", "batch_id", "row_hash")


def customer_hash_trimmed(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_hash(_records(spark, root)).select("customer_id", "regis_date", "batch_id", "row_hash")


def customer_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    _, dim = _dimension(spark, root, [1])
    staged = stage_casefold(_records(spark, root), 2).drop("batch_id")
    return detect_changes(staged, dim, CASEFOLD_SPEC)


def customer_dim_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "customers")
    bootstrap(store, "dim_customer", _records(spark, root), load_time(1))
    return store.read("dim_customer")


def customer_dim_merge_as_written(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "customers")
    records = _records(spark, root)
    bootstrap(store, "dim_customer", records, load_time(1))
    return run_loads(store, "dim_customer", records, [(2, load_time(2))], CASEFOLD_SPEC, single_pass=True)


def customer_dim_scd2(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, [1, 2])[1]


def customer_dim_three_loads(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, [1, 2, 3], replay=[(3, datetime(2026, 1, 4, tzinfo=timezone.utc))])[1]


def customer_dim_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The customer history by record time, from the records of all loads."""
    return rebuild_history(run_store(spark, "customers"), "dim_customer", _records(spark, root))


def customer_dim_surrogate(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, [1, 2], spec=SURROGATE_SPEC)[1]


def customer_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    ids = _records(spark, root).select("customer_id").distinct()
    return number_rows(ids, ["customer_id"], "customer_sk", start=0)


def customer_dim_current(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(customer_dim_scd2(spark, root), CASEFOLD_SPEC)


def customer_dim_as_of(spark: SparkSession, root: str) -> DataFrame:
    dim = customer_dim_three_loads(spark, root)
    return rows_as_of(dim, CASEFOLD_SPEC, datetime(2026, 1, 2, 12, tzinfo=timezone.utc))


def customer_dim_integrity(spark: SparkSession, root: str) -> DataFrame:
    return integrity_report(customer_dim_merge_as_written(spark, root), CASEFOLD_SPEC)


def customer_dim_history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Change attribution per load of the history built by loads 1-3 and a replay of load 3."""
    return change_attribution(customer_dim_three_loads(spark, root))


def customer_dim_zorder(spark: SparkSession, root: str, num_files: int = 8) -> DataFrame:
    store, dim = _dimension(spark, root, [1, 2])
    store.replace(zorder_layout(dim, ["customer_id", "is_current"], num_files), "dim_customer_clustered")
    return store.read("dim_customer_clustered")


# -- reference SQL (DuckDB) --------------------------------------------------------

LATEST_RECORD_SQL = """
SELECT customer_id, customer_name, email, phone, birthdate, regis_date, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY regis_date DESC NULLS LAST,
    customer_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    birthdate DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM customer_records) WHERE rn = 1
"""

SURROGATE_KEYS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk
FROM (SELECT DISTINCT customer_id FROM customer_records)
"""
