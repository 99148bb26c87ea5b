"""Patient, department and admission-fact loads checked against SQL and a plain-Python model."""

from __future__ import annotations

import hashlib
from collections import defaultdict
import math
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, duck
from tessera.plans import admissions as A
from tessera.plans.common import run_store
from tessera.sources.tables import read_table

RANK = {"delete": 3, "update_postimage": 2, "insert": 1}


def _key(values):
    return tuple((v is not None, v) for v in values)


def py_net(feed, a=None, b=None):
    best = {}
    for r in feed:
        v = r["_commit_version"]
        if (a is not None and v < a) or (b is not None and v > b) or r["_change_type"] == "update_preimage":
            continue
        k = _key([v, RANK.get(r["_change_type"], 0), r["discharge_time"], r["department"], r["gender"],
                  r["age"], r["hospital_id"]])
        g = (r["patient_id"], r["admission_time"])
        if g not in best or k > best[g][0]:
            best[g] = (k, r)
    return [r for _, r in best.values() if r["_change_type"] != "delete"]


def py_latest(net):
    best = {}
    for r in net:
        if r["patient_id"] not in best or r["admission_time"] > best[r["patient_id"]]["admission_time"]:
            best[r["patient_id"]] = r
    return best


def h(gender, age):
    return hashlib.sha256(f"{gender if gender is not None else 'NA'}||{age if age is not None else 'NA'}"
                          .encode()).hexdigest()


def py_patient_dim(feed, loads):
    dim = []
    for a, b, as_of in loads:
        staged = py_latest(py_net(feed, a, b))
        nxt = max((v["surrogate_key"] for v in dim), default=0)
        for pid in sorted(staged):
            r = staged[pid]
            hh = h(r["gender"], r["age"])
            cur = [v for v in dim if v["patient_id"] == pid and v["is_current"]]
            if cur and cur[0]["row_hash"] == hh:
                continue
            if cur:
                cur[0]["is_current"], cur[0]["effective_to"] = False, as_of
            nxt += 1
            dim.append(dict(surrogate_key=nxt, patient_id=pid, gender=r["gender"], age=r["age"], row_hash=hh,
                            effective_from=as_of, effective_to=None, is_current=True))
    return dim


def py_departments(feed, ranges):
    dim = []
    for a, b in ranges:
        pairs = {(r["department"], r["hospital_id"]) for r in py_net(feed, a, b)}
        known = {(d, hh) for _, d, hh in dim}
        new = sorted(pairs - known, key=lambda p: ((p[0] is not None, p[0]), (p[1] is not None, p[1])))
        top = max((k for k, _, _ in dim), default=0)
        dim += [(top + i + 1, d, hh) for i, (d, hh) in enumerate(new)]
    return dim


def hours(a, b):
    if a is None or b is None:
        return None
    return (math.floor(b.timestamp()) - math.floor(a.timestamp())) / 3600.0


def py_facts(rows, pdim, ddim, as_of):
    cur = {v["patient_id"]: v["surrogate_key"] for v in pdim if v["is_current"]}
    dk = {(d, hh): k for k, d, hh in ddim if d is not None and hh is not None}
    return [(r["patient_id"], r["gender"], r["age"], r["department"], r["hospital_id"], r["admission_time"],
             r["discharge_time"], cur.get(r["patient_id"]), dk.get((r["department"], r["hospital_id"])),
             hours(r["admission_time"], r["discharge_time"]), as_of) for r in rows]


def D(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def feed(root):
    return pq.read_table(f"{root}/patient_feed.parquet").to_pylist()


def test_net_changes_and_latest_match_sql(spark, root):
    assert_same_rows(A.patient_feed_net_changes(spark, root), duck(root, A.NET_CHANGES_SQL))
    assert_same_rows(A.patient_latest_admission(spark, root), duck(root, A.LATEST_ADMISSION_SQL))
    assert_same_rows(A.patient_hash_exact(spark, root), duck(root, A.PATIENT_HASH_SQL))


def test_department_dim(spark, root, feed):
    got = A.department_dim(spark, root)
    assert_same_rows(got, duck(root, A.DEPARTMENT_DIM_SQL))
    assert_same_rows(got, py_departments(feed, [(0, 59), (60, 119)]))


def _dim_rows(dim):
    cols = ["surrogate_key", "patient_id", "gender", "age", "row_hash", "effective_from", "effective_to",
            "is_current"]
    return [tuple(v[c] for c in cols) for v in dim]


def test_patient_dim_two_loads(spark, root, feed):
    want = py_patient_dim(feed, [(0, 59, D(1)), (60, 119, D(2))])
    assert_same_rows(A.patient_dim_scd2(spark, root), _dim_rows(want))


def test_patient_dim_batches_resume(spark, root, feed):
    loads = [(20 * b, 20 * b + 19, D(1) + timedelta(days=b)) for b in range(6)]
    want = _dim_rows(py_patient_dim(feed, loads))
    assert_same_rows(A.patient_dim_incremental_versions(spark, root), want)
    store = run_store(spark, "batches-test")
    f = read_table(spark, root, "patient_feed")
    A.load_patients_in_batches(store, f, 20, D(1), max_batches=2)
    assert A.last_loaded_version(store) == 39
    A.load_patients_in_batches(store, f, 20, D(1))
    before = len(store.versions("dim_patient"))
    again = A.load_patients_in_batches(store, f, 20, D(1))
    assert len(store.versions("dim_patient")) == before
    assert_same_rows(again, want)


def test_fact_build_and_all(spark, root, feed):
    net = py_net(feed)
    pdim = py_patient_dim(feed, [(0, 119, D(1))])
    ddim = py_departments(feed, [(0, 119)])
    assert_same_rows(A.admission_fact_build(spark, root),
                     py_facts(py_latest(net).values(), pdim, ddim, D(1)))
    assert_same_rows(A.admission_fact_all(spark, root), py_facts(net, pdim, ddim, D(1)))


def _py_incremental(feed):
    facts, seen = [], set()
    runs = [(0, 59, D(1)), (60, 119, D(2)), (60, 119, D(3))]
    for i, (a, b, as_of) in enumerate(runs):
        pdim = py_patient_dim(feed, runs[: i + 1])
        ddim = py_departments(feed, [(x, y) for x, y, _ in runs[: i + 1]])
        for f in py_facts(py_latest(py_net(feed, a, b)).values(), pdim, ddim, as_of):
            if (f[0], f[5]) not in seen:
                seen.add((f[0], f[5]))
                facts.append(f)
    return facts


def test_incremental_facts_and_refresh(spark, root, feed):
    want = _py_incremental(feed)
    got = A.admission_fact_incremental(spark, root)
    assert_same_rows(got, want)
    assert got.count() == got.select("patient_id", "admission_time").distinct().count()
    assert_same_rows(A.admissions_refresh(spark, root), want)


def test_rerun_after_partial_failure(spark, root, feed):
    store = run_store(spark, "rerun-test")
    f = read_table(spark, root, "patient_feed")
    first = A.THREE_RUNS[0]
    # A run that stopped after its patient-dimension step.
    A.load_patients(store, A.net_changes(f, first.first, first.last), first)
    for load in A.THREE_RUNS:
        A.run_admissions(store, f, load, cluster=True)
    assert_same_rows(store.read("fact_admission"), _py_incremental(feed))
    want = _dim_rows(py_patient_dim(feed, [(0, 59, D(1)), (60, 119, D(2)), (60, 119, D(3))]))
    assert_same_rows(A.patient_dimension(store).read(), want)
    files = store.read("fact_admission").inputFiles()
    assert len(files) <= 8


def test_stay_by_department(spark, root, feed):
    net = py_net(feed)
    facts = py_facts(net, py_patient_dim(feed, [(0, 119, D(1))]), py_departments(feed, [(0, 119)]), D(1))
    groups = defaultdict(list)
    for f in facts:
        groups[(f[8], f[3], f[4])].append(f)
    want = []
    for (sk, dept, hosp), fs in groups.items():
        stays = [f[9] for f in fs if f[9] is not None]
        want.append((sk, dept, hosp, len(fs), sum(1 for f in fs if f[6] is None),
                     sum(stays) / len(stays) if stays else None, max(stays) if stays else None))
    assert_same_rows(A.admission_stay_by_department(spark, root), want)


def test_scd2_from_changes_two_loads(spark, root, feed):
    f = read_table(spark, root, "patient_feed")
    first = A.scd2_from_changes(None, f, D(1), 0, 59).cache()
    second = A.scd2_from_changes(first, f, D(2), 60, 119)
    assert_same_rows(second, _dim_rows(py_patient_dim(feed, [(0, 59, D(1)), (60, 119, D(2))])))


def test_readmissions_match_sql(spark, root):
    assert_same_rows(A.patient_readmissions(spark, root), duck(root, A.READMISSIONS_SQL))


def test_stay_by_department_reads_later_versions(spark, root, tmp_path):
    feed = spark.read.parquet(f"{root}/patient_feed.parquet")
    feed.withColumn("_commit_version", F.col("_commit_version") + 100).write.parquet(f"{tmp_path}/patient_feed.parquet")
    admissions = A.admission_stay_by_department(spark, str(tmp_path)).agg(F.sum("admissions")).first()[0]
    assert admissions == A.net_changes(feed).count()
