"""Fact loading: surrogate-key lookups, measures and idempotent appends.

Facts take the surrogate key of the dimension's *current* version by
natural key (null when there is none), and dimension keys by a composite
natural key; null keys never match. Appends are keyed by the fact grain: a
candidate whose grain is already stored is skipped, so replaying a batch, or
rerunning a load that failed part-way, adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import TableStore


def lookup_current_key(fact: DataFrame, current: DataFrame, keys: Sequence[str], sk: str,
                       as_name: str) -> DataFrame:
    """Attach ``current[sk]`` as ``as_name`` by ``keys``; ``current`` holds one row per key."""
    return fact.join(current.select(*keys, F.col(sk).alias(as_name)), list(keys), "left")


def lookup_composite_key(fact: DataFrame, dim: DataFrame, keys: Sequence[str], sk: str) -> DataFrame:
    """Attach ``dim[sk]`` by a multi-column natural key.

    Spark broadcasts the dimension while its stored size is below the session's
    limit, and else splits a hot key of the fact (most admissions are emergencies).
    """
    return fact.join(dim.select(*keys, sk), list(keys), "left")


def new_facts(candidates: DataFrame, existing: DataFrame | None, grain: Sequence[str]) -> DataFrame:
    """Candidates whose grain is not yet in ``existing``."""
    if existing is None:
        return candidates
    return (candidates.join(existing.select(*grain), list(grain), "left_anti")
            .select(*candidates.columns))


def append_new_facts(store: TableStore, name: str, candidates: DataFrame, grain: Sequence[str]) -> None:
    """Append the candidates not yet stored; replaying the same batch appends nothing.

    The anti-join lists the stored files when it is planned, and the append
    adds new files at job commit, so reading and appending one folder is safe.
    """
    existing = store.read(name) if store.exists(name) else None
    fresh = new_facts(candidates, existing, grain)
    if existing is None:
        store.replace(fresh, name)
    else:
        store.append(fresh.select(*existing.columns), name)
