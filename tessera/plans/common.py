"""Helpers shared by the jobs: a fresh table store per run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.sources.store import TableStore, shared_folder


def run_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a new folder under the session's shared checkpoint folder."""
    return TableStore(spark, shared_folder(spark, label))
