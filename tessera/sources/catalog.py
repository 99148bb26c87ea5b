"""Stored tables under layer-qualified names that readers use without knowing any path.

A name such as ``gold.daily_sales`` is a view over one committed version folder
of a :class:`TableStore`. Publishing a newer version changes the view's
definition in one catalog operation, so a reader sees either the old version or the new
one, and a version stays on disk for as long as a name shows it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.store import TableStore

_FOLDER = re.compile(r"parquet\.`([^`]+)`", re.IGNORECASE)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish(store: TableStore, table: str, name: str) -> None:
    """Let the layer-qualified ``name`` show the newest version of the stored ``table``."""
    spark, layer = store.spark, name.split(".")[0]
    if not spark.catalog.databaseExists(layer):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{store.root}/_layers/{layer}'")
    change = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{change} VIEW {_quoted(name)} AS SELECT * FROM parquet.`{store.version_path(table)}`")


def published_folder(spark: SparkSession, name: str) -> str | None:
    """The version folder that ``name`` shows, or None if nothing is published under it."""
    if not spark.catalog.tableExists(name):
        return None
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").where("col_name = 'View Text'").first()
    found = _FOLDER.search(text["data_type"]) if text else None
    return found.group(1) if found else None


def expire_versions(store: TableStore, tables: Iterable[str], names: Iterable[str] = ()) -> list[str]:
    """Remove superseded versions of ``tables`` and return their folders.

    A table's newest version stays, and so does any version that one of ``names`` still shows.
    Only versions that were written through ``store`` are removed; those of other runs are theirs to expire.
    """
    shown = {published_folder(store.spark, name) for name in names}
    return [folder for table in tables for folder in store.remove_superseded(table, shown)]


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its bare or layer-qualified name."""
    return spark.read.table(name)
