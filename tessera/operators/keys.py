"""Stable 64-bit surrogate keys, numbered in business-key order.

``row_number() over (order by key)`` would run in a single task. Instead
the rows are range-partitioned on the key (Spark samples the boundaries),
sorted within each partition and numbered locally with
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33). Writing that layout once to a new folder on shared storage
fixes it (and cuts the lineage), the per-partition counts (one small row per
partition) give each partition its offset, and the key is
``start + offset + local position + 1``. The result equals
``start + row_number() over (order by key)`` and does not depend on how the
input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import shared_folder

_LOCAL_BITS = 33


def _ordering(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str,
                start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of each row in ``order_by`` order.

    Rows must be distinct on ``order_by`` for the numbering to be unique
    in content; positions are unique and dense regardless.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = _ordering(order_by)
    local = (F.monotonically_increasing_id()
             - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS))
    folder = shared_folder(spark, "numbering")
    (df.repartitionByRange(n, *ordering)
     .sortWithinPartitions(*ordering)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_local", local)
     .write.parquet(folder))
    laid_out = spark.read.parquet(folder)
    sizes = sorted((r["_pid"], r["_rows"]) for r in
                   laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows")).collect())
    if not sizes:
        return laid_out.withColumn(name, F.lit(None).cast("long")).drop("_pid", "_local")
    offsets = [0] + list(accumulate(rows for _, rows in sizes))[:-1]
    offset_map = F.create_map(*[x for (pid, _), off in zip(sizes, offsets)
                                for x in (F.lit(pid), F.lit(off).cast("long"))])
    key = F.lit(start).cast("long") + F.element_at(offset_map, F.col("_pid")) + F.col("_local") + 1
    return laid_out.withColumn(name, key).drop("_pid", "_local")


def max_key(df: DataFrame, name: str) -> int:
    """Largest existing key, 0 for an empty table."""
    value = df.agg(F.max(name)).first()[0]
    return int(value) if value is not None else 0
