"""Z-order clustering: rewrite a table so that files cover narrow ranges of several columns.

Each clustering column is mapped to a range bucket (its rank among
boundaries drawn from a bounded sample), the bucket numbers are
bit-interleaved into one Z value, and the rows are range-partitioned into
``num_files`` partitions on (Z, columns, row hash) and sorted within each.
Interleaving bucket numbers rather than raw values works for text and
booleans alike, and the trailing columns and row hash let Spark split a
value that holds many rows across files instead of writing one huge file.
One column needs no interleave.
The rows are unchanged; only their placement is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import TableStore


def sample_boundaries(df: DataFrame, col: str, buckets: int, sample_rows: int = 20_000,
                      seed: int = 17) -> list:
    """Up to ``buckets - 1`` ascending boundaries of ``col`` from a random sample of about ``sample_rows``."""
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    values = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull())
                    .sample(fraction=fraction, seed=seed).collect())
    if not values:
        return []
    distinct = sorted(set(values))
    if len(distinct) < buckets:
        return distinct
    picks = [values[min(len(values) - 1, (i * len(values)) // buckets)] for i in range(1, buckets)]
    return sorted(set(picks))


def bucket_of(col: Column, bounds: Sequence) -> Column:
    """Number of boundaries below the value (null counts as below all), by binary search."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.lit(bounds[mid]) < col, search(mid + 1, hi)).otherwise(search(lo, mid))
    return search(0, len(bounds))


def interleave_bits(buckets: Sequence[Column], bits: int) -> Column:
    """Morton code of the bucket numbers: bit i of column j goes to position i * n + j."""
    n = len(buckets)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + j))
    return z


def zorder_layout(df: DataFrame, cols: Sequence[str], num_files: int) -> DataFrame:
    """The rows of ``df`` arranged into at most ``num_files`` partitions, clustered on ``cols``."""
    cols = list(cols)
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    if len(cols) == 1:
        return (df.withColumn("_spread", spread)
                .repartitionByRange(num_files, F.col(cols[0]), F.col("_spread"))
                .sortWithinPartitions(cols[0], "_spread").drop("_spread"))
    bits = min(10, max(4, math.ceil(math.log2(max(2, num_files * 16)) / len(cols))))
    buckets = [bucket_of(F.col(c), sample_boundaries(df, c, 2 ** bits)) for c in cols]
    z = interleave_bits(buckets, bits)
    return (df.withColumn("_z", z).withColumn("_spread", spread)
            .repartitionByRange(num_files, F.col("_z"), *[F.col(c) for c in cols], F.col("_spread"))
            .sortWithinPartitions("_z", *cols)
            .drop("_z", "_spread"))


def zorder_rewrite(store: TableStore, name: str, cols: Sequence[str], num_files: int,
                   tag: str | None = None) -> str:
    """Rewrite the newest version of ``name`` clustered on ``cols`` as a new version.

    The old version stays readable until the new one has committed.
    """
    return store.replace(zorder_layout(store.read(name), cols, num_files), name, tag=tag)
