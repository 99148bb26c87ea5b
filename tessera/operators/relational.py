"""Projections, filters, joins and one-row-per-key selections.

Top-1-per-key is an aggregation of ``max(struct(order..., row))`` rather
than a ``row_number`` window: the aggregate combines map-side, so a key that
holds a third of all rows is reduced in every task before the shuffle
instead of being sorted in one task. Struct comparison orders nulls lowest
and compares text by code points, which is the ranking the loads need; the
trailing row struct breaks any remaining tie deterministically.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star_join(fact: DataFrame, dims: Iterable[tuple[DataFrame, Sequence[str]]],
              how: str = "inner") -> DataFrame:
    """Join a fact to each dimension on its key columns, fact first.

    No strategy is forced: adaptive execution broadcasts a dimension only
    when its runtime size is under the broadcast threshold and otherwise
    shuffles, splitting partitions of hot keys (skew join).
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, list(keys), how)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values, nulls lowest.

    Rows with null keys form one group per key value, as in ``GROUP BY``.
    Remaining ties go to the greatest remaining column values, so the result
    does not depend on partitioning.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = [_col(o).alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*ordering, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) for c in keys], "_best._row.*").select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` values, nulls lowest."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = [_col(o).alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*ordering, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(c) for c in keys], "_best._row.*").select(*df.columns)
