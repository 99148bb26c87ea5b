"""Exact candidates for a Jaccard similarity join: similar texts share one of their rarest shingles.

Two texts of sizes s and m have a similarity of t or more only if they share at least
o = t / (1 + t) * (s + m) shingles. With the shingles of all texts in one order, the first
shared one is then among the first s - o + 1 of the one text and m - o + 1 of the other.
Rare shingles come first in that order, so texts that have only a template or a long
passage in common don't meet. Sizes fall into narrow bands, and a text has its own keys for
every band that a partner may be in: the fewer sizes there are in a band, the fewer keys it takes.
Only a partner of that band meets it there, and only at a shingle among the first of both by their exact sizes.
Copies of one text that were each changed on their own begin with their own changes, so they stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import scratch
from tessera.llm.shingles import HASH_BITS, groups, mix, shingle_keys, split_keys

#: Shingles are counted in so many cells; any counts give right pairs, good ones give few.
CELL_BITS = 20
#: Each band's first size is about so many times that of the band before it.
BAND = 1.04
#: How many of a text's shared keys before a key show whether a pair has met there already.
EARLIER = 4
_KEY = pa.struct([("key", pa.int64()), ("step", pa.int32()), ("place", pa.int32()), ("size", pa.int32())])


def _cells(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(HASH_BITS - CELL_BITS)).astype(np.int64)


def count_cells(texts: DataFrame) -> np.ndarray:
    """How many distinct shingles of the column ``text`` fall into each cell, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for group in groups(batch.column(0).to_pylist()):
                total += np.bincount(_cells(split_keys(shingle_keys(group)[0])[1]), minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    counted = (texts.select("text").mapInArrow(count, "cell long, n long")
               .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(1 << CELL_BITS, np.int64)
    total[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return total


def join_keys(texts: list[str], counts: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """Text number, key, step, place and size of each join key, by text.

    ``step`` leads from the text's band of sizes to the partner's, ``place`` is the shingle's in the order of
    rarity and ``size`` the text's number of shingles. Texts at least so similar share a key with opposite steps.
    """
    owner, shingle = split_keys(shingle_keys(texts)[0])
    rarity = counts[_cells(shingle)]
    order = np.lexsort((shingle, rarity, owner))
    owner, shingle, rarity = owner[order], shingle[order], rarity[order]
    size = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    first = lambda band: np.ceil(BAND ** band - 1e-9)
    own = np.floor(np.log(np.maximum(size, 1)) / np.log(BAND)).astype(np.int64)
    own += (first(own + 1) <= size).astype(np.int64) - (first(own) > size)
    reach = int(np.ceil(-np.log(similarity) / np.log(BAND))) + 1
    # A shingle that is alone in its cell occurs in no other text.
    found, met = [], rarity > 1
    for step in range(-reach, reach + 1):
        other = own + step
        least = np.maximum(first(other), np.ceil(similarity * size - 1e-6))
        most = np.minimum(first(other + 1) - 1, np.floor(size / similarity + 1e-6))
        shared = np.ceil(similarity / (1 + similarity) * (size + least) - 1e-6)
        taken = np.flatnonzero(met & (place < np.where(least <= most, size - shared + 1, 0)[owner]))
        bands = mix((np.minimum(own, other) * 4096 + np.maximum(own, other)).astype(np.uint64) + np.uint64(1))[owner[taken]]
        found.append((owner[taken], mix(shingle[taken] + bands).astype(np.int64), np.full(len(taken), step),
                      place[taken], size[owner[taken]]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def similar_candidates(texts: DataFrame, similarity: float, store: scratch) -> DataFrame:
    """Pairs (a, b) of ids of ``texts`` that may be similar and differ in class.

    ``texts`` has the columns ``id``, ``class``, ``text``, ``leader`` and ``alike``, the similarity to that
    leader. No pair with a Jaccard similarity of ``similarity`` or more is missing: one minus the similarity is a
    distance, so near texts can't differ more than that in how alike they are to a leader they share.
    """
    counts = texts.sparkSession.sparkContext.broadcast(count_cells(texts))

    @F.arrow_udf("array<struct<key:bigint,step:int,place:int,size:int>>")
    def keys(text: pa.Array) -> pa.Array:
        found = [pa.array([], pa.list_(_KEY))]
        for group in groups(text.to_pylist()):
            owner, *columns = join_keys(group, counts.value, similarity)
            rows = pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _KEY, strict=True)], fields=list(_KEY))
            starts = np.searchsorted(owner, np.arange(len(group) + 1))
            found.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rows))
        return pa.concat_arrays(found)

    keyed = store(texts.select("id", "class", "leader", "alike", F.inline(keys("text"))), "rare-shingles")
    sizes = texts.groupBy("class").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("class", "of_class")
    large = store(sizes.where("n > 1"), "class-sizes")
    weighed = keyed.select("class", "key").join(large, F.col("class") == F.col("of_class"), "left").select(
        "class", "key", F.coalesce("n", F.lit(1)).alias("n"))
    # Of two texts that differ in class, one at least is outside the largest class that has the key.
    met = (weighed.groupBy("key").agg(F.max(F.struct("n", "class"))["class"].alias("main"),
                                      F.min("class").alias("low"), F.max("class").alias("high"))
           .where("low < high").select(F.col("key").alias("of"), "main"))
    met = store(keyed.join(met, F.col("key") == F.col("of")).drop("of"), "shared-shingles")
    store.drop(keyed, large)
    before = Window.partitionBy("id", "step").orderBy("place").rowsBetween(-EARLIER, -1)
    met = store(met.withColumn("earlier", F.collect_list("key").over(before)), "shared-shingles")
    outside = met.where("class <> main").drop("main")
    outside = outside.select("key", *[F.col(c).alias(f"one_{c}") for c in outside.columns if c != "key"])
    apart = (F.col("leader") == F.col("one_leader")) & (F.abs(F.col("alike") - F.col("one_alike")) > 1 - similarity + 1e-9)
    shared = F.ceil(similarity / (1 + similarity) * (F.col("size") + F.col("one_size")) - 1e-6)
    first = (F.col("place") + shared <= F.col("size")) & (F.col("one_place") + shared <= F.col("one_size"))
    # A pair meets at the first key that both have.
    new = F.expr("class <> one_class AND (class = main OR one_id < id)") & ~F.arrays_overlap("earlier", "one_earlier")
    pairs = outside.join(met.withColumnRenamed("key", "of"), (F.col("key") == F.col("of")) & (
        F.col("step") == -F.col("one_step")) & first & new & ~apart)
    pairs = store(pairs.select(F.least("one_id", "id").alias("a"), F.greatest("one_id", "id").alias("b")).distinct(), "pairs")
    store.drop(met)
    return pairs
