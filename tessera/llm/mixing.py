"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source and every source gets a target: its share by
weight of the whole mix, but at most ``ceiling`` times its own words; what a
full source can't take goes to the others by weight. The ratio of target to
words is the source's repetition rate. A document is emitted floor(rate)
times, plus once more with a probability equal to the fraction, decided by a
hash of its id.

A few very long documents can carry a small source off its target, so each
source uses, of ``SEEDS`` hash seeds, the one whose mix comes nearest to it.
Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD_PATTERN, packed, read_documents, stored

SEEDS = 32


def count_words(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float,
                   ceiling: float) -> DataFrame:
    """Words wanted of each source, from rows of (source, source_size).

    Sources take the ``weights`` in turn, by code point, null last. The level is
    the words per unit of weight at which the sources together reach ``budget``
    times all words while none exceeds ``ceiling`` times its own. The windows
    see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    level = ((budget * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0.0)))
             / F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(cycle, F.col("rank") % len(weights)))
            .withColumn("most", ceiling * F.col("source_size"))
            .withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most"), F.col("weight") * F.max("level").over(everything))
                    .alias("target")))


def _copies(key: Column, rate: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def plan_mix(sized: DataFrame, weights: tuple[float, ...], budget: float, ceiling: float) -> DataFrame:
    """Target, rate and seed of each source, from rows of (key, source, size)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, budget, ceiling)
                     .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                     .withColumnRenamed("source", "of"), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("of"))
    misses = F.array(*[
        F.struct(F.abs(F.sum(F.col("size") * _copies(F.col("key"), F.col("rate"), F.lit(s)))
                       - F.first("target")).alias("miss"), F.lit(s).alias("seed"))
        for s in range(SEEDS)])
    seeds = (sized.join(targets, same).groupBy("source")
             .agg(F.array_min(misses)["seed"].alias("seed")))
    return stored(seeds.join(targets, same)
                  .select("source", "source_size", "target", "rate", "seed"), "mix-plan")


def plan_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                ceiling: float = 2.0) -> DataFrame:
    """``docs`` as ``row`` with ``size``, ``source_size``, ``target`` and ``copies`` beside it.

    Null texts and texts without words have size 0; null sources form one source;
    rows with equal keys get equal decisions; an empty table gives no rows.
    """
    sized = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                        count_words(F.col(f"`{text}`")).alias("size"))
    plan = plan_mix(stored(sized, "mix-sizes"), weights, budget, ceiling)
    return (docs.select(packed(docs), count_words(F.col(f"`{text}`")).alias("size"))
            .join(plan, F.col(f"row.`{source}`").eqNullSafe(F.col("source")))
            .withColumn("copies", _copies(F.col(f"row.`{key}`"), F.col("rate"), F.col("seed")))
            .select("row", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`plan_copies` says."""
    planned = plan_copies(docs, **options).where("copies > 0")
    return (planned.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select("row.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document and how many of them the mix takes, repeats counted."""
    planned = plan_copies(read_documents(spark, root).select("doc_id", "text", "source"))
    return planned.select("row.doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))
