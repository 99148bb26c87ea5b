"""Near-duplicate texts by ProbMinHash, banding and verification.

Each distinct five-word shingle of a text starts a Poisson process whose rate
is its weight, 1 + ln(occurrences). An arrival lands in a random component of
the signature; the first arrival in a component leaves its shingle there, and
processes stop once no component can change. Two texts then agree in a
component with their probability Jaccard similarity. Bands of components are
hashed to buckets, and texts that share a bucket are compared exactly.

Large groups never meet pair by pair. Equal texts count once. In every bucket
all texts are compared with one of them, the leader; buckets that still hold texts
of several classes get a second leader for those outside its class. Texts of different
classes that are still together then, such as pages of one template, are joined exactly
by their rarest shingles. Classes are the
connected components of the links.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tessera.llm.common import read_documents, scratch, stored
from tessera.llm.rare_shingles import similar_candidates
from tessera.llm.shingles import GROUP, groups, jaccard, mix, shingle_keys, split_keys

SIMILARITY = 0.8
#: A pair at the threshold shares no band with a probability of (1 - 0.8 ** ROWS) ** BANDS, 3e-6.
BANDS, ROWS = 32, 5


def signatures(texts: list[str]) -> np.ndarray:
    """ProbMinHash signature of each text, one row of BANDS * ROWS shingles; 0 without words."""
    size = BANDS * ROWS
    keys, counts = shingle_keys(texts)
    owner, shingle = split_keys(keys)
    weight = 1 + np.log(counts)
    earliest, holder = np.full(len(texts) * size, np.inf), np.zeros(len(texts) * size, np.uint64)
    time, turn = np.zeros(len(keys)), 0
    single = np.bincount(owner, minlength=len(texts)) == 1
    holder.reshape(-1, size)[owner[single[owner]]] = shingle[single[owner], None]
    live = np.flatnonzero(~single[owner])
    owner, shingle, weight, time = owner[live], shingle[live], weight[live], time[live]
    while len(owner):
        turn += 1
        draw = mix(shingle + np.uint64(turn * 0xD1342543DE82EF95 % (1 << 64)))
        time = time - np.log(((draw & np.uint64((1 << 40) - 1)).astype(float) + 1) / (1 << 40)) / weight
        place = owner * size + ((draw >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = earliest[place] == time
        holder[place[first]] = shingle[first]
        live = time < earliest.reshape(-1, size).max(axis=1)[owner]
        owner, shingle, weight, time = owner[live], shingle[live], weight[live], time[live]
    return holder.reshape(-1, size)


@F.arrow_udf(ArrayType(LongType()))
def buckets(text: pa.Array) -> pa.Array:
    """Bucket of each band of a text; none for a text without words."""
    found = []
    for group in groups(text.to_pylist()):
        signature = signatures(group).reshape(len(group), BANDS, ROWS)
        bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(group), BANDS))
        for k in range(ROWS):
            bucket = mix(bucket + signature[:, :, k] + np.uint64(k + 1))
        empty = ~signature.any(axis=(1, 2))
        found += [None if e else b for e, b in zip(empty, bucket.astype(np.int64), strict=True)]
    return pa.array(found, pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the five-word shingles of two texts."""
    left, right, found, start = left.to_pylist(), right.to_pylist(), [], 0
    size = 0
    for end in range(1, len(left) + 1):
        size += len(left[end - 1]) + len(right[end - 1])
        if size >= GROUP or end == len(left):
            found.append(jaccard(left[start:end], right[start:end]))
            start, size = end, 0
    return pa.array(np.concatenate(found) if found else [], pa.float64())


def connect(links: DataFrame, store: scratch) -> DataFrame:
    """Smallest member (``class``) of the connected component of each ``node`` of links (a, b)."""
    edges = store(links.union(links.select("b", "a")).distinct(), "links")
    lower = store(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("class"))
                  .select(F.col("a").alias("node"), F.col("a").alias("old"), "class"), "labels")
    while not lower.where("old <> class").isEmpty():
        labels = lower.select("node", "class")
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("class").alias("near")))
        nearer = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        roots = labels.select(F.col("node").alias("root"), F.col("class").alias("higher"))
        last, lower = lower, store(nearer.join(roots, F.col("class") == F.col("root"), "left")
                                   .select("node", "old", F.least("class", "higher").alias("class")), "labels")
        store.drop(last)
    store.drop(edges)
    return lower


def _classed(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    if classes is None:
        return members.withColumn("class", F.col("id"))
    return (members.join(classes.select("node", "class"), F.col("id") == F.col("node"), "left")
            .select("bucket", "id", F.coalesce("class", "id").alias("class")))


def _mixed(members: DataFrame, classes: DataFrame | None, led: DataFrame) -> DataFrame:
    """Buckets with texts of several classes, each text with its ``similarity`` to the bucket's ``first`` leader."""
    members = _classed(members, classes)
    mixed = (members.groupBy("bucket").agg(
        F.min(F.struct("id", "class")).alias("one"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low < high").select(F.col("bucket").alias("of"), F.col("one.id").alias("first"),
                                    F.col("one.class").alias("first_class")))
    return members.join(mixed, F.col("bucket") == F.col("of")).join(
        led, (F.col("first") == F.col("a")) & (F.col("id") == F.col("b")), "left").select(
        "bucket", "id", "class", "first", "first_class",
        F.when(F.col("id") == F.col("first"), 1.0).otherwise(F.col("similarity")).alias("similarity"))


def _pairs_with_first(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the smallest id of every bucket and each other one there."""
    first = members.groupBy("bucket").agg(F.min("id").alias("a")).withColumnRenamed("bucket", "of")
    return members.join(first, (F.col("bucket") == F.col("of")) & (F.col("id") != F.col("a"))).select(
        "a", F.col("id").alias("b")).distinct()


def _pairs_with_next(mixed: DataFrame, order: Column) -> DataFrame:
    """Pairs (a, b) of the text of every bucket that is last in ``order`` and those there of other classes.

    Texts whose similarities to the first leader are too far apart for near duplicates don't meet.
    """
    leaders = mixed.where("id <> first").groupBy("bucket").agg(
        F.max(F.struct(order.alias("order"), "id", "class", "similarity")).alias("leader")).select(
        F.col("bucket").alias("of"), F.col("leader.id").alias("leader"), F.col("leader.class").alias("leader_class"),
        F.col("leader.similarity").alias("leader_similarity"))
    return mixed.join(leaders, (F.col("bucket") == F.col("of")) & (F.col("class") != F.col("leader_class")) & (
        F.abs(F.col("similarity") - F.col("leader_similarity")) <= 1 - SIMILARITY + 1e-9)).select(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of ids with the ``similarity`` of their ``texts``."""
    left = pairs.join(texts.toDF("a", "left"), "a")
    right = pairs.join(texts.toDF("b", "right"), "b")
    return left.join(right, ["a", "b"]).select("a", "b", text_similarity("left", "right").alias("similarity"))


def _apart(mixed: DataFrame) -> DataFrame:
    """Texts that may be near duplicates of a text of another class: ``id``, ``class``, one ``leader``
    they were compared with and how ``alike`` they are to it.

    One minus the similarity is a distance, so two texts whose similarities to a bucket's first leader are further
    apart than near duplicates can be are none. That rules out most copies of a text where others only
    share a part of it.
    """
    same = F.col("class") == F.col("first_class")
    other = lambda c: F.when(~same, F.col(c))
    reach = mixed.groupBy("bucket").agg(
        F.min(F.when(same, F.col("similarity"))).alias("least_same"), F.max(other("similarity")).alias("most_other"),
        (F.min(other("class")) < F.max(other("class"))).alias("others")).withColumnRenamed("bucket", "of")
    apart = 1 - SIMILARITY + 1e-9
    possible = F.when(same, F.col("similarity") <= F.col("most_other") + apart).otherwise(
        F.col("others") | (F.col("least_same") <= F.col("similarity") + apart))
    return mixed.join(reach, F.col("bucket") == F.col("of")).where(possible).groupBy("id", "class").agg(
        F.min(F.struct("first", "similarity")).alias("one")).select(
        "id", "class", F.col("one.first").alias("leader"), F.col("one.similarity").alias("alike"))


def _link(members: DataFrame, texts: DataFrame, store: scratch) -> DataFrame | None:
    """Classes of the ``texts`` (id, text) that share buckets; none if no two are near duplicates."""
    links = classes = None

    def compare(pairs: DataFrame, among: DataFrame) -> DataFrame:
        nonlocal links, classes
        compared = store(_compared(pairs, among), "compared-pairs")
        store.drop(pairs)
        found = compared.where(F.col("similarity") >= SIMILARITY).select("a", "b")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            last, classes = classes, connect(links, store)
            store.drop(last)
        return compared

    led = compare(store(_pairs_with_first(members), "pairs"), texts)
    # The text most like the first leader: among copies that were each changed on their own, the original or
    # the copy nearest to it.
    mixed = store(_mixed(members, classes, led), "mixed-buckets")
    compare(store(_pairs_with_next(mixed, F.col("similarity")), "pairs"), texts)
    store.drop(mixed)
    mixed = store(_mixed(members, classes, led), "mixed-buckets")
    apart = store(texts.join(_apart(mixed), "id"), "apart")
    compare(similar_candidates(apart, SIMILARITY, store), apart.select("id", "text"))
    return classes


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``key`` and ``class``, the smallest key among the near duplicates of a row's text.

    Equal texts are one class whatever their length. Null texts and rows with a null key
    stand alone. Repeated rows come back as often as they are there; an empty table gives no rows.
    The result reads two tables made by ``store``; all others are removed before it returns.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    sketched = store(rows.select("key", F.md5("text").alias("digest"), buckets("text").alias("buckets")),
                     "sketches")
    with scratch(docs.sparkSession) as brief:
        texts = brief(sketched.where("digest IS NOT NULL AND key IS NOT NULL").groupBy("digest")
                      .agg(F.min(F.struct("key", "buckets")).alias("one"))
                      .select("digest", F.col("one.key").alias("id"), "one.buckets"), "distinct-texts")
        members = texts.select("id", F.explode("buckets").alias("bucket"))
        shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            F.col("bucket").alias("of"))
        members = brief(members.join(brief(shared, "shared-buckets"), F.col("bucket") == F.col("of"))
                        .select("bucket", "id"), "bucket-members")
        wanted = brief(members.select("id").distinct(), "compared")
        compared = brief(rows.join(wanted, F.col("key") == F.col("id")).select("id", "text")
                         .dropDuplicates(["id"]), "compared-texts")
        classes = _link(members, compared, brief)
        ids = texts.select("digest", "id")
        if classes is not None:
            ids = ids.join(classes, F.col("id") == F.col("node"), "left").select(
                "digest", F.coalesce("class", "id").alias("id"))
        known = store(ids.withColumnRenamed("digest", "of"), "classes")
    return (sketched.join(known, (F.col("digest") == F.col("of")) & F.col("key").isNotNull(), "left")
            .select("key", F.coalesce("id", "key").alias("class")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every class of near duplicates; rows without a key all stay.

    ``key`` tells documents apart: of rows that share one, a single row stays.
    """
    with scratch(docs.sparkSession) as brief:
        heads = stored(near_duplicates(docs, key, text, brief).where("key = class")
                       .select(F.col("class").alias("_head")).distinct(), "kept-keys")
    return (docs.join(heads, F.col(f"`{key}`") == F.col("_head")).drop("_head").dropDuplicates([key])
            .union(docs.where(F.col(f"`{key}`").isNull())))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicates(read_documents(spark, root)).toDF("doc_id", "class_id")
