"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks come from exact k-means rounds in whole numbers. Most parts keep their entry
from round to round, so each part remembers its few closest entries in order, with a lower
bound on the distance of each, and one outer bound for all other entries. When entries move, the
bounds shrink by as much. A part whose own entry is closer than every bound needs no search;
otherwise the remembered entries are measured, and all entries only if the outer bound gives way.
Comparisons are made with squared whole distances, so no rounding decides a tie. How many entries
are worth remembering follows from how many the round before had to look at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import held, scratch

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Entries remembered at first; later rounds remember as many as serve this share of parts.
REMEMBERED, SERVED = 16, 0.98
_INDEX_BITS = 8
_FAR = 1 << 27
STATE = "key {key}, label {label}, vector array<int>, near array<int>, low array<int>, reach array<int>, code binary, error long"

Part = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances: every sum stays below 2 ** 53."""
    return ((points ** 2).sum(-1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(-1)).astype(np.int64)


def _ranked(squares: np.ndarray, index: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes and floor distances of the ``kept`` closest, ties by index, and the next distance."""
    keyed = (squares << _INDEX_BITS) | index
    if kept < keyed.shape[1]:
        keyed = np.partition(keyed, kept, axis=1)
        beyond = np.sqrt(keyed[:, kept] >> _INDEX_BITS).astype(np.int64)
    else:
        beyond = np.full(len(keyed), _FAR)
    first = np.sort(keyed[:, :kept], axis=1)
    return first & ((1 << _INDEX_BITS) - 1), first >> _INDEX_BITS, beyond


def search(points: np.ndarray, entries: np.ndarray, kept: int) -> Part:
    """The ``kept`` closest entries of each point, bounds for those after the first and for all others,
    how many bounds had to be passed, and the squared distance to the closest."""
    near, squares, beyond = _ranked(_squares(points, entries), np.arange(len(entries)), kept)
    low = np.concatenate((np.sqrt(squares[:, 1:]).astype(np.int64), beyond[:, None]), axis=1)
    return near, low, np.full(len(points), kept), squares[:, 0]


def update(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
           kept: int) -> Part:
    """:func:`search` after entries moved by at most ``moved``, from the remembered ``near`` and ``low``."""
    low = np.concatenate((low[:, :-1] - moved[near[:, 1:]], low[:, -1:] - moved.max()), axis=1)
    low = np.maximum(np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1], 0)
    own = ((points - entries[near[:, 0]]) ** 2).sum(-1).astype(np.int64)
    reach = (own[:, None] >= low ** 2).sum(1)
    near, low = near[:, :kept].copy(), low[:, :kept].copy()
    among = np.flatnonzero((reach > 0) & (reach < kept))
    if len(among):
        far = points[among][:, None] - entries[near[among]]
        near[among], squares, _ = _ranked((far ** 2).sum(-1).astype(np.int64), near[among], kept)
        low[among, :-1], own[among] = np.sqrt(squares[:, 1:]).astype(np.int64), squares[:, 0]
    anywhere = np.flatnonzero(reach >= kept)
    if len(anywhere):
        near[anywhere], low[anywhere], _, own[anywhere] = search(points[anywhere], entries, kept)
    return near, low, reach, own


def _cuts(width: int) -> list[slice]:
    """Equal consecutive parts; if the width is no multiple of their number, some are one longer."""
    at = [width * p // PARTS for p in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(at[:-1], at[1:], strict=True)]


def _largest(width: int) -> int:
    """Largest component for which squared distances and their sums stay exact."""
    return 1 << (51 - (-(-width // PARTS)).bit_length()) // 2


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    values = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                                    pa.array(values.ravel().astype(np.int32)))


def _assign(rows: DataFrame, books: np.ndarray, before: np.ndarray | None, kept: int) -> DataFrame:
    """Every vector with its entries in ``books``; ``before`` has the books of the last assignment."""
    cuts = _cuts(books.shape[1])
    moved = None if before is None else [
        np.ceil(np.sqrt(((books[:, c] - before[:, c]) ** 2).sum(-1))).astype(np.int64) for c in cuts]
    shared = rows.sparkSession.sparkContext.broadcast((books.astype(np.float64), moved))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, moves = shared.value
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = _matrix(batch.column("vector"), n)
            if moves:
                near, low = (_matrix(batch.column(c), n).astype(np.int64).reshape(n, PARTS, -1) for c in ("near", "low"))
            parts = []
            for p, cut in enumerate(cuts):
                points = vectors[:, cut].astype(np.float64)
                parts.append(update(points, entries[:, cut], moves[p], near[:, p], low[:, p], kept) if moves
                             else search(points, entries[:, cut], kept))
            near, low, reach, error = (np.stack(x, axis=1) for x in zip(*parts, strict=True))
            code = [row.tobytes() for row in near[:, :, 0].astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), batch.column("vector"), _lists(near), _lists(low),
                 _lists(reach), pa.array(code, pa.binary()), pa.array(error.sum(1))],
                names=["key", "label", "vector", "near", "low", "reach", "code", "error"])

    types = {c: rows.schema[c].dataType.simpleString() for c in ("key", "label")}
    return rows.mapInArrow(assign, STATE.format(**types))


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Floor of the mean of the parts of every entry; unused entries stay."""
    size, width = books.shape
    cuts = _cuts(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((size, width), np.int64), np.zeros((size, PARTS), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), batch.num_rows)
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, PARTS)
                for p, cut in enumerate(cuts):
                    np.add.at(total[:, cut], codes[:, p], vectors[:, cut])
                    count[:, p] += np.bincount(codes[:, p], minlength=size)
        entry, place = np.nonzero(np.concatenate([np.repeat(count[:, p:p + 1], c.stop - c.start, axis=1)
                                                  for p, c in enumerate(cuts)], axis=1))
        part = np.repeat(np.arange(PARTS), [c.stop - c.start for c in cuts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry), pa.array(place), pa.array(total[entry, place]), pa.array(count[entry, part[place]])],
            names=["entry", "place", "total", "n"])

    sums = (state.select("vector", "code").mapInArrow(add, "entry long, place long, total long, n long")
            .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
    entry, place, total, n = (sums[c].to_numpy() for c in ("entry", "place", "total", "n"))
    books = books.copy()
    books[entry, place] = total // n
    return books


def _worth_keeping(state: DataFrame, kept: int) -> int:
    """How many remembered entries spared nearly all parts a full search."""
    reach = dict(state.select(F.explode("reach").alias("r")).groupBy("r").count().collect())
    served, wanted = 0, SERVED * sum(reach.values())
    for r in range(kept):
        served += reach.get(r, 0)
        if served >= wanted:
            return min(kept, max(2, r + 1))
    return kept


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> tuple[DataFrame, int]:
    """``key``, ``label`` and ``vector`` in whole numbers, and the length that most vectors have."""
    usable = F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector")).where(usable)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    width = common["n"] if common else 0
    limit = float(_largest(width))
    whole = lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x * SCALE))).cast("int")
    return rows.where(F.size("vector") == width).withColumn("vector", F.transform("vector", whole)), width


def encode(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``label``, ``code`` (hex), ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    Vectors that are null or hold a null or non-finite component are left out, as are those whose
    length differs from the most common one. Larger components count as that size up to which all
    distances stay exact: 8,192 for 64 components, 2,048 for 1,024. A ``label_error`` beyond a long is null. Codebooks start from the smallest keys, a null key last;
    rows that share a key start in the order of their vectors. Fewer vectors than entries make smaller
    codebooks. Repeated rows count one by one. An empty table gives no rows.
    """
    rows, width = whole_vectors(vectors, key, vector, label)
    first = rows.orderBy(F.asc_nulls_last("key"), "vector").select("vector").limit(ENTRIES).collect()
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), width)
    with scratch(vectors.sparkSession) as brief:
        before, kept, state = None, min(REMEMBERED, max(len(books), 1)), rows
        for turn in range(ROUNDS + 1 if len(books) else 0):
            last, state = state, brief(_assign(state, books, before, kept), "assigned")
            brief.drop(last)
            if turn < ROUNDS:
                kept = _worth_keeping(state, kept) if turn else kept
                before, books = books, _means(state, books)
        if not len(books):
            state = rows.select("key", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        coded = held(state.select("key", "label", F.lower(F.hex("code")).alias("code"), "error"))
    parts = ",".join(str(x) for cut in _cuts(width) for entry in books[:, cut].tolist() for x in entry)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "key", "label", "code", "error", "label_error",
        F.lit(hashlib.sha256(parts.encode()).hexdigest()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings."""
    return encode(spark.read.parquet(f"{root}/embeddings.parquet")).withColumnRenamed("key", "vec_id").drop("label")
