"""Packing tokenised documents into training sequences of a fixed capacity.

Documents are tokenised once; those longer than a sequence are cut. The plan
looks at lengths only: best fit over the number of pieces of each length,
which has at most ``capacity`` entries however many documents there are. Many
sequences share one layout, so the plan stays small too. It gives the pieces
of a length their places by rank: rank within length, counted per task and
offset by the tasks before it, finds a piece's sequence and offset.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.common import read_documents, stored

#: How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 0
ADDED_TOKEN = "<|endoftext|>"
PIECES = "key {key}, piece int, start long, length int, ids binary, task int, place long"
_RANK_BITS = 48


class Vocabulary(NamedTuple):
    """One byte-level vocabulary in two forms: lines of base64 token, space and id, and a tokenizer's JSON."""

    ranks: bytes
    tokenizer: bytes


def load_encoding(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """The token ids of a text.

    The vocabulary's added token takes the id after the ranks; a text may spell it out.
    The fast encoder gives up on runs of about a million white-space characters; such a text goes
    to the slower one, whose ids are the same.
    """
    merged = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={ADDED_TOKEN: max(merged.values()) + 1},
                             mergeable_ranks=merged)
    patient = cache(lambda: tokenizers.Tokenizer.from_buffer(vocabulary.tokenizer))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            return np.array(patient().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenize(docs: DataFrame, vocabulary: Vocabulary, capacity: int, key: str, text: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each text, an end mark included.

    ``ids`` holds little-endian unsigned 32-bit ids. ``place`` counts a task's earlier
    pieces of the same length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = load_encoding(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, starts, lengths, pieces, ids, places = [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                tokens = np.append(encode(value.as_py() or ""), END_OF_TEXT)
                data = tokens.astype("<u4").tobytes()
                ends = range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends if len(tokens) > capacity else [len(tokens)]):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(data[4 * start:4 * end])
                    places.append(seen[end - start])
                    seen[end - start] += 1
                    start = end
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(ids, pa.binary()),
                 pa.array([task] * len(rows), pa.int32()), pa.array(places, pa.int64())],
                names=["key", "piece", "start", "length", "ids", "task", "place"])

    narrow = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return narrow.mapInArrow(cut, PIECES.format(key=narrow.schema["key"].dataType.simpleString()))


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit plan for ``counts`` pieces of each length.

    A layout takes the longest piece left, then again and again the longest that
    still fits, and serves as many sequences as the counts allow. Rows are
    (length, first rank, pieces a sequence, first sequence, offset), by length and rank.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths, given, plan, sequences = sorted(left), dict.fromkeys(left, 0), [], 0
    while lengths:
        layout, used = [], 0
        at = len(lengths) - 1
        while at >= 0:
            length = lengths[at]
            n = min(left[length], (capacity - used) // length)
            layout.append((length, n, used))
            used += n * length
            at = min(at, bisect_right(lengths, capacity - used)) - 1
        times = min(left[length] // n for length, n, _ in layout)
        for length, n, offset in layout:
            plan.append((length, given[length], n, sequences, offset))
            given[length] += n * times
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
        sequences += times
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Sequence and offset of every piece of every document.

    Returns ``key``, ``piece`` (from 0), ``start`` in the document, ``length``, ``ids``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text is one piece with the end
    mark alone; repeated rows are packed one by one; an empty table gives no rows.
    """
    pieces = stored(tokenize(docs, vocabulary, capacity, key, text)
                    .withColumn("ids_crc32", F.crc32("ids")), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "ranks")
    counts = {r[0]: r[1] for r in starts.groupBy("length").agg(F.sum("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows, size, rank = plan.value, length.to_numpy().astype(np.int64), rank.to_numpy()
        found = rows[np.searchsorted((rows[:, 0] << _RANK_BITS) + rows[:, 1],
                                     (size << _RANK_BITS) + rank, side="right") - 1]
        sequence, within = np.divmod(rank - found[:, 1], found[:, 2])
        return pa.StructArray.from_arrays(
            [pa.array(found[:, 3] + sequence), pa.array(found[:, 4] + within * size)], ["sequence_id", "offset"])

    return (pieces.join(starts.drop("n"), ["length", "task"])
            .withColumn("slot", slot("length", F.col("before") + F.col("place")))
            .select("key", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                    "slot.sequence_id", "slot.offset"))


def read_ranks(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    base = Path(folder or os.environ["TOKENIZER_DIR"])
    return Vocabulary((base / "byte_bpe_50k.tiktoken").read_bytes(), (base / "byte_bpe_50k.json").read_bytes())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the pieces of every document lie in sequences of 2048 tokens."""
    return pack(read_documents(spark, root), read_ranks()).drop("ids").withColumnRenamed("key", "doc_id")
