"""Removal of passages that an earlier document has already, word for word.

Every stretch of ``WINDOW`` words has an anchor, the five-word shingle in it with the smallest hash,
so equal stretches have equal anchors. Anchors found in one document only can't belong to a
repeated passage and are left out first; that needs hashes alone. The passages around the other
anchors are the reference text. It lies in shards by anchor: within a shard the
passages stream by in the order of their documents, and a suffix automaton of all earlier ones gives
for every word the longest match that ends there. Matches of at least ``WINDOW`` words are marked, and new
text extends the automaton. So each automaton meets only the passages that can match it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.common import WORD_PATTERN, read_documents
from tessera.llm.shingles import WORDS, groups, mix, word_hashes

WINDOW = 13
_WORD = re.compile(WORD_PATTERN)


def anchors(texts: list[str], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same anchor: text number, anchor, first word, number of windows."""
    words, owner = word_hashes(texts)
    size = len(words) - window + 1
    if size <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    shingle = np.zeros(len(words) - WORDS + 1, np.uint64)
    for k in range(WORDS):
        shingle = mix(shingle + words[k:len(shingle) + k] + np.uint64(k))
    lowest = shingle[:size].copy()
    for k in range(1, window - WORDS + 1):
        np.minimum(lowest, shingle[k:size + k], out=lowest)
    inside = owner[:size] == owner[window - 1:]
    new = inside & np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (owner[1:size] != owner[:size - 1])))
    first = np.flatnonzero(new)
    after = np.cumsum(inside)[np.append(first[1:], size) - 1]
    count = np.bincount(owner, minlength=len(texts))
    begin = np.cumsum(count) - count
    return (owner[first], lowest[first].astype(np.int64), first - begin[owner[first]],
            np.diff(np.concatenate(([0], after))))


class Automaton:
    """Suffix automaton of the word sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[str]) -> None:
        """Extend the automaton by all stretches of ``words``."""
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: str) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = (known if self.length[known] == self.length[last] + 1
                                else self._split(last, word, known))
        return state

    def _split(self, last: int, word: str, known: int) -> int:
        """A state for the shorter stretches of ``known``, those that ``last`` reaches by ``word``."""
        state = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _state(self, following: dict[str, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def matches(self, words: list[str]) -> list[int]:
        """For every word the length of the longest known stretch that ends with it."""
        state = size = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            following = self.next[state].get(word)
            state, size = (0, 0) if following is None else (following, size + 1)
            found.append(size)
        return found


def _known_spans(words: list[str], automaton: Automaton, window: int) -> list[tuple[int, int]]:
    """Maximal spans of ``words`` (first, end) covered by known stretches of at least ``window`` words."""
    spans: list[tuple[int, int]] = []
    for end, size in enumerate(automaton.matches(words), 1):
        if size >= window:
            first = end - size
            if spans and first <= spans[-1][1]:
                first = min(first, spans.pop()[0])
            spans.append((first, end))
    return spans


def _with_anchors(rows: DataFrame, window: int) -> DataFrame:
    """Each ``key`` with the distinct anchors of its text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in groups(batch.column("text").to_pylist()):
                owner, anchor, *_ = anchors(group, window)
                order = np.lexsort((anchor, owner))
                owner, anchor = owner[order], anchor[order]
                new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])))[:len(owner)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(owner[new] + start)), pa.array(anchor[new])], names=["key", "anchor"])
                start += len(group)

    return rows.select("key", "text").mapInArrow(
        find, f"key {rows.schema['key'].dataType.simpleString()}, anchor long")


def _passages(found: DataFrame, window: int) -> DataFrame:
    """The words around every anchor in the column ``wanted``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("wanted"), strict=True)):
                text = text.as_py()
                _, anchor, start, count = anchors([text], window)
                shared = np.flatnonzero(np.isin(anchor, wanted.values.to_numpy()))
                words, at = _WORD.findall(text), pa.array(np.full(len(shared), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(at), batch.column("version").take(at),
                     pa.array((anchor[shared] >> 32).astype(np.int32)),
                     pa.array(start[shared].astype(np.int32)),
                     pa.array([" ".join(words[start[i]:start[i] + count[i] + window - 1]) for i in shared], pa.string())],
                    names=["key", "version", "shard", "start", "passage"])

    key = found.schema["key"].dataType.simpleString()
    return found.mapInArrow(cut, f"key {key}, version int, shard int, start int, passage string")


def _known(passages: DataFrame, window: int) -> DataFrame:
    """Spans (start, end) of words of each document that an earlier document has too."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = document = automaton = None
        seen: set[str] = set()
        waiting: list[str] = []
        for batch in batches:
            rows, starts, ends = [], [], []
            for row, (part, key, start, passage) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("shard", "key", "start", "passage")), strict=True)):
                if part != shard:
                    shard, document, automaton, seen, waiting = part, key, Automaton(), set(), []
                if key != document:
                    for text in waiting:
                        automaton.add(text.split(" "))
                    seen.update(waiting)
                    document, waiting = key, []
                words = passage.split(" ")
                spans = [(0, len(words))] if passage in seen else _known_spans(words, automaton, window)
                if spans != [(0, len(words))]:
                    waiting.append(passage)
                rows += [row] * len(spans)
                starts += [start + a for a, _ in spans]
                ends += [start + b for _, b in spans]
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(at), batch.column("version").take(at), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32())], names=["key", "version", "start", "end"])

    key = passages.schema["key"].dataType.simpleString()
    return passages.mapInArrow(stream, f"key {key}, version int, start int, end int")


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept", StringType())]))
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The words of a text outside ``spans``, joined by one space."""
    found = []
    for value, cuts in zip(text, spans, strict=True):
        words = _WORD.findall(value.as_py() or "")
        removed = np.zeros(len(words), bool)
        for cut in cuts.as_py() or []:
            removed[cut["start"]:cut["end"]] = True
        kept = [words[i] for i in np.flatnonzero(~removed)] if removed.any() else words
        found.append((len(words), len(words) - len(kept), " ".join(kept)))
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``, the text without what earlier documents have.

    A word goes if it lies in ``window`` consecutive words (five at least) that also stand in a
    document with a smaller key. Words are compared as they are, and passages as they were before any
    removal. Null and empty texts have no words. Rows with a null key stay whole; rows that share a key
    don't count as earlier than each other. An empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    found = _with_anchors(rows.where("key IS NOT NULL"), window)
    # Tells texts apart that share a key; nearly always 1.
    version = F.dense_rank().over(Window.partitionBy("key").orderBy("text"))
    keyed = rows.where("key IS NOT NULL").withColumn("version", version)
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = found.join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("wanted"))
    passages = _passages(keyed.join(wanted, "key"), window)
    known = (_known(passages.repartition("shard").sortWithinPartitions("shard", "key"), window)
             .groupBy("key").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans")))
    spans = F.lit(None).cast(known.schema["spans"].dataType)
    marked = keyed.join(known, "key", "left").select("key", "version", "text", "spans").union(
        rows.where("key IS NULL").select("key", F.lit(1), "text", spans))
    own = F.filter("spans", lambda s: s["version"] == F.col("version"))
    return marked.withColumn("clean", without_spans("text", own)).select("key", "clean.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document earlier ones have, and a checksum of the rest."""
    return drop_repeated_passages(read_documents(spark, root)).select(
        F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
