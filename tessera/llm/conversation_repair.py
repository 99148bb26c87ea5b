"""Repair of chat transcripts at the least cost, streamed turn by turn.

A sound conversation is an optional system turn and then pairs of user and assistant turns.
Turns may be kept, given the other role or deleted, and empty turns inserted. Which edits are
cheapest follows from dynamic programming over four states of that pattern. A conversation's turns
reach one task in order, and the task holds only the cheapest way into each state: its cost, its
place in ASCII order and a running checksum. The way back lies in one byte per turn and state; after
every ``BLOCK`` turns it leaves the task as a row of its own, so a giant conversation needs no more
memory than a short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
UNFINISHED = 5
#: Turns after which the way back leaves the task.
BLOCK = 1 << 16
#: States: nothing yet, after the system turn, after a user turn, after a pair.
START, LED, ASKED, PAIRED = range(4)
AFTER = {(START, "s"): LED, (START, "u"): ASKED, (LED, "u"): ASKED, (ASKED, "a"): PAIRED, (PAIRED, "u"): ASKED}
EXPECTED = {START: "user", LED: "user", ASKED: "assistant", PAIRED: "user"}
SOUND_PAIRS = {"su", "ua", "au"}
EDITS = [DELETE, INSERT + KEEP, INSERT + REROLE, KEEP, REROLE]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
BLOCKS = (f"key {{key}}, block long, ways array<struct<came:int,edits:string>>, final int, "
          f"{', '.join(c + ' long' for c in COUNTS)}, cost long, repaired_sha256 string")


@dataclass
class Way:
    """The cheapest edits that lead to a state; ``rank`` is their place in ASCII order among all states."""

    cost: int
    rank: int
    digest: hashlib._Hash


def _with_turn(way: Way, state: int, role: str, text: str) -> hashlib._Hash:
    digest = way.digest.copy()
    digest.update(f"{'' if state == START else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
    return digest


@dataclass
class Repair:
    """One conversation while its turns stream by."""

    ways: dict[int, Way] = field(default_factory=lambda: {START: Way(0, 0, hashlib.sha256())})
    back: bytearray = field(default_factory=bytearray)
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(COUNTS, 0))
    blocks: int = 0
    turns: int = 0
    lowest: int | None = None
    highest: int | None = None
    initial: str | None = None

    def count(self, turn: int | None, role: str, text: str, repeated: bool) -> str | None:
        """Note a turn's gaps and order, and return its first fault."""
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest, self.turns = turn, self.turns + 1
            self.counts["gaps"] = self.highest - self.lowest + 1 - self.turns
        if self.initial is not None and self.initial + role[:1] not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        last = text.rstrip(WHITE_SPACE)[-1:]
        fault = ("blank" if not last else "duplicate" if repeated else "truncated" if last not in ".!?" else None)
        if fault:
            self.counts[fault] += 1
        return fault

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Carry the cheapest ways over one more turn.

        More than one insertion before a turn never pays: two lead back to an equal or worse state.
        """
        best: dict[int, tuple[int, int, int, int]] = {}
        kept_cost = UNFINISHED if fault == "truncated" else 0
        for state, way in self.ways.items():
            offers = [(state, way.cost + COST[DELETE], 0)]
            if fault not in ("blank", "duplicate"):
                inserted = AFTER[state, EXPECTED[state][0]]
                for at, cost, shift in ((inserted, way.cost + kept_cost + COST[INSERT], 1),
                                        (state, way.cost + kept_cost, 3)):
                    if (at, role[:1]) in AFTER:
                        offers.append((AFTER[at, role[:1]], cost, shift))
                    offers.append((AFTER[at, EXPECTED[at][0]], cost + COST[REROLE], shift + 1))
            for new, cost, edit in offers:
                offer = (cost, way.rank, edit, state)
                if new not in best or offer < best[new]:
                    best[new] = offer
        order = {new: rank for rank, new in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
        ways, steps = {}, bytearray(4)
        for new, (cost, _, edit, came) in best.items():
            at, digest, edits = came, self.ways[came].digest, EDITS[edit]
            if edits[0] == INSERT:
                digest = _with_turn(self.ways[came], came, EXPECTED[came], "")
                at = AFTER[came, EXPECTED[came][0]]
            if edits != DELETE:
                digest = _with_turn(Way(0, 0, digest), at, role if edits[-1] == KEEP else EXPECTED[at], text)
            ways[new], steps[new] = Way(cost, order[new], digest), came << 3 | edit
        self.ways = ways
        self.back += steps

    def leave(self) -> list[dict]:
        """The ways through the turns since the last call, one for each state they end in."""
        found = []
        for state in range(4):
            edits, at = [], state
            if state in self.ways:
                for i in range(len(self.back) - 4, -1, -4):
                    step = self.back[i + at]
                    edits.append(EDITS[step & 7])
                    at = step >> 3
            found.append({"came": at, "edits": "".join(reversed(edits))})
        self.back.clear()
        self.blocks += 1
        return found

    def close(self) -> tuple[int, int, str, str]:
        """State, cost, last edits and checksum of the cheapest sound conversation."""
        ends = [(w.cost, w.rank, s, "", w.digest) for s, w in self.ways.items() if s in (START, PAIRED)]
        if ASKED in self.ways:
            way = self.ways[ASKED]
            ends.append((way.cost + COST[INSERT], way.rank, ASKED, INSERT, _with_turn(way, ASKED, "assistant", "")))
        cost, _, state, edits, digest = min(ends, key=lambda e: e[:2])
        return state, cost, edits, digest.hexdigest()


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of edits of each conversation, whose turns come one after the other."""
    key, current, schema = None, None, None

    def rows(found: list[tuple[object, dict]]) -> pa.RecordBatch:
        columns = {c: [row.get(c) for _, row in found] for c in ("block", "ways", "final", *COUNTS, "cost", "repaired_sha256")}
        ways = pa.array(columns.pop("ways"), pa.list_(pa.struct([("came", pa.int32()), ("edits", pa.string())])))
        types = {"final": pa.int32(), "repaired_sha256": pa.string()}
        arrays = {"key": pa.array([k for k, _ in found], schema), "block": pa.array(columns.pop("block"), pa.int64()),
                  "ways": ways, **{c: pa.array(v, types.get(c, pa.int64())) for c, v in columns.items()}}
        return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))

    def last(repair: Repair) -> dict:
        state, cost, edits, digest = repair.close()
        ways = repair.leave()
        ways[state]["edits"] += edits
        return {"block": repair.blocks, "ways": ways, "final": state, **repair.counts, "cost": cost,
                "repaired_sha256": digest}

    for batch in batches:
        schema, done = batch.column("key").type, []
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "role", "text", "copy", "present")),
                       strict=True):
            if current is None or row[0] != key:
                if current is not None:
                    done.append((key, last(current)))
                key, current = row[0], Repair()
            _, turn, role, text, copy, present = row
            if present:
                current.add(role, text, current.count(turn, role, text, copy > 1))
                if len(current.back) >= 4 * BLOCK:
                    ways = current.leave()
                    done.append((key, {"block": current.blocks, "ways": ways}))
        if done:
            yield rows(done)
    if current is not None:
        yield rows([(key, last(current))])


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           present: Column | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    Returns ``key``, ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their
    first fault, ``illegal`` pairs of roles, ``cost``, ``audit`` (the edits' initials in order) and the
    ``repaired_sha256`` of the lines ``role:text``. Blank and duplicate turns are always deleted.

    Turns with a null number come first; turns that share a number go by role and text. A null role
    or text counts as one space, and a role without an initial can't be kept. Rows with a null key are one
    conversation. Where ``present`` is false the turn doesn't count, but its conversation is still
    returned. An empty table gives no rows.
    """
    rows = turns.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"),
        (F.lit(True) if present is None else present).alias("present")).repartition("key")
    # The window sorts within the tasks that the conversations are dealt to; it needs no shuffle of its own.
    same = Window.partitionBy("key", "present", "role", "text").orderBy("turn")
    ordered = rows.withColumn("copy", F.row_number().over(same)).sortWithinPartitions(
        "key", "turn", "role", "text", "copy")
    blocks = ordered.mapInArrow(_stream, BLOCKS.format(key=rows.schema["key"].dataType.simpleString()))
    whole = blocks.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("block", "ways")), asc=False).alias("blocks"),
        *[F.max(c).alias(c) for c in ("final", *COUNTS, "cost", "repaired_sha256")])
    start = F.struct(F.col("final").alias("state"), F.lit("").alias("edits"))
    back = lambda after, block: F.struct(
        block["ways"][after["state"]]["came"].alias("state"),
        F.concat(block["ways"][after["state"]]["edits"], after["edits"]).alias("edits"))
    return whole.withColumn("audit", F.aggregate("blocks", start, back)["edits"]).select(
        "key", *COUNTS, "cost", "audit", "repaired_sha256")


def repaired_turns(turns: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The mended conversations: ``key``, ``place`` (from 0), ``role`` and ``text``, by the audits of :func:`repair`."""
    rows = turns.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"))
    rows = rows.withColumn("row", F.row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text")))
    order = Window.partitionBy("of").orderBy("step")
    edits = (repairs.select(F.col("key").alias("of"), F.posexplode(F.split("audit", "")).alias("step", "edit"))
             .where("edit <> ''").withColumn("at", F.sum(F.when(F.col("edit") != INSERT, 1).otherwise(0)).over(order))
             .withColumn("at", F.when(F.col("edit") != INSERT, F.col("at"))).where(F.col("edit") != DELETE))
    placed = (edits.join(rows, F.col("of").eqNullSafe(F.col("key")) & (F.col("at") == F.col("row")), "left")
              .withColumn("place", F.row_number().over(order) - 1)
              .withColumn("led", F.max(F.when((F.col("edit") == KEEP) & F.col("role").startswith("s"), 1).otherwise(0))
                          .over(Window.partitionBy("of"))))
    expected = F.when((F.col("place") - F.col("led")) % 2 == 0, "user").otherwise("assistant")
    return placed.select(F.col("of").alias("key"), "place",
                         F.when(F.col("edit") == KEEP, F.col("role")).otherwise(expected).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
