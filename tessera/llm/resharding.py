"""Resharding a stored table while moving as few bytes as possible.

Every file of the table gets a home among the new shards, so that these are about
equally full. A minimum-cost flow from what the homes hold to what they should hold, where
staying is free and moving costs its bytes, says how much each shard sends where. The
surplus is cut from as few files as will do: their rows fall into blocks, which are dealt out
by the flow and written anew. All other files stay as they are. Only the sizes of files
and of the blocks of cut files reach the Spark driver.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.sources.store import shared_folder


def min_cost_flow(supply: dict, capacity: dict, cost) -> dict[tuple, int]:
    """Amounts by (from, to) that bring all ``supply`` into ``capacity`` at the least total cost.

    Successive cheapest paths, found by relaxing the edges of the residual graph.
    """
    left, room, flow = dict(supply), dict(capacity), defaultdict(int)
    while any(left.values()):
        best = {("from", s): (0, None) for s, amount in left.items() if amount}
        changed = True
        while changed:
            changed = False
            for s in supply:
                for t in capacity:
                    price = cost(s, t)
                    steps = [(("from", s), ("to", t), price)]
                    if flow[s, t]:
                        steps.append((("to", t), ("from", s), -price))
                    for a, b, c in steps:
                        if a in best and (b not in best or best[a][0] + c < best[b][0]):
                            best[b], changed = (best[a][0] + c, a), True
        goal = min((t for t in capacity if room[t]), key=lambda t: best["to", t][0])
        path = [("to", goal)]
        while best[path[-1]][1]:
            path.append(best[path[-1]][1])
        path.reverse()
        steps = list(zip(path, path[1:], strict=False))
        amount = min(left[path[0][1]], room[goal],
                     *(flow[b[1], a[1]] for a, b in steps if a[0] == "to"), supply[path[0][1]])
        for a, b in steps:
            if a[0] == "from":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[goal] -= amount
    return {k: v for k, v in flow.items() if v}


def choose_homes(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """A shard for each file: the largest file first, always to the emptiest shard."""
    full = [(0, shard) for shard in range(shards)]
    heapify(full)
    homes = {}
    for file in sorted(sizes, key=lambda f: (-sizes[f], f)):
        size, homes[file] = full[0]
        heapreplace(full, (size + sizes[file], homes[file]))
    return homes


def plan_moves(sizes: dict[str, int], homes: dict[str, int], shards: int) -> dict[tuple[int, int], int]:
    """Bytes that each shard sends to each other one, in all as few as possible."""
    supply, total = dict.fromkeys(range(shards), 0), sum(sizes.values())
    for file, size in sizes.items():
        supply[homes[file]] += size
    capacity = {t: (total * (t + 1)) // shards - (total * t) // shards for t in range(shards)}
    flow = min_cost_flow(supply, capacity, lambda s, t: 0 if s == t else 1)
    return {move: amount for move, amount in flow.items() if move[0] != move[1]}


def choose_cuts(sizes: dict[str, int], homes: dict[str, int], moves: dict[tuple[int, int], int]) -> list[str]:
    """Files that hold what leaves each shard: the smallest that suffices, or the largest and then more."""
    cuts = []
    for shard in sorted({s for s, _ in moves}):
        leaving = sum(amount for (s, _), amount in moves.items() if s == shard)
        own = sorted((size, file) for file, size in sizes.items() if homes[file] == shard)
        while leaving > 0:
            size, file = next((f for f in own if f[0] >= leaving), own[-1])
            own.remove((size, file))
            cuts.append(file)
            leaving -= size
    return cuts


def deal_blocks(blocks: list[tuple[str, int, int]], homes: dict[str, int],
                moves: dict[tuple[int, int], int]) -> list[tuple[str, int, int]]:
    """New shard of each (file, block, bytes) of the cut files, as (file, block, shard)."""
    owed: dict[tuple[int, int], int] = defaultdict(int, moves)
    for file, _, size in blocks:
        owed[homes[file], homes[file]] += size
    for (s, _), amount in moves.items():
        owed[s, s] -= amount
    dealt = []
    for file, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        home = homes[file]
        to = max((t for s, t in list(owed) if s == home), key=lambda t: (owed[home, t], t == home, -t))
        owed[home, to] -= size
        dealt.append((file, block, to))
    return dealt


def _size(text: Column) -> Column:
    """Bytes that a row counts for: its text and one more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def reshard(spark: SparkSession, path: str, shards: int = 8, text: str = "text",
            blocks: int = 1024) -> DataFrame:
    """The Parquet table at ``path`` in ``shards`` shards of nearly equal bytes.

    Returns ``row`` (all columns), ``shard`` and ``slot``, the row's place in its
    shard, gapless from 0. ``path`` itself stays as it is. Null texts count
    one byte; repeated rows are placed one by one, and equal texts may part; an empty table gives no
    rows. A file is cut into ``blocks`` at most, and about one file a shard is cut.
    """
    table = spark.read.parquet(path)
    columns = F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row")
    file, index = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")
    size = F.sum(_size(F.col(f"`{text}`"))).alias("size")
    sizes = {r["file"]: r["size"] for r in table.groupBy(file).agg(size).collect()}
    homes = choose_homes(sizes, shards)
    moves = plan_moves(sizes, homes, shards)
    cuts = choose_cuts(sizes, homes, moves)

    placed = table.select(columns, file, index)
    kept = spark.createDataFrame([(f, home) for f, home in homes.items() if f not in set(cuts)], "file string, shard int")
    laid_out = placed.join(F.broadcast(kept), "file").select("row", "shard", "file", "index")
    if cuts:
        cut = placed.where(F.col("_metadata.file_path").isin(cuts)).withColumn(
            "block", F.pmod("index", F.lit(blocks)).cast("int"))
        by_block = cut.groupBy("file", "block").agg(F.sum(_size(F.col(f"row.`{text}`"))).alias("size"))
        dealt = deal_blocks([tuple(r) for r in by_block.collect()], homes, moves)
        plan = F.broadcast(spark.createDataFrame(dealt, "file string, block int, shard int"))
        folder = shared_folder(spark, "shards")
        (cut.join(plan, ["file", "block"]).select("shard", "row").hint("rebalance", "shard")
         .write.partitionBy("shard").parquet(folder))
        laid_out = laid_out.union(
            spark.read.schema(f"row {placed.schema['row'].dataType.simpleString()}, shard int")
            .parquet(folder).select("row", "shard", file, index))
    return number_slots(laid_out)


def number_slots(laid_out: DataFrame) -> DataFrame:
    """Replace ``file`` and ``index`` within it by ``slot``, counted through the files of a shard."""
    files = laid_out.groupBy("shard", "file").agg((F.max("index") + 1).alias("rows"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(files.select("shard", "file", F.coalesce(F.sum("rows").over(before), F.lit(0))
                                 .alias("start")), "shard-files")
    return (laid_out.join(starts, ["shard", "file"])
            .select("row", "shard", (F.col("start") + F.col("index")).alias("slot")))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document after dealing the table out to eight shards."""
    text = F.col("row.text")
    return reshard(spark, f"{root}/documents.parquet").select(
        "row.doc_id", _size(text).alias("size"), F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
