"""Resharding with the fewest bytes moved.

The rows of each old shard are counted by size class: rows whose sizes share a power of
two form a block. A minimum-cost flow then sends every block to shards with room:
staying costs nothing, moving costs the block's bytes per row. The flow network has one
node per block and per shard, whatever the number of rows. Rows are numbered by size
within their old shard, so each shard gives away a run of its smallest rows, and the
flow becomes a short list of transfers (old shard, rows from-to, new shard, first slot).
Only shards that take part in a transfer are rewritten.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tackroom.sources.lake import Scratch, scratch_path


class Block(NamedTuple):
    shard: int
    rows: int
    size: int


class Transfer(NamedTuple):
    shard: int  # the old shard
    begin: int  # first row, in order of size
    end: int  # exclusive
    to: int
    slot: int  # of the first row


class Flow:
    """A network with capacities and costs per unit; `run` sends as much as it can as cheaply as it can."""

    def __init__(self, nodes: int):
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.head: list[int] = []
        self.room: list[int] = []
        self.cost: list[float] = []

    def edge(self, a: int, b: int, room: int, cost: float = 0) -> int:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out[x].append(len(self.head))
            self.head.append(y)
            self.room.append(r)
            self.cost.append(c)
        return len(self.head) - 2

    def sent(self, edge: int) -> int:
        return self.room[edge ^ 1]

    def run(self, source: int, sink: int) -> None:
        potential = [0.0] * len(self.out)  # keeps reduced costs from going below zero
        while True:
            far, came = {source: 0.0}, {}
            queue = [(0.0, source)]
            while queue:
                d, a = heapq.heappop(queue)
                if d > far[a]:
                    continue
                for e in self.out[a]:
                    b = self.head[e]
                    reach = d + max(0.0, self.cost[e] + potential[a] - potential[b])
                    if self.room[e] and reach < far.get(b, float("inf")):
                        far[b], came[b] = reach, e
                        heapq.heappush(queue, (reach, b))
            if sink not in came:
                return
            for a in range(len(potential)):
                potential[a] += min(far.get(a, far[sink]), far[sink])
            path, a = [], sink
            while a != source:
                path.append(came[a])
                a = self.head[came[a] ^ 1]
            amount = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= amount
                self.room[e ^ 1] += amount


def plan_transfers(blocks: list[Block], shards: int) -> list[Transfer]:
    """How the rows of the old shards fill shards 0 to `shards` - 1 with counts at most one apart.

    Old shards numbered `shards` or higher are emptied. All their rows move whatever the plan, so
    together they are one node of the network, however many there are. Transfers of a shard
    to itself are the rows that stay.
    """
    blocks = sorted(b for b in blocks if b.rows)
    total = sum(b.rows for b in blocks)
    if not total:
        return []
    source, pool, spare, sink = range(4)
    staying = [b for b in blocks if b.shard < shards]
    flow = Flow(4 + shards + len(staying))
    into = [flow.edge(pool, 4 + j, total) for j in range(shards)]
    for j in range(shards):
        flow.edge(4 + j, sink, total // shards)
        flow.edge(4 + j, spare, 1)
    flow.edge(spare, sink, total % shards)
    flow.edge(source, pool, sum(b.rows for b in blocks if b.shard >= shards))
    stays: dict[int, list[int]] = {}
    for k, b in enumerate(staying):
        node = 4 + shards + k
        flow.edge(source, node, b.rows)
        flow.edge(node, pool, b.rows, b.size / b.rows)
        stays.setdefault(b.shard, []).append(flow.edge(node, 4 + b.shard, b.rows))
    flow.run(source, sink)

    rows: dict[int, int] = {}
    for b in blocks:
        rows[b.shard] = rows.get(b.shard, 0) + b.rows
    kept = {s: sum(map(flow.sent, stays.get(s, []))) for s in rows}
    transfers, filled = [], [0] * shards
    for s in sorted(kept):
        if kept[s]:
            transfers.append(Transfer(s, rows[s] - kept[s], rows[s], s, 0))
            filled[s] = kept[s]
    wanting = [[j, flow.sent(into[j])] for j in range(shards) if flow.sent(into[j])]
    for s in sorted(rows):
        begin, end = 0, rows[s] - kept[s]
        while begin < end:
            to, room = wanting[-1]
            moved = min(room, end - begin)
            transfers.append(Transfer(s, begin, begin + moved, to, filled[to]))
            filled[to] += moved
            begin += moved
            wanting[-1][1] -= moved
            if not wanting[-1][1]:
                wanting.pop()
    return transfers


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus 16 for the rest of the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def _numbered(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """`rows` with `place`: the position within `old_shard` in the given order, from 0.

    Rows are range-partitioned and counted per partition, so a shard of any size is numbered
    by many tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = scratch.store(
        rows.repartitionByRange(parts, "old_shard", *order).withColumn("part", F.spark_partition_id()), "ranged"
    )
    counts = ranged.groupBy("old_shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("old_shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("old_shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy("old_shard", "part").orderBy(*order)) - 1
    return ranged.withColumn("local", local).join(offsets, ["old_shard", "part"]).withColumn(
        "place", F.col("local") + F.col("offset")
    ).drop("local", "offset", "part")


def _ties(row: str | None) -> dict[str, Column]:
    """What orders rows of one size: their number if there is one, else the doc_id and a hash of the text."""
    return {"row": F.col(row)} if row else {"doc_id": F.col("doc_id"), "tie": F.xxhash64("text")}


def assign_shards(
    docs: DataFrame, shards: int = 40, old_shard: str = "old_shard", row: str | None = None
) -> tuple[DataFrame, list[Transfer]]:
    """Where every row goes, and the transfers behind it.

    `old_shard` names the column with the number of the shard that holds a row now, `row` one
    that numbers the rows of each old shard, if there is one. Returned columns: doc_id,
    old_shard, shard, slot; size and row (without row numbers: size, doc_id and tie), by which
    rows are ordered within their old shard; and first, true for the first row of each
    transfer. Each shard's slots are gapless from 0. Repeated rows each get a slot of their
    own; rows with a null text count 16 bytes.
    """
    ties = _ties(row)
    spark = docs.sparkSession
    scratch = Scratch(spark)
    rows = scratch.store(
        docs.select(
            F.col(old_shard).cast("int").alias("old_shard"), row_size(F.col("text")).alias("size"),
            *[c.alias(name) for name, c in ({"doc_id": F.col("doc_id")} | ties).items()],
        ),
        "rows",
    )
    # One row per shard and power of two, at most some forty; one for each shard that is emptied.
    size_class = F.when(F.col("old_shard") < shards, F.floor(F.log2("size")))
    classes = rows.groupBy("old_shard", size_class.alias("class")).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"))
    blocks = [Block(r["old_shard"], r["rows"], r["size"]) for r in classes.orderBy("old_shard", "class").collect()]
    transfers = plan_transfers(blocks, shards)
    plan = spark.createDataFrame(transfers, "shard int, begin long, end long, to int, slot long")
    own = plan.groupBy(F.col("shard").alias("old_shard")).agg(F.collect_list(F.struct("begin", "end", "to", "slot")).alias("moves"))
    placed = _numbered(rows, ["size", *ties], scratch).join(F.broadcast(own), "old_shard")
    move = F.filter("moves", lambda m: (m["begin"] <= F.col("place")) & (F.col("place") < m["end"]))[0]
    assigned = placed.withColumn("move", move).select(
        "doc_id", "old_shard", F.col("move.to").alias("shard"), (F.col("move.slot") + F.col("place") - F.col("move.begin")).alias("slot"),
        "size", *[name for name in ties if name != "doc_id"], (F.col("place") == F.col("move.begin")).alias("first"),
    )
    stored = scratch.store(assigned, "assigned")
    scratch.drop("rows", "ranged")
    return stored, transfers


def rewrite_shards(
    docs: DataFrame, shards: int = 40, old_shard: str = "old_shard", rows_per_file: int = 100_000, row: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """`docs` dealt anew, read back from the rewritten files with the column shard; and the
    list of all rows (doc_id, shard, slot; with `row` also old_shard and row).

    `row` names a column that numbers the rows of each old shard, the same at every reading.
    Rows are then told apart by it, so a doc_id can be null or repeated; without it, doc_id
    must be unique. Shards that neither gain nor lose rows are not written again but
    read where they are. A large shard is written in several files of about `rows_per_file`
    rows, each by one task. Rows find their new shard by comparing themselves with the first
    row of each transfer, so texts are moved once, to the task that writes them.
    """
    spark = docs.sparkSession
    assigned, transfers = assign_shards(docs, shards, old_shard, row)
    ties = _ties(row)
    border = F.struct(F.struct("size", *ties).alias("row"), "shard")
    borders = assigned.where("first").groupBy("old_shard").agg(F.collect_list(border).alias("_borders"))
    own = F.struct(row_size(F.col("text")).alias("size"), *[c.alias(name) for name, c in ties.items()])
    passed = F.filter("_borders", lambda b: b["row"] <= own)
    # One short list per old shard: there are about as many transfers as shards.
    dealt = docs.drop("shard").join(F.broadcast(borders.withColumnRenamed("old_shard", "_old")), F.col(old_shard) == F.col("_old"))
    dealt = dealt.withColumn("shard", F.array_max(passed)["shard"]).drop("_borders", "_old")

    touched = {x for t in transfers if t.shard != t.to for x in (t.shard, t.to)}
    path = scratch_path(spark, "shards")
    changed = dealt.where(F.col("shard").isin(*touched)) if touched else dealt.limit(0)
    files = 1 + sum(t.end - t.begin for t in transfers) // (shards * rows_per_file)
    changed.repartition("shard", F.pmod(F.xxhash64(row or "doc_id"), F.lit(files))).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(changed.schema).parquet(path).select(*changed.columns)
    whole = set(range(shards)) - touched
    if whole:
        written = written.unionByName(dealt.where(F.col("shard").isin(*whole)))
    return written, assigned.select("doc_id", "shard", "slot", *(["old_shard", "row"] if row else []))
