"""Dealing rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of the ring (virtual nodes). A row belongs to the first point
clockwise from its own hash; if that point's shard is full, it goes on to the next shard with
room. The rows are counted per cell of the ring, a fixed number of cells whatever the input, and
the counts alone decide how many rows of a cell go where. The rows are then placed by their rank
in the cell, with DataFrame functions only.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Cells of the ring, as bits of the hash.
RING_BITS = 12
#: Virtual nodes of each shard.
VIRTUAL_NODES = 64


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> dict[int, int]:
    """The shard at each occupied cell. A shard's points do not depend on how many shards there
    are; a cell wanted by two shards goes to the first and the other takes the next free one."""
    points: dict[int, int] = {}
    for shard in range(shards):
        draw = random.Random(shard)
        for _ in range(virtual_nodes):
            cell = draw.randrange(1 << RING_BITS)
            while cell in points:
                cell = (cell + 1) % (1 << RING_BITS)
            points[cell] = shard
    return points


def deal_cells(counts: dict[int, int], points: dict[int, int], room: list[int]) -> list[dict[str, int]]:
    """Split the rows of each cell among shards without exceeding any shard's room.

    First every cell fills the shard it belongs to; then what did not fit goes on clockwise.
    Returns ranges of ranks within a cell (``first`` to before ``last``), each with its shard and
    the shard's next free slot.
    """
    cells = 1 << RING_BITS
    following, ahead = [0] * cells, min(points) + cells
    for cell in range(cells - 1, -1, -1):
        ahead = cell if cell in points else ahead
        following[cell] = ahead % cells
    used, ranges, placed = [0] * len(room), [], dict.fromkeys(counts, 0)

    def place(cell: int, shard: int) -> None:
        n = min(counts[cell] - placed[cell], room[shard] - used[shard])
        if n > 0:
            ranges.append({"cell": cell, "first": placed[cell], "last": placed[cell] + n, "shard": shard, "slot": used[shard]})
            placed[cell] += n
            used[shard] += n

    for cell in sorted(counts):
        place(cell, points[following[cell]])
    for cell in sorted(counts):
        at = following[cell]
        while placed[cell] < counts[cell]:
            at = following[(at + 1) % cells]
            place(cell, points[at])
    return ranges


def assign_shards(rows: DataFrame, key_columns: list[str], shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``key_columns`` of every row with its ``shard`` (0 to ``shards`` - 1) and its ``slot``,
    which counts the rows of a shard from 0 without gaps.

    No shard takes more than its even share times 1 + ``slack``. Without slack the shards'
    counts differ by one at most; with some, fewer rows leave the shard they hash to when shards
    are added. Rows are told apart by ``key_columns`` alone: equal rows (nulls equal nulls) count
    as so many copies of one and may go to different shards. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    keys = [f"k{i}" for i in range(len(key_columns))]
    named = rows.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(key_columns, keys, strict=True)])
    copies = named.groupBy(*keys).agg(F.count("*").alias("copies")).withColumn("point", F.xxhash64(*keys))
    copies = copies.withColumn("cell", F.shiftrightunsigned("point", 64 - RING_BITS).cast("int"))
    counts = {r["cell"]: r["n"] for r in copies.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    total = sum(counts.values())
    room = [max(total // shards + (i < total % shards), int(total / shards * (1 + slack))) for i in range(shards)]
    ranges = deal_cells(counts, ring_points(shards, virtual_nodes), room)

    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ranges)), "array<struct<cell:int,first:long,last:long,shard:int,slot:long>>")))
    in_cell = Window.partitionBy("cell").orderBy("point", *keys)
    ranked = copies.withColumn("end", F.sum("copies").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("begin", F.col("end") - F.col("copies"))
    # At most one range per cell, and one more for each time a shard fills up: a small table.
    placed = ranked.join(F.broadcast(dealt), (ranked["cell"] == dealt["cell"]) & (F.col("begin") < F.col("last")) & (F.col("end") > F.col("first")))
    low, high = F.greatest("begin", "first"), F.least("end", "last")
    placed = placed.select(*keys, "shard", F.explode(F.sequence(F.col("slot") + low - F.col("first"), F.col("slot") + high - F.col("first") - 1)).alias("slot"))
    return placed.toDF(*key_columns, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(sized, sized.columns, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
