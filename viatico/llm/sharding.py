"""Deal documents to shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of equal cells.  Each shard owns the stretches that end at its
virtual nodes; a document belongs to the cell that its id hashes to.  No shard takes more
than its capacity: what overflows goes on clockwise to the next shard with room.  Only
row counts per cell reach the driver, as many as the ring has cells for any input, and
they decide which ranks within a cell go where.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, clockwise; adding a shard moves no other node."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            at = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % cells
            taken.setdefault(at, shard)
    return sorted(taken.items())


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take; without slack they add up to all rows."""
    if slack:
        return [-(-int(rows * (1 + slack)) // shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def assign_cells(counts: dict[int, int], nodes: list[tuple[int, int]],
                 room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks within each cell go to which shard, and from which slot there.

    Gives (cell, first rank, end rank, shard, first slot).  All cells first fill their own
    shards; then what overflowed goes on clockwise.
    """
    room, used, out, over = list(room), [0] * len(room), [], []
    places = [cell for cell, _ in nodes]

    def put(cell: int, rank: int, end: int, shard: int) -> int:
        n = min(end - rank, room[shard])
        if n:
            out.append((cell, rank, rank + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
        return rank + n

    for cell in sorted(counts):
        node = bisect_left(places, cell) % len(nodes)
        rank = put(cell, 0, counts[cell], nodes[node][1])
        if rank < counts[cell]:
            over.append((cell, rank, node))
    for cell, rank, node in over:
        step = 1
        while rank < counts[cell]:
            # A shard without a virtual node of its own is reached after a full turn.
            shard = nodes[(node + step) % len(nodes)][1] if step <= len(nodes) else step % len(room)
            rank = put(cell, rank, counts[cell], shard)
            step += 1
    return out


def assign(docs: DataFrame, shards: int, slack: float = 0.0, virtual_nodes: int = 64,
           cells: int = 1 << 14) -> DataFrame:
    """Give each document a shard from 0 and a slot there, gapless from 0.

    ``docs`` has doc_id and text; the result has doc_id, size (bytes of the text plus 16),
    text_crc32, shard and slot.  No shard takes more than ``1 + slack`` times its even
    share, rounded up; without slack, row counts differ by one at most.  Copies of a text
    under different ids are dealt apart.  A null text counts as empty; rows without an id
    are placed by their text; repeated rows are placed each; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.coalesce(F.xxhash64(F.col("doc_id").cast("string")), F.lit(0))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(key)
    placed = docs.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), key.alias("_key"),
                         F.pmod(key, F.lit(cells)).cast("int").alias("_cell"))
    counts = {cell: n for cell, n in placed.groupBy("_cell").count().collect()}
    segments = assign_cells(counts, ring(shards, virtual_nodes, cells),
                            capacities(sum(counts.values()), shards, slack))
    spark = docs.sparkSession
    target = spark.createDataFrame(segments, "_cell int, _from long, _to long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_key", "doc_id", "text_crc32", "size")) - 1
    return (placed.withColumn("_rank", rank)
            .join(F.broadcast(target), (placed["_cell"] == target["_cell"]) & (F.col("_rank") >= F.col("_from"))
                  & (F.col("_rank") < F.col("_to")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot")))
