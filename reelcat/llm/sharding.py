"""Deal indivisible groups of rows to shards by best-fit decreasing bin packing.

Groups sorted by size, largest first, enter the open bin with the least room
that still holds them.  A balanced tree keeps the bins in order of room.

The packing runs in two levels, so that no task and not the driver sees all
groups.  Each task packs its own groups into blocks of a small fraction of a
shard; the driver packs the blocks, whose number depends on the number of
shards and tasks alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.common import number_within, read_table, small_table, stored, text_or_empty

BLOCKS_PER_SHARD = 256
#: Bytes that a row takes beside its text.
ROW_OVERHEAD = 16


class RoomTree:
    """Open bins in order of remaining room: a B-tree of two levels."""

    WIDTH = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.largest: list[tuple[int, int]] = []

    def add(self, room: int, number: int) -> None:
        entry = (room, number)
        if not self.leaves:
            self.leaves, self.largest = [[entry]], [entry]
            return
        at = min(bisect_left(self.largest, entry), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, entry)
        if len(leaf) > self.WIDTH:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.largest[at:at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.largest[at] = leaf[-1]

    def _pop(self, at: int, place: int) -> tuple[int, int]:
        leaf = self.leaves[at]
        entry = leaf.pop(place)
        if leaf:
            self.largest[at] = leaf[-1]
        else:
            del self.leaves[at], self.largest[at]
        return entry

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.leaves):
            return None
        return self._pop(at, bisect_left(self.leaves[at], (size, -1)))

    def take_roomiest(self) -> tuple[int, int]:
        return self._pop(len(self.leaves) - 1, -1)


def fill_bins(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size (given largest first) in as few bins of ``capacity`` as best fit finds.

    A size above the capacity gets a bin of its own.
    """
    tree, bins, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        tree.add(found[0] - size, found[1])
        bins.append(found[1])
    return bins


def fill_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size (given largest first), with the shards' sums near equal.

    A size above the mean gets a shard of its own and the mean of the others
    is taken anew.  What fits nowhere goes where most room is.
    """
    out, left, alone = [], sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        out.append(alone)
        alone += 1
    tree = RoomTree()
    for shard in range(alone, shards):
        tree.add(-(-left // (shards - alone)), shard)
    for size in sizes[alone:]:
        room, shard = tree.take_tightest(size) or tree.take_roomiest()
        tree.add(room - size, shard)
        out.append(shard)
    return out


def _blocks_of(capacity: int):
    """Pack the groups of one task into blocks; a block is named by its first group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        groups, sizes = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((groups, -sizes))
        groups, sizes = groups[order], sizes[order]
        bins = np.array(fill_bins(sizes.tolist(), capacity), dtype=np.int64)
        _, first = np.unique(bins, return_index=True)
        for at in range(0, len(groups), 100_000):
            part = slice(at, at + 100_000)
            yield pa.record_batch([groups[part], groups[first][bins[part]], sizes[part]], names=["grp", "block", "bytes"])

    return pack


def assign_shards(rows: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Add ``shard`` (int, from 0) to stored ``rows`` with columns grp (long) and size (long).

    Rows of equal ``grp`` stay together.  With ``shards``, the shards' sums of
    size come near each other; with ``capacity``, as few shards as best fit
    finds are used and none exceeds the capacity, unless one group does.
    Sizes must be positive and neither column null.  No rows give no rows.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_size = capacity or -(-total // shards)
    groups = rows.groupBy("grp").agg(F.sum("size").alias("bytes"))
    members = stored(groups.mapInArrow(_blocks_of(max(1, shard_size // BLOCKS_PER_SHARD)),
                                       "grp long, block long, bytes long"), "shard-blocks")
    # At most 2 x BLOCKS_PER_SHARD blocks for a shard's bytes, and one more for each task.
    blocks = members.groupBy("block").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values(
        ["bytes", "block"], ascending=[False, True])
    sizes = blocks["bytes"].tolist()
    found = fill_bins(sizes, capacity) if capacity else fill_evenly(sizes, shards)
    plan = small_table(spark, list(zip(blocks["block"].tolist(), found)), "block long, shard int")
    return rows.join(members.select("grp", "block").join(F.broadcast(plan), "block"), "grp").drop("block")


def shard_documents(spark, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near equal bytes, equal texts together.

    One row per row of ``documents``: doc_id, size (UTF-8 bytes and 16 more),
    text_crc32, law (``bytes``: the shards are even in bytes), shard, slot (the
    row's place in its shard, from 0) and grown_shard (null under this law).
    A null text counts as an empty one; repeated rows each get a slot.
    """
    text = text_or_empty()
    rows = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("grp")), "shard-sizes")
    placed = stored(assign_shards(rows, shards=shards), "shards")
    return number_within(placed, "shard", ["doc_id", "grp"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
