"""Shards of equal size by best-fit-decreasing bin packing of indivisible groups.

Rows with equal texts form a group that stays together. Groups are first packed into parcels
within hash partitions of the groups, then the parcels, whose number depends on the number of
partitions and not on the data, are packed into the shards. Both times the largest comes first
and enters the bin whose remaining capacity it fills best, found in a balanced tree.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

#: Parcels that a shard is made of, about: the finer, the more equal the shards and the longer the last packing.
PARCELS_A_SHARD = 512
#: Groups that one task packs, about.
GROUPS_A_TASK = 200_000


class CapacityTree:
    """Bins by remaining capacity in a treap: a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(1)

    def add(self, room: int, number: int) -> None:
        left, right = self._split(self._root, (room, number))
        self._root = self._merge(self._merge(left, [(room, number), self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin (room, number) with the least room that still holds ``size``."""
        node, best = self._root, None
        while node:
            if node[0][0] >= size:
                node, best = node[2], node[0]
            else:
                node = node[3]
        if best:
            left, rest = self._split(self._root, best)
            self._root = self._merge(left, self._split(rest, (best[0], best[1] + 1))[1])
        return best

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if not node:
            return None, None
        if node[0] < key:
            left, right = self._split(node[3], key)
            node[3] = left
            return node, right
        left, right = self._split(node[2], key)
        node[2] = right
        return left, node

    def _merge(self, a, b):
        if not a or not b:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each item: as few bins of ``capacity`` as the rule gives; a larger item has its own bin."""
    sizes = list(sizes)
    tree, bins, used = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, number = tree.take_tightest(sizes[i]) or (max(capacity, sizes[i]), used)
        used = max(used, number + 1)
        bins[i] = number
        tree.add(room - sizes[i], number)
    return bins


def equal_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item so that ``shards`` bins are as full as each other.

    Items larger than an equal share of what is left have a shard of their own. For the rest the
    smallest capacity is sought with which best fit decreasing needs no more bins than there are.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest, out, alone = sum(sizes), [0] * len(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > rest:
        out[order[alone]] = alone
        rest -= sizes[order[alone]]
        alone += 1
    free, others = shards - alone, order[alone:]
    if not others:
        return out
    low = max(-(-rest // free), sizes[others[0]])
    high = low + sizes[others[0]]
    while True:
        middle = (low + high) // 2
        bins = best_fit_decreasing([sizes[i] for i in others], middle)
        fits = max(bins) < free
        if fits and low >= high:
            break
        low, high = (low, middle) if fits else (middle + 1, max(high, middle + 1))
    for i, b in zip(others, bins):
        out[i] = alone + b
    return out


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` with its place in one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot``,
    the row's place in its shard (from 0, without gaps). NULL texts count as empty and are grouped with
    these. Repeated rows share a shard and have slots of their own. A group larger than an
    equal share fills a shard alone. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text).alias("text_key"), F.spark_partition_id().alias("part")))
    group = ["text_key", "text_crc32", "size"]
    groups = stored(rows.groupBy(*group).agg(F.sum("size").alias("bytes")))
    total, count = groups.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    parcel_size = max(1, total // (shards * PARCELS_A_SHARD))
    tasks = -(-count // GROUPS_A_TASK)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat(list(batches) or [pd.DataFrame({c: [] for c in [*group, "bytes", "task"]})], ignore_index=True)
        own = own.sort_values(["task", *group], ignore_index=True)
        for _, some in own.groupby("task"):
            yield some.assign(parcel=best_fit_decreasing(some["bytes"].tolist(), parcel_size))

    dealt = groups.withColumn("task", F.pmod(F.xxhash64("text_key"), F.lit(tasks)).cast("int"))
    packed = stored(dealt.repartition(tasks, "task").mapInPandas(
        pack, "text_key bigint, text_crc32 bigint, size bigint, bytes bigint, task int, parcel int"))
    # At most 2 * shards * PARCELS_A_SHARD parcels, and one more for each task.
    parcels = packed.groupBy("task", "parcel").agg(F.sum("bytes").alias("bytes")).orderBy("task", "parcel").toPandas()
    parcels["shard"] = equal_shards(parcels["bytes"].tolist(), shards)
    chosen = packed.join(F.broadcast(docs.sparkSession.createDataFrame(parcels[["task", "parcel", "shard"]], "task int, parcel int, shard int")),
                         ["task", "parcel"]).select(*group, "shard")
    # Slots: a row's place in its shard among the rows of its partition, after those of earlier partitions.
    placed = stored(rows.join(chosen, group).select("doc_id", "size", "text_crc32", "shard", "part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(64)).alias("lot")))
    before = Window.partitionBy("shard").orderBy("part", "lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = placed.groupBy("shard", "part", "lot").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "part", "lot").orderBy("doc_id"))
    return (placed.withColumn("at", inside).join(lots, ["shard", "part", "lot"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at") - 1).alias("slot")))
