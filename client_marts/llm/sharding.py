"""Documents into shards of near equal size, with equal texts kept together.

Texts are hashed into a fixed number of cells, the atomic groups, whose sizes are summed by Spark.  Over
the ordered cells the smallest feasible shard capacity is found by binary search, each trial checked by
filling shards greedily, and the cuts are made within that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from client_marts.llm.tables import read_table

SHARDS = 24
#: Atomic groups, and parts of a shard that are numbered separately: both bound what is gathered.
CELLS, PARTS = 65_536, 4_096
#: Bytes that a document takes besides its text.
ROW_BYTES = 8


def _filled(edges: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where shards end that take as many groups as fit; ``edges`` are the groups' running sizes from 0."""
    ends = [0]
    for _ in range(shards):
        ends.append(int(np.searchsorted(edges, edges[ends[-1]] + capacity, "right")) - 1)
    return ends


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least size of the largest shard over all ways to cut ``sizes`` into contiguous shards."""
    edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes.max(initial=0), -(-edges[-1] // shards))), int(edges[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _filled(edges, middle, shards)[-1] == len(sizes) else (middle + 1, high)
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every group, in order, no shard above the smallest capacity.

    Within the capacity each cut is made where the shard comes closest to an even share of the rest.
    """
    edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # where the last 0, 1, 2... shards can begin at the earliest
    for _ in range(shards):
        earliest.append(int(np.searchsorted(edges, edges[earliest[-1]] - capacity, "left")))
    ends = [0]
    for left in range(shards, 0, -1):
        start = ends[-1]
        share = edges[start] + (edges[-1] - edges[start]) / left
        end = int(np.searchsorted(edges, share))
        if end > start and share - edges[end - 1] < edges[min(end, len(sizes))] - share:
            end -= 1
        most = int(np.searchsorted(edges, edges[start] + capacity, "right")) - 1
        ends.append(min(max(end, earliest[left - 1]), most))
    return np.repeat(np.arange(shards), np.diff(ends))


def balanced_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every group; a group above the even share of what is left gets its own."""
    found, rest, first = np.zeros(len(sizes), np.int64), np.arange(len(sizes)), 0
    while first < shards - 1 and len(rest) and sizes[rest].max() * (shards - first) > sizes[rest].sum():
        largest = int(sizes[rest].argmax())
        found[rest[largest]] = first
        rest, first = np.delete(rest, largest), first + 1
    found[rest] = first + contiguous_shards(sizes[rest], shards - first)
    return found


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Size is the UTF-8 length plus 8; a null text counts as empty.  Rows with equal texts share a shard,
    even if they are most of the corpus.  Slots number a shard's rows from 0 without gaps.  An empty
    table gives an empty table.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
                       F.pmod(F.xxhash64("doc_id", text), F.lit(PARTS)).cast("int").alias("part"))
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").toArrow()
    places = balanced_shards(cells["size"].to_numpy(), shards)
    chosen = spark.createDataFrame(zip(cells["cell"].to_pylist(), places.tolist()), "cell int, shard int")
    placed = rows.join(F.broadcast(chosen), "cell").drop("cell")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(inside)).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, by the law that sizes are near equal."""
    return sharded(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
