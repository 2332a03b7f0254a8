"""Near-duplicate documents by a MinHash forest: sorted signature orders and their neighbours.

Every distinct set of word shingles gets one signature of minimum hashes.  The forest holds the
signatures in several orders, each starting at another value.  In a sorted order, the sets with the
longest common prefix are neighbours, so a crowded region is compared deep in its prefixes and a
sparse one near the root, and the number of candidates stays linear however large a group of
copies is.  Candidates are confirmed on the full shingle sets.

In a crowded region, a set can have more sets around it than the neighbours it is compared with.  So
sets that share a band of their signatures and are not in one group yet are then compared with each
other on their full shingle sets, in blocks of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.components import connected_components
from client_marts.llm.tables import read_table
from client_marts.session import checkpointed

SIGNATURE, ORDERS = 64, 12
#: Neighbours in a sorted order that each set is compared with, and the least common prefix.
NEIGHBOURS, LEAST_DEPTH = 3, 2
#: Estimated similarity may fall this far below the threshold: at 0.8, fewer than one link in ten million falls further.
SLACK = 0.3
#: Shingles that are hashed at once, and columns of a matrix of shingles by sets.
BLOCK, COLUMNS = 4096, 1024
#: Signature values in a band, and shingles in a block of a region; each set counts as ``SET_WEIGHT`` more.
BAND, REGION_BLOCK, SET_WEIGHT = 4, 500_000, 500
#: Keys of a join that are sent to every executor at most.
FEW_KEYS = 500_000

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = np.random.default_rng(21).integers(0, 2**63, SIGNATURE, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; words are split at ASCII white space.

    A text of fewer words is one shingle; a text without words, or none, has the empty set.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    codes = mixed(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1))
    width = min(width, len(words))
    shingles = codes[: len(codes) - width + 1].copy()
    for k in range(1, width):
        shingles = mixed(shingles * np.uint64(3) + codes[k : len(codes) - width + 1 + k])
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of the hash functions over a non-empty set, as big-endian 32-bit values."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        part = shingles[start : start + BLOCK, None] * _MULTIPLIERS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, signature) per row; null key and signature if empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signed = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None)
                signed.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(signed, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key long, signature binary")


def candidates(sets: DataFrame, similarity: float, partitions: int) -> DataFrame:
    """Pairs (a, b) of text keys of sets that are neighbours in one of the sorted orders.

    An order sorts by the whole signature from its first value on: by ``LEAST_DEPTH`` full values, then by
    the last byte of each other value, which tells different values apart well enough.
    """
    starts = [order * SIGNATURE // ORDERS for order in range(ORDERS)]
    part = lambda k, skip: F.substring("signature", 4 * (k % SIGNATURE) + 1 + skip, 4 - skip)
    keys = [F.concat(*[part(start + k, 0 if k < LEAST_DEPTH else 3) for k in range(SIGNATURE)]) for start in starts]
    forest = (sets.select("text_key", F.posexplode(F.array(*keys)).alias("tree", "path"))
              .repartitionByRange(partitions, "tree", "path", "text_key")
              .sortWithinPartitions("tree", "path", "text_key"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            old = 0 if tail is None else len(tail)
            tail = rows.tail(NEIGHBOURS)
            tree, node = rows["tree"].to_numpy(), rows["text_key"].to_numpy()
            path = np.frombuffer(b"".join(rows["path"]), np.uint8).reshape(len(rows), -1)
            prefix, marks = path[:, : 4 * LEAST_DEPTH], np.delete(path, [k for k in range(4 * LEAST_DEPTH) if k % 4 < 3], axis=1)
            for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
                close = np.flatnonzero((tree[step:] == tree[:-step])
                                       & (prefix[step:] == prefix[:-step]).all(axis=1))
                close = close[close + step >= old]
                alike = (marks[close] == marks[close + step]).mean(axis=1) >= similarity - SLACK
                a, b = node[close[alike]], node[close[alike] + step]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return forest.mapInPandas(run, "a long, b long").where("a <> b").distinct()


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, marked to be sent to every executor if they are few: the other side of a join then stays in place."""
    keys = checkpointed(keys)
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def texts_of(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """(text_key, text) of the texts whose keys are in ``keys`` (text_key)."""
    return (docs.select(F.xxhash64("text").alias("text_key"), "text").join(sent_if_few(keys.distinct()), "text_key", "left_semi")
            .dropDuplicates(["text_key"]))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are at least ``similarity`` alike (in whole hundredths)."""
    percent = round(similarity * 100)
    pairs = checkpointed(pairs)
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("text_key")), docs)
    joined = (pairs.join(texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("text_a"), batch.column("text_b")):
                one, other = shingle_set(one.as_py(), width), shingle_set(other.as_py(), width)
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(run, "a long, b long")


def bands() -> list[list[int]]:
    """Positions of the signature values in each band: every value is in two bands, with other values in each."""
    count = SIGNATURE // BAND
    return [[BAND * k + i for i in range(BAND)] for k in range(count)] + [[k + count * i for i in range(BAND)] for k in range(count)]


def cells(sets: DataFrame) -> DataFrame:
    """(region, cell, text_key, component) of sets to compare: those in one cell, with each other.

    A region is all ``sets`` (text_key, n_shingles, signature, component) with the same band.  Any two of
    its sets share a cell unless both are in its largest component, so that component is read
    once for each block of the others, however large it is.
    """
    keys = [F.xxhash64(F.lit(k), *[F.substring("signature", 4 * i + 1, 4) for i in band]) for k, band in enumerate(bands())]
    members = sets.select("text_key", "component", (F.col("n_shingles") + SET_WEIGHT).alias("weight"),
                          F.explode(F.array(*keys)).alias("region"))
    mixed_regions = (members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .where("low < high").select("region"))
    members = checkpointed(members.join(sent_if_few(mixed_regions), "region", "left_semi"))
    sizes = (members.groupBy("region", "component").agg(F.sum("weight").alias("weight"))
             .groupBy("region").agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("total"))
             .select("region", F.col("main.component").alias("main"),
                     F.ceil(F.col("main.weight") / REGION_BLOCK).alias("m"),
                     F.ceil((F.col("total") - F.col("main.weight")) / REGION_BLOCK).alias("n")))
    m, n, key = F.col("m"), F.col("n"), F.xxhash64("text_key")
    steps = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    of_main = F.transform(steps(n), lambda j: F.pmod(key, m) * n + j)
    own = F.pmod(key, n)
    of_others = F.concat(F.transform(steps(m), lambda i: i * n + own),
                         F.transform(F.filter(steps(n), lambda j: j != own),
                                     lambda j: m * n + F.least(j, own) * n + F.greatest(j, own)))
    return (members.join(sizes, "region")
            .select("region", F.explode(F.when(F.col("component") == F.col("main"), of_main).otherwise(of_others)).alias("cell"),
                    "text_key", "component"))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` have in common."""
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        present = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        present[row[part], column[part] - start] = 1
        common += present @ present.T
    return common


def region_links(sets: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links (a, b) between components of ``sets`` that have sets at least ``similarity`` alike.

    A cell gives at most one link for each of its sets, enough to connect all that are alike in it.
    """
    percent = round(similarity * 100)
    placed = checkpointed(cells(sets))
    texts = texts_of(placed.select("text_key"), docs)

    def run(cell: pa.Table) -> pa.Table:
        component = cell["component"].to_numpy()
        shingles = [shingle_set(text.as_py(), width) for text in cell["text"]]
        size, common = np.array([len(s) for s in shingles]), common_shingles(shingles)
        del shingles
        # Row by row, as several matrices of a cell would fill an executor's memory.
        alike = [np.flatnonzero((100 + percent) * row.astype(np.float64) >= percent * (n + size)) for n, row in zip(size, common)]
        least, previous = np.arange(len(size)), None
        while previous is None or (least != previous).any():
            previous, least = least, np.array([least[some].min(initial=k) for k, some in enumerate(alike)])
        a, b = component, component[least]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return placed.join(texts, "text_key").groupBy("region", "cell").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``width``-word shingles are alike.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over links, itself included) and kept (it is that document).  Equal sets are linked
    without comparing them pair by pair.  A text without words, or null, is linked with nothing.
    Rows that repeat a doc_id count as one document that has all their texts; a row without doc_id
    is linked with nothing and kept.  An empty table gives an empty table.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = checkpointed(signatures(docs, width))
    linkable = rows.where("set_key is not null and doc_id is not null")
    sets = checkpointed(linkable.groupBy("set_key")
                        .agg(F.min("doc_id").alias("node"), F.min(F.struct("text_key", "n_shingles", "signature")).alias("one"))
                        .select("set_key", "node", "one.*"))
    links = confirmed(candidates(sets, similarity, partitions), docs, width, similarity)
    names = sets.select("text_key", "node")
    links = links.join(names.toDF("a", "one"), "a").join(names.toDF("b", "other"), "b").select("one", "other")
    several = linkable.groupBy("doc_id").agg(F.min("set_key").alias("x"), F.max("set_key").alias("y")).where("x <> y")
    repeated = linkable.join(several, "doc_id", "left_semi").join(sets, "set_key").select("doc_id", "node")
    components = connected_components(links.unionAll(repeated).toDF("a", "b"))
    grouped = sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    merged = connected_components(region_links(grouped, docs, width, similarity)).toDF("component", "merged")
    reach = (grouped.join(merged, "component", "left")
             .select("set_key", F.coalesce("merged", "component").alias("component")))
    return (rows.join(reach, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)
