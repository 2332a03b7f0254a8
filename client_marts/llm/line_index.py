"""Removal of lines that several documents share, kept reversible as documents come and go.

The index stores a reference for every line of every document: the line's key, its document and place.  A
cuckoo filter for each shard of the keys tells whether a key was there before, in two bytes a key, so only the
keys that it has flagged are ever counted exactly.  Deleting a document takes the keys that nobody else holds
out of the filters again, and its lines return in the next document that holds them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.tables import ascii_lower, read_table
from client_marts.session import shared_dir

#: Code points that a key needs to be looked at, and the characters stripped from both ends of a line.
LEAST_LENGTH, BLANK = 10, " \t\n\x0b\x0c\r"
#: Buckets of a filter and their places, moves after which a filter is full, and new keys for each shard at the start.
BUCKETS, PLACES, MOVES, SHARD_KEYS = 16_384, 4, 500, 40_000


class CuckooFilter:
    """A set of 64-bit hashes, kept as 16-bit marks in one of two buckets; a full table gets another beside it."""

    def __init__(self, stored: bytes = b""):
        self.tables = list(np.frombuffer(stored, np.uint16).reshape(-1, BUCKETS, PLACES).copy())

    def __bytes__(self) -> bytes:
        return b"".join(table.tobytes() for table in self.tables)

    @staticmethod
    def _other(bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (marks.astype(np.int64) * 0x5BD1E995 >> 7) % BUCKETS

    @staticmethod
    def _placed(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes % BUCKETS, ((hashes >> 32) % 65_535 + 1).astype(np.uint16)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set; never false for one that is."""
        bucket, marks = self._placed(hashes)
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            for at in (bucket, self._other(bucket, marks)):
                found |= (table[at] == marks[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Add those that it doesn't seem to hold; returns which did seem to be there.  No hash may come twice."""
        there = self.holds(hashes)
        bucket, marks = self._placed(hashes[~there])
        while len(marks):
            if not self.tables:
                self.tables.append(np.zeros((BUCKETS, PLACES), np.uint16))
            bucket, marks = self._settled(self.tables[-1], bucket, marks)
            if len(marks):
                self.tables.append(np.zeros((BUCKETS, PLACES), np.uint16))
        return there

    def _settled(self, table: np.ndarray, bucket: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put marks into their buckets, those that they displace into their other ones; returns what finds no place."""
        for move in range(MOVES):
            if not len(marks):
                break
            at, first = np.unique(bucket, return_index=True)  # one mark for each bucket at a time
            free = table[at] == 0
            place = np.where(free.any(axis=1), free.argmax(axis=1), move % PLACES)
            displaced = table[at, place]
            table[at, place] = marks[first]
            out, rest = displaced > 0, np.ones(len(marks), bool)
            rest[first] = False
            bucket = np.append(bucket[rest], self._other(at, displaced)[out])
            marks = np.append(marks[rest], displaced[out])
        return bucket, marks

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one mark for each hash; only for hashes that were added."""
        bucket, marks = self._placed(hashes)
        for mark, *both in zip(marks, bucket, self._other(bucket, marks)):
            table, at, place = next((t, at, p) for t in self.tables for at in both for p in range(PLACES) if t[at, p] == mark)
            table[at, place] = 0


def references(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(high, low, doc_id, text_hash, line): the hashed key and the place of every line long enough to count."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    keys = lines.withColumn("key", ascii_lower(F.btrim("content", F.lit(BLANK)))).where(F.char_length("key") >= least_length)
    return keys.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc_id", "text_hash", "line")


class LineIndex:
    """The lines of a changing set of documents, stored under ``root``.

    Every change writes tables of its own and then adds them to the list of finished changes, so a change that
    was stopped has no effect and can be repeated.
    """

    KEY = ["high", "low"]

    def __init__(self, spark: SparkSession, root: str, least_length: int = LEAST_LENGTH):
        self.spark, self.root, self.least_length = spark, root.rstrip("/"), least_length

    def _changes(self) -> list[tuple[int, str, str]]:
        """(number, "add" or "remove", folder) of the finished changes."""
        try:
            done = self.spark.read.schema("number int, kind string, folder string").parquet(f"{self.root}/finished")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(tuple(row) for row in done.collect())

    def _finish(self, number: int, kind: str, folder: str) -> None:
        self.spark.createDataFrame([(number, kind, folder)], "number int, kind string, folder string").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/finished")

    def _read(self, table: str, kinds: tuple[str, ...] = ("add", "remove")) -> DataFrame | None:
        """One table of all changes of some kinds, with the change's number."""
        found = None
        for number, kind, folder in self._changes():
            if kind in kinds:
                part = self.spark.read.parquet(f"{folder}/{table}").withColumn("number", F.lit(number))
                found = part if found is None else found.unionByName(part)
        return found

    def _live(self) -> DataFrame:
        """References of the documents that have not been removed since they were added."""
        held, removed = self._read("references", ("add",)), self._read("removed", ("remove",))
        if removed is None:
            return held
        later = removed.groupBy("doc_id").agg(F.max("number").alias("until")).withColumnRenamed("doc_id", "gone")
        return held.join(later, (held["doc_id"] == later["gone"]) & (held["number"] < later["until"]), "left_anti")

    def _update_filters(self, keys: DataFrame, folder: str, adding: bool) -> None:
        """Pass keys (high, low, count), each once, through the filters of their shards.

        Writes the new filters and, for every key, how many of its references they did not take in.
        """
        changes = self._changes()
        if changes:
            filters = self.spark.read.parquet(f"{changes[-1][2]}/filters").where("filter is not null").select("shard", "filter")
            shards = filters.count()
        else:
            shards = keys.count() // SHARD_KEYS + 1
            filters = self.spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(b"").alias("filter"))
        none = F.lit(None)
        rows = filters.select("shard", none.cast("long").alias("high"), none.cast("long").alias("low"), none.cast("long").alias("count"), "filter").unionByName(
            keys.select(F.pmod("high", F.lit(shards)).cast("int").alias("shard"), *self.KEY, "count", none.cast("binary").alias("filter")))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = None, None
            def stored() -> pa.RecordBatch:
                return pa.RecordBatch.from_pylist([{"shard": shard, "filter": bytes(held)}], schema)
            for batch in batches:
                shards = batch.column("shard").to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
                for start, end in zip(edges, edges[1:]):
                    part = batch.slice(start, end - start)
                    if shards[start] != shard:
                        if held:
                            yield stored()
                        shard, held = int(shards[start]), CuckooFilter(part.column("filter")[0].as_py())  # comes before its keys
                        part = part.slice(1)
                    if len(part):
                        low, count = part.column("low").to_numpy(), part.column("count").to_numpy()
                        missed = count - ~held.add(low) if adding else count
                        if not adding:
                            held.remove(low)
                        out = part.set_column(3, "count", pa.array(missed))
                        yield out.filter(pa.array(missed > 0)).cast(schema)
            if held:
                yield stored()

        schema = pa.schema([("shard", pa.int32()), *((name, pa.int64()) for name in ("high", "low", "count")), ("filter", pa.binary())])
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        passed = rows.repartition(partitions, "shard").sortWithinPartitions("shard", F.col("filter").isNull())
        passed.mapInArrow(run, "shard int, high long, low long, count long, filter binary").write.parquet(f"{folder}/filters")

    def _flagged(self) -> DataFrame:
        """Keys with the number of their references that the filters did not take in."""
        return self._read("filters").where("filter is null").groupBy(*self.KEY).agg(F.sum("count").alias("missed"))

    def add(self, docs: DataFrame) -> None:
        """Take in documents (doc_id, text); those already held must be removed first.  Rows without an id are ignored."""
        number, folder = len(self._changes()) + 1, f"{self.root}/{uuid.uuid4().hex}"
        references(docs, self.least_length).write.parquet(f"{folder}/references")
        added = self.spark.read.parquet(f"{folder}/references")
        self._update_filters(added.groupBy(*self.KEY).agg(F.count("*").alias("count")), folder, adding=True)
        self._finish(number, "add", folder)

    def remove(self, ids: DataFrame) -> None:
        """Forget the documents whose doc_id is in ``ids``; unknown ones are ignored."""
        changes = self._changes()
        if not changes:
            return
        number, folder = len(changes) + 1, f"{self.root}/{uuid.uuid4().hex}"
        ids.select("doc_id").where("doc_id is not null").distinct().write.parquet(f"{folder}/removed")
        removed = self.spark.read.parquet(f"{folder}/removed").withColumn("gone", F.lit(1))
        live = self._live().join(removed, "doc_id", "left")
        touched = live.where("gone = 1").select(*self.KEY).distinct()
        orphans = live.join(touched, self.KEY, "left_semi").groupBy(*self.KEY).agg(F.count("*").alias("n"), F.count("gone").alias("lost")).where("n = lost")
        # A key is in the filters once if they took in one more reference than they missed or gave back.
        ever = self._read("references", ("add",)).join(orphans, self.KEY, "left_semi").groupBy(*self.KEY).agg(F.count("*").alias("ever"))
        held = ever.join(self._flagged(), self.KEY, "left").where("ever > coalesce(missed, 0)")
        self._update_filters(held.select(*self.KEY, F.lit(1).cast("long").alias("count")), folder, adding=False)
        self._finish(number, "remove", folder)

    def repeated(self) -> DataFrame:
        """(high, low, references, first_doc) of every key that two or more documents hold, counted exactly."""
        counted = self._suspects().groupBy(*self.KEY).agg(F.count("*").alias("references"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        return counted.where("first_doc < last_doc").drop("last_doc")

    def _suspects(self) -> DataFrame:
        return self._live().join(self._flagged(), self.KEY, "left_semi")

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_lines, n_dropped, kept) for each of ``docs`` (doc_id, text), which the index holds.

        A line goes if its key, stripped of blanks and with A-Z in lower case, is long enough and a document
        with a smaller id holds it too.  Lines are separated by \\n; a null or empty text is one empty line.
        Rows without an id keep all their lines, and rows that share an id count as one document.
        """
        if not self._changes():
            raise ValueError(f"No documents were added to {self.root}.")
        suspects = self._suspects()
        dropped = (suspects.join(self.repeated(), self.KEY).where("doc_id > first_doc").groupBy("doc_id", "text_hash")
                   .agg(F.collect_set("line").alias("dropped")))
        kind = docs.schema["doc_id"].dataType.simpleString()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, all_dropped = (batch.column(name) for name in ("text", "dropped"))
                counts, kept = [], []
                for text, gone in zip(texts, all_dropped):
                    text, gone = text.as_py() or "", set(gone.as_py() or ())
                    counts.append((text.count("\n") + 1, len(gone)))
                    kept.append("\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone) if gone else text)
                lines, gone = zip(*counts) if counts else ((), ())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                                                 ["doc_id", "n_lines", "n_dropped", "kept"])

        joined = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(dropped, ["doc_id", "text_hash"], "left")
        return joined.select("doc_id", "text", "dropped").mapInArrow(run, f"doc_id {kind}, n_lines long, n_dropped long, kept string")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents")
    index = LineIndex(spark, shared_dir(spark, "line_index", uuid.uuid4().hex))
    index.add(docs)
    return index.deduplicated(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
