"""Hard negatives of labelled vectors: rows of other labels that score nearly as high as a positive.

Anchors of similar direction form clusters.  By the angles between a cluster's centre, its widest member
and a row, no member can score higher with the row than an upper bound.  The rows are sorted by that bound
once for each cluster, and every member walks the shared list until the bound proves that nothing further
down can change its result.  The rows are dealt into blocks, each of which has lists of its own; anchors
are sent to every block, rows to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from client_marts.llm.vectors import finite, matrix, runs, scalar_type
from client_marts.session import checkpointed

POSITIVES, NEGATIVES = 5, 10
#: A hard negative's score in percent of the positive's: least and most.
BAND = (30, 90)
#: Clusters of anchors, the anchors that their centres are fitted on, and rounds of fitting.
CLUSTERS, SAMPLE, ROUNDS = 32, 2_048, 10
#: Rows in a block on average, at least and at most: every block sends candidates of its own for each anchor.
SMALL_BLOCK, BLOCK = 2_048, 131_072
#: Anchors served at once, and rows at the start of a list that are scored together.
AT_ONCE, FIRST_ROWS = 256, 1_024
#: Vectors of integers from this length on take no part: their scores, in percent, may not fit a long.
TOO_LONG = 2.0**28


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _units(vectors: np.ndarray) -> np.ndarray:
    lengths = _lengths(vectors)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angles of every vector to every centre; a vector of zeros has no direction and is at 0."""
    units = _units(vectors)
    return np.where(units.any(axis=1)[:, None], np.arccos(np.clip(units @ centres.T, -1, 1)), 0.0)


def fitted_centres(vectors: np.ndarray, clusters: int = CLUSTERS) -> np.ndarray:
    """Unit centres of up to ``clusters`` groups of directions."""
    units = _units(vectors)
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(ROUNDS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (units @ centres.T).argmax(axis=1), units)
        centres = np.where(sums.any(axis=1)[:, None], _units(sums), centres)
    return centres


@dataclass
class Rows:
    """Ids, labels and vectors of one length."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, width: int) -> Rows:
        vectors = matrix(batch.column("embedding"), width)
        if vectors.dtype == np.int64:  # floats add integers of these lengths without an error, and much faster
            longest = _lengths(vectors).max(initial=0)
            vectors = vectors.astype(np.float32 if longest < 2**12 else np.float64 if longest < 2**25 else np.int64)
        return cls(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors)

    def take(self, some) -> Rows:
        return Rows(self.ids[some], self.labels[some], self.vectors[some])


def joined(parts: list[Rows]) -> Rows:
    """All rows; of those that share an id only the one with the smallest label, then vector."""
    rows = Rows(*(np.concatenate([getattr(part, name) for part in parts]) for name in ("ids", "labels", "vectors")))
    order = np.argsort(rows.ids, kind="stable")
    ids, starts, counts = np.unique(rows.ids[order], return_index=True, return_counts=True)
    chosen = order[starts]
    for k in np.flatnonzero(counts > 1):
        copies = order[starts[k] : starts[k] + counts[k]]
        chosen[k] = min(copies, key=lambda at: (rows.labels[at], rows.vectors[at].tolist()))
    return rows.take(chosen)


def walk(rows: Rows, bounds: np.ndarray, anchors: Rows, bands: list[list[tuple]], same: bool, count: int,
         kind: type) -> Iterator[tuple]:
    """(anchor's position, band's position, ids, scores) of the best ``count`` rows in each band of each anchor.

    ``rows`` are sorted by ``bounds``, which times an anchor's length are upper bounds of its scores.  Only
    rows with the anchor's label (``same``), or only those with another, count; never the anchor itself.
    """
    never = np.iinfo(np.int64).max if kind is np.int64 else np.inf
    best = [[(np.empty(0, np.int64), np.empty(0, kind))] * len(of) for of in bands]
    need = np.array([min((low for low, high in of if low <= high), default=never) for of in bands], kind)
    reach = _lengths(anchors.vectors)
    at, step = 0, FIRST_ROWS
    while at < len(bounds) and len(active := np.flatnonzero(reach * bounds[at] >= need)):
        part = rows.take(slice(at, at + step))
        scores = (anchors.vectors[active] @ part.vectors.T).astype(kind)
        fit = ((anchors.labels[active, None] == part.labels) == same) & (anchors.ids[active, None] != part.ids)
        fit &= scores >= need[active, None]
        for k, values, some in zip(active, scores, fit):
            if not some.any():
                continue
            ids, values, still = part.ids[some], values[some], []
            for b, (low, high) in enumerate(bands[k]):
                inside = (values >= low) & (values <= high)
                found, score = np.append(best[k][b][0], ids[inside]), np.append(best[k][b][1], values[inside])
                order = np.lexsort((found, -score))[:count]
                best[k][b] = found[order], score[order]
                still += [score[order[-1]] if len(order) == count else low] if low <= high else []
            need[k] = min(still)
        at, step = at + step, step * 2
    for k, of in enumerate(best):
        yield from ((k, b, ids, scores) for b, (ids, scores) in enumerate(of) if len(ids))


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, centres: dict, radii: dict, same: bool, count: int,
          band: tuple[int, int] | None = None) -> DataFrame:
    """(anchor_id, positive, vec_id, score): the best rows of every block for each anchor.

    With a ``band``, the best for each of the anchor's ``positives``, scored within that band of it.
    """
    scalar = scalar_type(rows, "embedding")
    kind = np.int64 if scalar == "long" else np.float64
    everything = (np.iinfo(np.int64).min, np.iinfo(np.int64).max) if kind is np.int64 else (-np.inf, np.inf)

    def limits(score) -> tuple:
        low, high = (percent * score for percent in band)
        return (-(-low // 100), high // 100) if kind is np.int64 else (low / 100, high / 100)

    def serve(listed: Rows, bounds: np.ndarray, batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
        asked = Rows.read(batch, width)
        for first in range(0, len(batch), AT_ONCE):
            some = slice(first, first + AT_ONCE)
            bands = ([[limits(score) for score in of] for of in batch.column("positives")[some].to_pylist()]
                     if band else [[everything]] * len(asked.ids[some]))
            for k, b, ids, scores in walk(listed, bounds, asked.take(some), bands, same, count, kind):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), asked.ids[first + k])), pa.array([b] * len(ids), pa.int32()),
                                                  pa.array(ids), pa.array(scores)], ["anchor_id", "positive", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, stored, sorted_for = None, [], None, None
        for batch in batches:
            for start, length in runs(*(batch.column(name) for name in ("block", "width", "cluster"))):
                piece = batch.slice(start, length)
                at, width, cluster = (piece.column(name)[0].as_py() for name in ("block", "width", "cluster"))
                if (at, width) != place:
                    place, parts, stored, sorted_for = (at, width), [], None, None
                if cluster < 0:  # rows come before the anchors
                    parts.append(Rows.read(piece, width))
                    continue
                if parts:
                    stored, parts = joined(parts), []
                if stored and sorted_for != cluster:
                    apart = _angles(stored.vectors, _centres(centres, width)[[cluster]])[:, 0] - radii[width, cluster]
                    bounds = _lengths(stored.vectors) * (np.cos(np.maximum(0, apart - 1e-7)) + 1e-9)  # more than rounding errors
                    order = np.argsort(-bounds, kind="stable")
                    listed, bounds, sorted_for = stored.take(order), bounds[order], cluster
                if stored:
                    yield from serve(listed, bounds, piece, width)

    columns = ["block", "width", "cluster", "vec_id", "label", "embedding", "positives"]
    none = F.lit(None).cast(f"array<{scalar}>")
    left = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "cluster": F.lit(-1), "positives": none})
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = right if band else right.withColumn("positives", none)
    dealt = left.select(columns).unionByName(right.select(columns)).repartitionById(blocks, "block")
    return dealt.sortWithinPartitions("block", "width", "cluster").mapInArrow(
        run, f"anchor_id long, positive int, vec_id long, score {scalar}")


def _centres(centres: dict[int, np.ndarray], width: int) -> np.ndarray:
    """The centres for vectors of a length; those of a length that was not sampled share one without a direction."""
    return centres.get(width, np.zeros((1, width)))


def _clustered(anchors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``anchors`` with the nearest centre and the angle to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in runs(batch.column("width")):
                piece = batch.slice(start, length)
                width = piece.column("width")[0].as_py()
                angles = _angles(matrix(piece.column("embedding"), width), _centres(centres, width))
                found = [pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))]
                yield pa.RecordBatch.from_arrays([*piece.columns, *found], [*piece.schema.names, "cluster", "angle"])

    fields = ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes)
    return anchors.mapInArrow(run, f"{fields}, cluster int, angle double")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` and ``anchors`` hold vec_id, an integer label and embedding, whose inner products are the scores: exact
    for vectors of integers.  An anchor's positives are its best ``positives`` rows of the same label.  For each,
    the best ``negatives`` rows of other labels whose scores are within ``band`` percent of the positive's are
    returned; ties go to the smaller vec_id.

    Rows without an id, a label or a vector of finite numbers take no part, nor do vectors of integers longer
    than 2^28.  Vectors are compared with those of their own length.  Rows that share an id count once, with the
    smallest label.  Anchors without a positive, and positives without a negative, are absent.
    """
    whole = scalar_type(rows, "embedding") == "long"
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))

    def usable(df: DataFrame) -> DataFrame:
        held = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                         F.size("embedding").alias("width")).where("vec_id is not null and label is not null")
        return held.where(finite(F.col("embedding")) & (squares < TOO_LONG**2 if whole else F.lit(True)))

    asked = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "width")).alias("of")).select("vec_id", "of.*")
    sample = asked.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("width", "embedding").toArrow()
    centres = {}
    for width in sample["width"].unique().to_pylist():
        vectors = [v for w, v in zip(sample["width"].to_pylist(), sample["embedding"].to_pylist()) if w == width]
        centres[width] = fitted_centres(np.array(vectors, np.float64).reshape(len(vectors), width))
    asked = checkpointed(_clustered(asked, centres))
    radii = {(r.width, r.cluster): r.radius for r in asked.groupBy("width", "cluster").agg(F.max("angle").alias("radius")).collect()}
    count, partitions = rows.count(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-count // BLOCK), min(partitions, count // SMALL_BLOCK + 1))

    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    found = (_best(usable(rows), asked, blocks, centres, radii, True, positives).withColumn("at", first("anchor_id"))
             .where(F.col("at") <= positives).groupBy("anchor_id")
             .agg(F.sort_array(F.collect_list(F.struct("at", "vec_id", "score"))).alias("positives")))
    found = checkpointed(found)
    listed = asked.join(found.select(F.col("anchor_id").alias("vec_id"), F.col("positives.score").alias("positives")), "vec_id")
    chosen = (_best(usable(rows), listed, blocks, centres, radii, False, negatives, band)
              .withColumn("rank", first("anchor_id", "positive")).where(F.col("rank") <= negatives))
    positive = F.col("positives")[F.col("positive")]
    return chosen.join(found, "anchor_id").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
