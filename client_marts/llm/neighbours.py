"""Exact nearest neighbours by a block matrix join.

Queries and rows are dealt into blocks, and every pair of blocks is one tile.  In a tile, products of
8-bit codes give all distances within a known quantisation error.  Only pairs that can be among the
nearest by that bound are computed from the original vectors; heaps merge them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from client_marts.llm.tables import read_table

NEAREST = 10
#: Vectors in a block of queries and of rows, and queries whose distances are held at once.
QUERY_BLOCK, ROW_BLOCK, AT_ONCE = 2_048, 16_384, 128
QUERY_STEP = 100


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the step of each vector's codes and the length of what they miss."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / step).astype(np.int8)
    return codes, step[:, 0], np.linalg.norm(vectors - codes * step, axis=1)


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, nearest: int) -> list[tuple]:
    """(query, position of the query, row id, distance) of the nearest rows of each query in one tile.

    A row with the query's id and vector is the query itself; one such row is left out.
    """
    codes, steps, missed = _coded(rows)
    codes = codes.astype(np.float32 if rows.shape[1] <= 1024 else np.float64)  # both hold the sums of products exactly
    squares = (codes.astype(np.float64) ** 2).sum(axis=1) * steps**2
    out = []
    for first in range(0, len(queries), AT_ONCE):
        part = queries[first : first + AT_ONCE]
        code, step, miss = _coded(part)
        square = (code.astype(np.float64) ** 2).sum(axis=1) * step**2
        product = (code.astype(codes.dtype) @ codes.T) * step[:, None] * steps
        about = np.sqrt(np.maximum(0, square[:, None] + squares - 2 * product))
        error = miss[:, None] + missed + 1e-6 * (np.sqrt(square)[:, None] + np.sqrt(squares))
        count = min(nearest + 1, len(ids))
        bound = np.partition(about + error, count - 1, axis=1)[:, count - 1]
        for k, (query, vector) in enumerate(zip(query_ids[first : first + AT_ONCE], part)):
            some = np.flatnonzero(about[k] - error[k] <= bound[k])
            exact = np.sqrt(((rows[some] - vector) ** 2).sum(axis=1))
            own = some[(ids[some] == query) & (exact == 0)][:1]
            pairs = ((d, i) for d, i, at in zip(exact, ids[some], some) if at not in own)
            out += [(query, first + k, i, d) for d, i in heapq.nsmallest(nearest, pairs)]
    return out


def nearest_rows(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``nearest`` rows of ``vectors`` for each of ``queries``.

    Both hold vec_id and embedding.  Score is the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Rows without an id, and null, zero or not finite vectors take no part; vectors are
    compared with those of their own length.  Repeated rows are neighbours of their own, but a repeated
    query is answered once.
    """
    clean = [df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
             .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))) for df in (vectors, queries)]
    rows, asked = clean[0], clean[1].distinct()
    across, down = -(-asked.count() // QUERY_BLOCK), -(-rows.count() // ROW_BLOCK)
    # All copies of an id are in one block, so that a query finds itself there.
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))
    left = asked.select("*", F.size("embedding").alias("width"), block(across).alias("q"), every(down).alias("r"))
    right = rows.select("*", F.size("embedding").alias("width"), every(across).alias("q"), block(down).alias("r"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(rows):
            vectors = matrix(asked)
            found = tile(asked["vec_id"].to_numpy(), vectors, rows["vec_id"].to_numpy(), matrix(rows), nearest)
        columns = list(zip(*found)) or [[]] * 4
        marks = [hash(vectors[k].tobytes()) for k in columns[1]] if found else []
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "mark": pa.array(marks, pa.int64()),
                         "vec_id": pa.array(columns[2], pa.int64()), "score": pa.array(columns[3], pa.float64())})

    keys = ["width", "q", "r"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        run, "query_id long, mark long, vec_id long, score double")
    order = Window.partitionBy("query_id", "mark").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_rows(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
