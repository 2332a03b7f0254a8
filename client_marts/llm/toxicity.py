"""Toxicity of texts by a factorization machine over hashed terms.

Each term has a weight and a short vector.  The products of the vectors of two terms that occur in one
text add to its score, so a pair can be toxic where neither term is, or harmless where one of them is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.tables import held_out, read_table, sampled

#: Labelled rows that are learned from, about, and terms that the machine keeps of them.
TRAINING_ROWS, TERMS = 12_000, 512
BUCKETS, FACTORS, STEPS, RATE, PENALTY = 1 << 20, 8, 250, 0.05, 2e-4
#: Letters of a word's beginnings that are terms of their own.
STEMS = (4, 5)
#: A term in fewer of the labelled texts, or with fewer standard errors from chance, tells nothing.
LEAST_TEXTS, LEAST_ERRORS = 5, 5
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")


def term_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of the lower-cased words of a whole text and of their beginnings.

    A beginning stands for all forms of a word, also those that no labelled text has.
    """
    words = set(_WORD.findall(text.lower())) if text else set()
    terms = words.union(*({word[:n] + "*" for word in words if len(word) > n} for n in STEMS))
    codes = np.fromiter((zlib.crc32(t.encode("utf-8", "surrogatepass")) for t in terms), np.int64, len(terms))
    return np.unique(codes % BUCKETS)


@dataclass
class FactorizationMachine:
    """Weights by kept term; ``column`` gives a bucket's term or -1."""

    column: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """The chance (0 to 1) that a text is toxic."""
        terms = self.column[term_buckets(text)]
        terms = terms[terms >= 0]
        some = self.factors[terms]
        pairs = 0.5 * ((some.sum(axis=0) ** 2).sum() - (some**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.linear[terms].sum() + pairs, -30, 30))))


def _telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The buckets whose presence deviates most from independence of the label, in standard errors."""
    all_terms = np.concatenate(texts)
    seen = np.bincount(all_terms, minlength=BUCKETS).astype(float)
    marked = np.bincount(all_terms, np.repeat(toxic, [len(t) for t in texts]), minlength=BUCKETS)
    share = toxic.mean()
    errors = np.abs(marked - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    errors[seen < LEAST_TEXTS] = 0
    best = np.argsort(-errors, kind="stable")[:TERMS]
    return best[errors[best] > LEAST_ERRORS]


def fit(texts: list[np.ndarray], toxic: np.ndarray) -> FactorizationMachine:
    """Learn from term buckets by text and their labels (0 or 1), by Adam steps on the log loss."""
    kept = _telling_terms(texts, toxic)
    column = np.full(BUCKETS, -1, np.int32)
    column[kept] = np.arange(len(kept))
    rows = np.zeros((len(texts), len(kept)), np.float32)
    for row, terms in zip(rows, texts):
        found = column[terms]
        row[found[found >= 0]] = 1
    start = np.random.default_rng(3).normal(0, 0.05, (len(kept), FACTORS))
    state = [np.zeros(1), np.zeros(len(kept)), start]
    state[0][0] = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    mean, square = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, STEPS + 1):
        bias, linear, factors = (x.astype(np.float32) for x in state)
        sums = rows @ factors
        raw = bias + rows @ linear + 0.5 * ((sums**2).sum(axis=1) - rows @ (factors**2).sum(axis=1))
        off = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / len(toxic)).astype(np.float32)
        slopes = [off.sum(keepdims=True), rows.T @ off, rows.T @ (off[:, None] * sums) - (rows.T @ off)[:, None] * factors]
        for k, slope in enumerate(slopes):
            slope = slope + PENALTY * state[k] * (k > 0)
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            state[k] = state[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(column, float(state[0][0]), state[1], state[2])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine | None:
    """Fit on about ``rows`` texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    The rows are chosen by a hash of their id.  Null labels, ids and texts teach nothing.  None if no
    row is left.
    """
    labels = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null")
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(sampled(share, "doc_id")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_buckets(text.as_py()).astype("<i4").tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(terms, pa.binary())], ["toxic", "terms"])

    sample = (docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
              .select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(run, "toxic int, terms binary").toArrow())
    if not len(sample):
        return None
    return fit([np.frombuffer(t.as_py(), "<i4") for t in sample["terms"]], sample["toxic"].to_numpy().astype(float))


def scored(docs: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text), from the text alone.

    A null or empty text has no terms and gets the score of the bias; without a model all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            scores = [machine.score(text.as_py()) if machine else 0.0 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
