"""Language identification in two levels: the family first, then the languages within it.

Texts are counts of hashed letter trigrams over their whole length.  One linear support vector machine
per family separates it from the others; within a family, one per pair of languages separates close
relatives by what tells exactly those two apart.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm import linear_svm
from client_marts.llm.tables import held_out, read_table, sampled

#: Families of languages by code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
#: Labelled rows that are learned from, about, shared evenly by the languages.
TRAINING_ROWS = 8_000
BUCKETS, BLOCK = 2_048, 1 << 20
UNDETERMINED = "und"

_SPACE = 32
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else _SPACE for c in range(256)],
                    np.uint32)


def trigrams(text: str) -> np.ndarray:
    """Square roots of the hashed trigram counts of a whole text, with length 1 (0 without letters)."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(codes), BLOCK):
        part = np.concatenate([[_SPACE], _LETTERS[codes[max(0, start - 2) : start + BLOCK]], [_SPACE]]).astype(np.uint32)
        gram = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        gram = gram[part[1:-1] != _SPACE] * np.uint32(2654435761)
        counts += np.bincount(gram >> np.uint32(21), minlength=BUCKETS)
    values = np.sqrt(counts)
    return (values / max(1.0, np.linalg.norm(values))).astype(np.float32)


@dataclass
class LanguageModel:
    """Weights by family and by pair of languages."""

    members: dict[str, list[str]]
    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language and the confidence (0 to 1) for each row of trigram features."""
        chance = lambda weights, rows: 1 / (1 + np.exp(-3 * (rows @ weights[:-1] + weights[-1])))
        names = list(self.members)
        family = np.stack([chance(self.families[name], rows) if len(names) > 1 else np.ones(len(rows)) for name in names])
        best = family.argmax(axis=0)
        langs, scores = np.empty(len(rows), object), family.max(axis=0)
        for k, name in enumerate(names):
            mine = np.flatnonzero(best == k)
            within = self.members[name]
            votes = np.zeros((len(within), len(mine)))
            for i, j in combinations(range(len(within)), 2):
                first = chance(self.pairs[within[i], within[j]], rows[mine])
                votes[i] += first
                votes[j] += 1 - first
            langs[mine] = np.array(within, object)[votes.argmax(axis=0)]
            if len(within) > 1:
                scores[mine] *= votes.max(axis=0) / (len(within) - 1)
        return list(langs), scores


def fit(rows: np.ndarray, langs: list[str]) -> LanguageModel:
    """Learn both levels from trigram features and their languages."""
    langs = np.array(langs, object)
    family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        members.setdefault(family_of.get(lang, lang), []).append(lang)
    sign = lambda chosen: np.where(chosen, 1, -1)
    families = {name: linear_svm.fit(rows, sign(np.isin(langs, within))) for name, within in members.items()
                if len(members) > 1}
    pairs = {}
    for within in members.values():
        for one, other in combinations(within, 2):
            both = (langs == one) | (langs == other)
            pairs[one, other] = linear_svm.fit(rows[both], sign(langs[both] == one))
    return LanguageModel(members, families, pairs)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on about ``rows`` rows of ``labelled`` (doc_id, text, lang), chosen by a hash of id and text.

    So of many copies of a text as few are taken as of other rows, and a repeated row counts once.  Rows
    without a text or language teach nothing.  None if no row is left.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return None
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / len(counts) / n))])
    chosen = labelled.where(sampled(rates[F.col("lang")], "doc_id", "text")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [trigrams(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "features"])

    def learn(sample: pa.Table) -> pa.Table:
        features = np.empty((len(sample), BUCKETS), np.float32)
        for row, packed in zip(features, sample["features"]):
            row[:] = np.frombuffer(packed.as_py(), np.float16)
        return pa.table({"model": [pickle.dumps(fit(features, sample["lang"].to_pylist()))]})

    # One task learns from the bounded sample, so only the weights reach the driver.
    models = (chosen.mapInArrow(run, "lang string, features binary")
              .groupBy().applyInArrow(learn, "model binary").collect())
    return pickle.loads(models[0].model) if models else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = docs.drop("lang_pred", "score", "_lettered")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch.column("_lettered"), bool)
            langs, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            texts = batch.column("text")
            for some in np.array_split(np.flatnonzero(known), max(1, known.sum() // 1024)) if model else ():
                if len(some):
                    langs[some], scores[some] = model.predict(np.stack([trigrams(texts[int(i)].as_py()) for i in some]))
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_lettered"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*(n for n in batch.schema.names if n != "_lettered"), "lang_pred", "score"])

    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return kept.withColumn("_lettered", lettered).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
