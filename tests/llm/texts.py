"""Small made-up documents for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, alphabet: str = "abcdefghij") -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(alphabet, k=pick.randint(2, 7))) for _ in range(words))


def table(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """``texts`` as documents, numbered from 0 unless ``ids`` are given, with columns that operators also use."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in zip(ids, texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", "'x' as key", "'x' as text_key", "'x' as score", "'x' as kept", "'x' as words")


def odd_texts() -> list[str | None]:
    """Null, empty, blank, unspaced, very long, repeated and non-ASCII texts."""
    base = prose(1, 300)
    return [None, "", " \n\t", "word", "ÀÉ ß ς İ 漢字 😀", "a" * 3000, base, base, base.replace(" ", "  ", 5),
            prose(2, 200) + " " + base[200:900], prose(3, 40_000), "!!! ... ???", base.upper(), "x\u00a0y\u2003z " * 300]
