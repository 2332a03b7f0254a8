"""Removal of every byte that lies in a long string occurring more than once in the corpus.

A string of a given length starts at every position.  Neighbouring ones mostly have the same place of
the least fingerprint among the shorter strings inside them; such a run of string starts is the unit
that is exchanged, about one for a hundred bytes.  Equal strings have equal fingerprints, so only runs whose
fingerprint also occurs elsewhere matter: if the whole run recurs, all its strings do, and if not, it is
refined into shorter runs and at last into single strings.  No step gathers the places of a common one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.tables import read_table
from client_marts.session import checkpointed

#: Bytes of a repeated string: 400 unless told otherwise, and no less or more than these.
LENGTH, SHORTEST, LONGEST = 400, 256, 512
#: Positions that are hashed at once, and the low bits of a fingerprint that hold its place among them.
BLOCK, PLACE = 1 << 17, np.uint64((1 << 19) - 1)
#: String starts in a part of a run, by step of refinement.
WIDTHS = (16, 1)
#: Rows that are handed back at once.
ROWS = 512

_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of two parts that cover them."""
    value = left * np.uint64(0x9E3779B97F4A7C15)
    value += right
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value


def _hashes(codes: np.ndarray, width: int, known: dict[int, np.ndarray]) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes; ``known`` keeps those of the powers of two below."""
    span, values = 1, known.setdefault(1, _BYTES[codes])
    while 2 * span <= width:
        values = known[2 * span] = known[2 * span] if 2 * span in known else _joined(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return _joined(values[:-rest], values[rest:]) if rest else values


def _least(values: np.ndarray, count: int) -> np.ndarray:
    """The minimum of every ``count`` neighbours."""
    span = 1
    while 2 * span <= count:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = count - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _gram(length: int) -> int:
    """Bytes of the fingerprinted strings inside those of ``length`` bytes."""
    return max(128, 12 * length // 25)


def _blocks(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Parts (text, offset, bytes) to hash together.

    Short texts share a block; long ones are cut with an overlap, so each string start is in one part.
    """
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - length + 1), BLOCK):
            part = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - offset), offset)
            parts.append((number, offset, part))
            size += len(part)
            if size >= BLOCK:
                yield parts
                parts, size = [], 0
    if parts:
        yield parts


def _runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, n, lead, gram, run) of every run.

    It has n string starts; their fingerprint lies lead bytes after the first; run hashes what they cover.
    """
    for parts in _blocks(texts, length):
        number, offset, codes = zip(*parts)
        size = np.array([len(c) for c in codes])
        begin = np.cumsum(size) - size
        end = begin + size - length + 1  # no string starts here or after it in its part
        known: dict[int, np.ndarray] = {}
        grams = _hashes(np.concatenate(codes), _gram(length), known)
        marked = grams & ~PLACE
        marked |= np.arange(len(grams), dtype=np.uint64)
        place = (_least(marked, length - _gram(length) + 1) & PLACE).astype(np.int64)
        new = np.empty(len(place), bool)
        np.not_equal(place[1:], place[:-1], out=new[1:])
        new[begin] = True
        new[end[:-1]] = True
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(place)))
        part = np.searchsorted(begin, first, "right") - 1
        real = first < end[part]
        first, n, part = first[real], n[real], part[real]
        quarter = known[128]
        half = lambda at: _joined(quarter[at], quarter[at + 128])
        last, rest = first + n - 1, length - 256
        run = _joined(_joined(half(first), half(first + rest)), _joined(half(last), half(last + rest)))
        yield (np.array(number)[part], np.array(offset)[part] + first - begin[part], n, place[first] - first,
               grams[place[first]].astype(np.int64), run.astype(np.int64))


def string_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, start, n, lead, gram, run) of all runs of ``texts`` (text_key, content)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for text, *columns in _runs([value.as_py() for value in batch.column("content")], length):
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (keys[text], *columns)],
                                                 names)

    names = ["text_key", "start", "n", "lead", "gram", "run"]
    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _parts(content: np.ndarray, run: dict[str, int], width: int, length: int) -> tuple[np.ndarray, ...]:
    """(start, n, lead, key, whole) of the parts of a run with up to ``width`` string starts each.

    Parts are laid out from the run's fingerprint, so equal strings are in equal places of their parts.
    ``key`` hashes the bytes that all strings of a part share, ``whole`` those that it covers.
    """
    start, n, lead = run["start"], run["n"], run["lead"]
    before = lead - np.arange(n)
    layer = before // width
    first = np.flatnonzero(np.append(True, layer[1:] != layer[:-1]))
    count = np.diff(np.append(first, n))
    known: dict[int, np.ndarray] = {}
    strings = _hashes(content[start : start + n + length - 1], length, known)
    if width == 1:
        return start + first, count, before[first], strings, strings
    shared = _hashes(content[start : start + n + length - 1], length - width + 1, known)
    key = shared[lead - layer[first] * width]
    return start + first, count, before[first], key, _joined(strings[first], strings[first + count - 1])


def refined(texts: DataFrame, width: int, length: int) -> DataFrame:
    """The runs in ``texts``._runs cut into parts of ``width`` string starts, as rows like those of runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(*(batch.column(c) for c in ("_key", "text", "_runs"))):
                content = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*(_parts(content, r, width, length) for r in runs.as_py()))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), key.as_py())), *map(pa.array, columns)], names)

    names = ["text_key", "start", "n", "lead", "gram", "run"]
    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _resolved(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of ``runs``, those that recur as a whole; and those to refine, one place for each kind.

    A fingerprint with one kind of run is settled, and so is one whose kinds all recur.
    """
    kinds = runs.groupBy("gram", "run").agg(F.count("*").alias("times"), F.min(F.struct("text_key", "start", "n", "lead")).alias("at"))
    open_grams = (kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("times").alias("least"))
                  .where("kinds > 1 and least = 1").select("gram"))
    whole = runs.join(kinds.where("times > 1").select("gram", "run"), ["gram", "run"], "left_semi")
    return whole.select("text_key", "start", "n"), kinds.join(open_grams, "gram", "left_semi").select("at.*")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, spans) of the texts of ``docs`` (doc_id, text, _key) that hold repeated strings.

    ``spans`` are (start, end) byte ranges, which may overlap.  A text that occurs twice is repeated as
    a whole; equal texts have equal spans and therefore one row.
    """
    long = docs.where(F.octet_length("text") >= length)
    runs = string_runs(long.select(F.col("_key").alias("text_key"), F.col("text").cast("binary").alias("content")), length)
    common = runs.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1").select("gram")
    whole, partly = _resolved(checkpointed(runs.join(common, "gram", "left_semi")))
    one_copy = long.groupBy("_key").agg(F.min("doc_id").alias("_one"))
    for width in WIDTHS:
        listed = (partly.groupBy(F.col("text_key").alias("_key"))
                  .agg(F.collect_list(F.struct("start", "n", "lead")).alias("_runs")).join(one_copy, "_key"))
        # All columns stay and _key is the only join key, so that this exchange of the texts also serves the
        # caller's join.  No id is below _one, so this picks one copy; an equality would become a key.
        parts = refined(docs.join(listed, "_key").where("doc_id <= _one or _one is null"), width, length)
        again, partly = _resolved(parts)
        whole = whole.unionByName(again)
    return (whole.select("text_key", F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end")).alias("span"))
            .groupBy("text_key").agg(F.collect_set("span").alias("spans")))


def covered(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """The union of byte ranges as sorted ranges that do not touch."""
    out: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(start, end) for start, end in out]


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept: the UTF-8 text without repeated strings.

    Strings of ``length`` bytes, from 256 to 512, count as repeated if they start anywhere else.
    Repeats are judged on the whole input, within and across rows, and all their places go, the first
    included.  ``kept`` is binary, as a removed range may begin or end inside a character.  A null text
    counts as empty.  Columns of these names are replaced; all others are passed on.
    """
    if not SHORTEST <= length <= LONGEST:
        raise ValueError(f"length must be from {SHORTEST} to {LONGEST}, not {length}")
    own = ["n_bytes", "n_removed", "n_spans", "kept"]
    rows = docs.drop(*own, "_key", "_spans", "_runs", "_one")
    keyed = rows.withColumn("_key", F.xxhash64("text"))
    spans = repeated_spans(keyed, length).select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    joined = keyed.join(spans, "_key", "left").drop("_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                found = []
                for text, spans in zip(part.column("text"), part.column("_spans")):
                    text, spans = (text.as_py() or "").encode("utf-8", "surrogatepass"), covered(spans.as_py() or [])
                    edges = [0, *(x for span in spans for x in span), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    found.append((len(text), len(text) - len(kept), len(spans), kept))
                columns = [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(zip(*found))]
                passed = [c for name, c in zip(part.schema.names, part.columns) if name != "_spans"]
                yield pa.RecordBatch.from_arrays([*passed, *columns], names)

    names = [*rows.columns, *own]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
                       + ["n_bytes long", "n_removed long", "n_spans long", "kept binary"])
    return joined.mapInArrow(run, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document recurs in strings of 400 bytes, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
