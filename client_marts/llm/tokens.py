"""Byte-level BPE encoding and decoding of whole texts.

Long texts are pre-tokenised in overlapping chunks.  Two runs over an overlap that started at
different places soon agree on a boundary; there the text is cut, and each piece is encoded by itself,
so the working memory depends on the chunk and not on the text.  Token ids are kept as packed
little-endian unsigned 32-bit integers, the layout of token shards.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.tables import read_table

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK, OVERLAP = 65_536, 1_024
#: Rows that are handed back at once.
ROWS = 512

_SPLIT = regex.compile(PATTERN)


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; built once in a worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) }
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _ends(text: str, start: int, high: int) -> Iterator[int]:
    """Where pre-tokens end up to ``high``, reading from ``start``."""
    # No pre-token depends on more than two characters after its end, so longer ones aren't read to theirs.
    for match in _SPLIT.finditer(text, start, high + 3):
        if match.end() > high:
            return
        yield match.end()


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Cut ``text`` where pre-tokens end, so that the pieces' tokens joined are the text's tokens.

    A cut needs a boundary on which the chunk before and the chunk after agree.  White space looks
    ahead, so no piece ends with it.  Without such a place in an overlap the piece runs on, and so does the
    reading before it: a text without a boundary takes time in proportion to its length.
    """
    start = end = 0
    before = (match.end() for match in _SPLIT.finditer(text))
    for border in range(chunk, len(text) - overlap, chunk):
        after = set(_ends(text, border, border + overlap))
        while end <= border + overlap:
            if end in after and not text[end - 1].isspace():
                yield text[start:end]
                start = end
                break
            end = next(before)
    yield text[start:]


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, token_ids) per row of ``docs`` (doc_id, text); a null text is empty and has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                packed = [b"".join(np.array(coder.encode_ordinary(piece), "<u4").tobytes() for piece in pieces(text))
                          for text in (value.as_py() or "" for value in part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())],
                                                 ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids binary")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with ``content``: the bytes of each row's tokens, joined."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                content = [coder.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist())
                           for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(content, pa.binary())],
                                                 ["doc_id", "token_ids", "content"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids binary, content binary")


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, per row of ``docs``."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of what they decode to."""
    return token_digests(read_table(spark, data_dir, "documents"), read_ranks())
