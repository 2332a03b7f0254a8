"""Token ids against encoding each text as a whole, and the way back to the same bytes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from client_marts.llm.tokens import decode, encode, encoding, pieces, read_ranks

from tests.llm.texts import odd_texts, prose, table


def test_tokens_match_whole_texts_and_round_trip(spark):
    ranks, texts = read_ranks(), [*odd_texts(), prose(8, 30_000) + "\n" * 5000 + "x" * 3000, "<|endoftext|> it's 12 o'clock\r\n"]
    found = decode(encode(table(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    whole = [encoding(ranks).encode_ordinary(text or "") for text in texts]
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in found] == whole
    assert [bytes(r.content).decode() for r in found] == [text or "" for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab 'slrve\n\t.!19é\u3000", max_size=120))
def test_pieces_have_the_tokens_of_the_text(text):
    coder = encoding(read_ranks())
    parts = list(pieces(text, chunk=16, overlap=8))
    assert "".join(parts) == text
    assert [i for part in parts for i in coder.encode_ordinary(part)] == coder.encode_ordinary(text)
