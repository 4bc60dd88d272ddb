"""Tokeniser and length histogram against the tokeniser library and direct sums."""

import numpy as np
import tiktoken

from ridgeline.llm.byte_bpe import SPLIT, Encoder, count_tokens, decode_ids, encode_texts, read_vocabulary
from ridgeline.llm.length_histogram import length_histogram

# Made-up texts: every kind of white space, scripts, long pieces and special-token look-alikes.
TEXTS = [
    "", " ", "a  b \n\n c", "it's John's", "naïve café 日本語テスト", "<|endoftext|> x", "x" * 3000,
    "abab" * 200, "\u0000 a　b", "💩 👨‍👩‍👧", " tail ", "1234567 89,0!!??", "the and of " * 50, None,
]


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs_of):
    vocabulary = read_vocabulary()
    library = tiktoken.Encoding(
        "own", pat_str=SPLIT, mergeable_ranks=Encoder(vocabulary).ranks, special_tokens={}
    )
    rows = count_tokens(decode_ids(encode_texts(docs_of(TEXTS), vocabulary), vocabulary), vocabulary).collect()
    for row in rows:
        text = row["text"] or ""
        ids = np.frombuffer(bytes(row["token_ids"]), dtype="<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert row["n_tokens"] == len(ids)
    assert len(rows) == len(TEXTS)


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 7, 1030, 5000, None]
    known = [n for n in lengths if n is not None]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(set(known))
    for r in rows:
        limit = r["n_tokens"]
        assert r["documents"] == known.count(limit)
        assert r["documents_at_least"] == sum(n >= limit for n in known)
        assert r["tokens_at_least"] == sum(n for n in known if n >= limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in known)
        assert r["share_up_to"] == sum(n <= limit for n in known) / len(known)
    assert length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0
