"""Word BPE against the tokenizers library, on text that the tests make up."""

import random

import numpy as np
from tokenizers import Tokenizer

from ridgeline.llm.word_bpe import WordEncoder, decode_ids, encode_texts, read_tokenizer

ODD = [
    "", " \n\t ", "Don't I'LL we'Ve", "a<|endoftext|>b < |endoftext|>", "ΑΣ ΣΣ İstanbul", "é é ́x",
    "y\u0085z\x1cq w", "½²٣ आज मौसम 日本語 👍🏽", "x" * 3000, "ab" * 500 + "!", "==== ... ====",
]


def test_ids_and_tokens_are_those_of_the_library(spark, docs_of):
    rng = random.Random(2)
    ranges = [(32, 127), (160, 0x2000), (0x2000, 0xD800), (0x10000, 0x20000), (32, 33)]
    noise = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(40)) for _ in range(200)]
    texts = [*ODD, *noise, None]
    tokenizer = read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    rows = decode_ids(encode_texts(docs_of(texts), tokenizer), tokenizer).collect()
    assert len(rows) == len(texts) and rows[0]["size"] == 1
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], dtype="<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs_of(texts).limit(0), tokenizer).count() == 0


def test_scanning_and_the_heap_merge_alike():
    encoder, rng = WordEncoder(read_tokenizer()), random.Random(5)
    for _ in range(50):
        word = "".join(rng.choices("abcdeinrst", k=90))
        bounds = [*range(len(word)), len(word) + len(encoder.end)]
        assert encoder.merge(word) == encoder._merge_long(word + encoder.end, bounds)
