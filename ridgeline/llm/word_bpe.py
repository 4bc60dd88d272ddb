"""BPE with word ends: encode texts to token ids and list the tokens of ids again.

The tokenizer's file states how a text is normalised and cut into words; the tokenizers library
applies these rules. Each new word is then merged here: an array holds the boundaries of its
parts, another beside it the ranks of adjacent parts. The lowest rank is found by scanning, the
boundary between its two parts is deleted, and the ranks on both sides are looked up anew.
A task keeps the ids of the words it has met.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm.texts import documents

NO_RANK = 2**40
#: Longer words are merged with a heap, as scanning takes quadratic time.
SCANNED_PARTS = 100
CHUNKS_KEPT, CHARS_KEPT = 800_000, 20_000_000


class WordEncoder:
    """Encodes text by a tokenizer file with a BPE model that marks the ends of words."""

    def __init__(self, file: str):
        rules = json.loads(file)
        model = rules["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        # By the merged text: the rank, and in the lowest eight bits the length of the left part.
        self.ranks = {a + b: rank << 8 | len(a) for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.tokens = {i: t.encode() for t, i in (self.ids | self.special).items()}
        self.at_special = re.compile("(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")")
        library = Tokenizer.from_str(file)
        self.normalise = library.normalizer.normalize_str
        self.words_of = library.pre_tokenizer.pre_tokenize_str
        # No rule joins text across these characters, so what lies between is encoded on its own.
        self.chunks = re.compile(r"[^ \t\n\r]+").findall
        self.packed = {t: int(i).to_bytes(4, "little") for t, i in (self.ids | self.special).items()}
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}
        self.chars_kept = 0

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        chunks = self.chunks(text)
        new = list(set(chunks).difference(self.known))
        self.known.update(zip(new, self._encode_chunks(new)))
        self.chars_kept += sum(map(len, new))
        ids = b"".join(map(self.known.__getitem__, chunks))
        if len(self.known) > CHUNKS_KEPT or self.chars_kept > CHARS_KEPT:
            self.known.clear()
            self.known_words.clear()
            self.chars_kept = 0
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The tokens of the ids, word ends included, with a space between them, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Token ids of each chunk; all of them pass the library's rules in one call."""
        joined = " ".join(chunks)
        plain = self.normalise(joined)
        # The position after each chunk and the space that follows it.
        ends = list(accumulate(len(part) + 1 for part in plain.split(" ")))
        # Chunks with white space of another kind or special tokens go by themselves.
        if len(ends) != len(chunks) or self.at_special.search(joined):
            if len(chunks) > 1:
                half = len(chunks) // 2
                return self._encode_chunks(chunks[:half]) + self._encode_chunks(chunks[half:])
            return [b"".join(map(self._encode_part, self.at_special.split(chunk))) for chunk in chunks]
        ids, at, found = [], 0, []
        for word, (start, _) in self.words_of(plain):
            while start >= ends[at]:
                ids.append(b"".join(found))
                found, at = [], at + 1
            found.append(self._encode_word(word))
        ids.append(b"".join(found))
        return ids + [b""] * (len(chunks) - len(ids))

    def _encode_part(self, part: str) -> bytes:
        if part in self.special:
            return self.packed[part]
        return b"".join(self._encode_word(word) for word, _ in self.words_of(self.normalise(part)))

    def _encode_word(self, word: str) -> bytes:
        ids = self.known_words.get(word)
        if ids is None:
            ids = self.known_words[word] = b"".join([self.packed[token] for token in self.merge(word)])
        return ids

    def merge(self, word: str) -> list[str]:
        """The tokens of one word, by merging its leftmost pair of lowest rank while there is one."""
        bounds = [*range(len(word)), len(word) + len(self.end)]
        word += self.end
        if len(bounds) > SCANNED_PARTS:
            return self._merge_long(word, bounds)
        rank_of = self.ranks.get
        ranks = [rank_of(word[a:b], NO_RANK) for a, b in zip(bounds, bounds[2:])]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            at = ranks.index(lowest)
            del bounds[at + 1], ranks[at]
            start, stop = bounds[at], bounds[at + 1]
            if at:
                before = bounds[at - 1]
                rank = rank_of(word[before:stop], NO_RANK)
                ranks[at - 1] = rank if rank & 255 == start - before else NO_RANK
            if at < len(ranks):
                rank = rank_of(word[start : bounds[at + 2]], NO_RANK)
                ranks[at] = rank if rank & 255 == stop - start else NO_RANK
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, word: str, bounds: list[int]) -> list[str]:
        """The same merges, each pair waiting in a heap by its rank and place."""
        stop_of = dict(zip(bounds, bounds[1:]))
        start_of = dict(zip(bounds[1:], bounds))
        heap: list[tuple[int, int, int]] = []

        def wait(start: int) -> None:
            middle = stop_of[start]
            if middle in stop_of:
                stop = stop_of[middle]
                rank = self.ranks.get(word[start:stop], NO_RANK)
                if rank & 255 == middle - start:
                    heapq.heappush(heap, (rank, start, middle, stop))

        for start in bounds[:-1]:
            wait(start)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if stop_of.get(start) != middle or stop_of.get(middle) != stop:
                continue
            del stop_of[middle]
            stop_of[start], start_of[stop] = stop, start
            wait(start)
            if start in start_of:
                wait(start_of[start])
        return [word[a:b] for a, b in sorted(stop_of.items())]


@lru_cache(maxsize=1)
def encoder(file: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    return WordEncoder(file)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file of the tokenizers library, a few megabytes at most.

    Without a path, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) to every row.

    NULL texts count as empty and have no ids. A column of that name is replaced; all other
    columns stay. No special tokens are added, but those written out in a text get their id.
    Rows are encoded where they are, without a shuffle.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([encoder(tokenizer).encode(t) for t in texts], dtype=object)

    return docs.withColumn("token_ids", encode(F.coalesce(text, F.lit(""))))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded`` (the tokens with spaces between) from ``token_ids``; NULL ids give ''."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([encoder(tokenizer).decode(i).decode() for i in ids], dtype=object)

    return encoded.withColumn("decoded", decode(F.coalesce("token_ids", F.lit(b""))))


def document_words(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode every document by words and decode its ids; return token counts and digests of both.

    The digests are taken next to the encoder, so neither ids nor texts leave the task.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokenizer)
        for batch in batches:
            found = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                found.append((
                    len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()
                ))
            out = pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
