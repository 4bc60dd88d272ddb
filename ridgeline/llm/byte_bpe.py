"""Byte-level BPE: encode texts to token ids and decode the ids again.

Texts are split into pieces by the tokenizer's pattern. The pieces a task has not met yet are
encoded together as padded matrices, one row a piece, in buckets of similar length. In each
round every row merges its leftmost pair of lowest rank; the freed column is closed up, and
rows without a pair left are done. Pairs are looked up in a hash table held in two arrays.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents

#: The split pattern of the public byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
BUCKETS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
PIECES_KEPT, CHARS_KEPT = 400_000, 10_000_000
CHARS_AT_ONCE = 1_000_000


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their union."""

    MIXER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pairs: dict[tuple[int, int], int], width: int):
        self.width = width
        bits = max(4, len(pairs).bit_length() + 2)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        keys = np.array([a * width + b for a, b in pairs], dtype=np.int64)
        values = np.array(list(pairs.values()), dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            # One key enters each free slot; the others move on by one.
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] == -1]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.MIXER) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the unions, ``NO_PAIR`` where there is none or an id is padding (-1)."""
        keys = left.astype(np.int64) * self.width + right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.values[slots], NO_PAIR)
        open_ = np.nonzero((held != keys) & (held != -1) & (keys != -2))
        while len(open_[0]):
            at = (slots[open_] + 1) & self.mask
            slots[open_] = at
            held, wanted = self.keys[at], keys[open_]
            found[open_] = np.where(held == wanted, self.values[at], NO_PAIR)
            more = (held != wanted) & (held != -1)
            open_ = tuple(axis[more] for axis in open_)
        return found


class Encoder:
    """Encodes pieces of text by a vocabulary of byte strings ranked by merge order."""

    def __init__(self, vocabulary: bytes):
        entries = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank
        self.pairs = PairTable(pairs, len(self.tokens))
        self.known: dict[str, bytes] = {}
        self.chars_kept = 0
        self.split = regex.compile(SPLIT).findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out, start = [], 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and chars < CHARS_AT_ONCE:
                chars += len(texts[stop])
                stop += 1
            split = [self.split(text) for text in texts[start:stop]]
            if len(self.known) > PIECES_KEPT or self.chars_kept > CHARS_KEPT:
                self.known.clear()
                self.chars_kept = 0
            new = set(chain.from_iterable(split)).difference(self.known)
            self.known.update(self._encode_pieces(new))
            self.chars_kept += sum(map(len, new))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
            start = stop
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        ids: dict[str, bytes] = {}
        buckets: dict[int, list[tuple[str, bytes]]] = {width: [] for width in BUCKETS}
        for piece in pieces:
            raw = piece.encode("utf-8")
            rank = self.ranks.get(raw)
            if rank is not None:
                ids[piece] = rank.to_bytes(4, "little")
            elif len(raw) > BUCKETS[-1]:
                ids[piece] = np.array(self._merge_long(raw), dtype="<u4").tobytes()
            else:
                buckets[BUCKETS[bisect_left(BUCKETS, len(raw))]].append((piece, raw))
        for width, bucket in buckets.items():
            rows = max(1, 2_000_000 // width)
            for k in range(0, len(bucket), rows):
                part = bucket[k : k + rows]
                ids.update(zip((p for p, _ in part), self._merge([r for _, r in part], width)))
        return ids

    def _merge(self, raws: list[bytes], width: int) -> list[bytes]:
        """Merge the pieces of one bucket; each round shortens every unfinished one by an id.

        The matrices hold a piece in each column, so that every step runs over long rows.
        """
        lengths = np.fromiter(map(len, raws), dtype=np.int64, count=len(raws))
        padded = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raws), dtype=np.uint8)
        ids = self.byte_ids[padded.reshape(len(raws), width).T]
        ids[np.arange(width)[:, None] >= lengths] = -1
        pairs = self.pairs.find(ids[:-1], ids[1:])
        columns, done = np.arange(len(raws)), [b""] * len(raws)
        while len(columns):
            lowest = pairs.min(axis=0, initial=NO_PAIR)
            live = lowest != NO_PAIR
            if not live.all():
                finished = columns[~live]
                joined, step = ids[:, ~live].T.astype("<u4").tobytes(), 4 * len(ids)
                for k, (column, n) in enumerate(zip(finished.tolist(), lengths[finished].tolist())):
                    done[column] = joined[k * step : k * step + 4 * n]
                columns, lowest = columns[live], lowest[live]
                ids, pairs = ids[:, live], pairs[:, live]
                if not len(columns):
                    break
            at = np.zeros(len(columns), dtype=np.int64)
            for row in range(len(pairs) - 1, -1, -1):
                at[pairs[row] == lowest] = row
            each = np.arange(len(columns))
            ids[at, each] = lowest
            lengths[columns] -= 1
            ids, pairs = _without(ids, at + 1), _without(pairs, at)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < len(pairs))
            pairs[at[before] - 1, before] = self.pairs.find(ids[at[before] - 1, before], lowest[before])
            pairs[at[after], after] = self.pairs.find(lowest[after], ids[at[after] + 1, after])
        return done

    def _merge_long(self, raw: bytes) -> list[int]:
        """The same merges for one very long piece, by a heap of ranked pairs."""
        ids = self.byte_ids[np.frombuffer(raw, dtype=np.uint8)].tolist()
        tokens, ranks = self.tokens, self.ranks
        left, right = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]

        def rank_at(k: int) -> int | None:
            return ranks.get(tokens[ids[k]] + tokens[ids[right[k]]]) if right[k] >= 0 else None

        heap = [(r, k) for k in range(len(ids)) if (r := rank_at(k)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            if ids[k] < 0 or rank_at(k) != rank:
                continue
            gone = right[k]
            ids[k], ids[gone], right[k] = rank, -1, right[gone]
            if right[k] >= 0:
                left[right[k]] = k
            for at in (left[k], k):
                if at >= 0 and (r := rank_at(at)) is not None:
                    heapq.heappush(heap, (r, at))
        return [i for i in ids if i >= 0]


def _without(matrix: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The matrix without one entry a column, closed up to the top."""
    return np.where(np.arange(len(matrix) - 1)[:, None] < row, matrix[:-1], matrix[1:])


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Encoder:
    """The encoder of this worker process, kept from task to task."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file: one base64-encoded token and its rank a line, under a megabyte or so.

    Without a path, ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) to every row.

    NULL texts count as empty and have no ids. A column of that name is replaced; all other
    columns stay. Ids are those of ordinary text, without special tokens. Rows are encoded
    where they are, without a shuffle.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(encoder(vocabulary).encode(texts.tolist()), dtype=object)

    return docs.withColumn("token_ids", encode(F.coalesce(text, F.lit(""))))


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded`` (binary: the UTF-8 bytes) from ``token_ids``; NULL ids give none."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(encoder(vocabulary).decode)

    return encoded.withColumn("decoded", decode(F.coalesce("token_ids", F.lit(b""))))


def count_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of ids that :func:`encode_texts` gives a row."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(i) // 4 for i in encoder(vocabulary).encode(texts.tolist())], dtype="int64")

    return docs.withColumn("n_tokens", count(F.coalesce(text, F.lit(""))))


def document_tokens(
    spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode every document and decode its ids; return token counts and digests of both.

    The digests are taken next to the encoder, so neither ids nor texts leave the task.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                ids = bpe.encode(part["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_tokens": [len(i) // 4 for i in ids],
                    "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids],
                })

    return documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
