"""Score text quality with a factorisation machine.

A document is a sparse vector: hashed words and, as one-hot bins, statistics of its structure
and its recorded length. The machine weighs every feature and every pair of features, the
latter by the product of two short vectors; the sum over all pairs takes linear time, since it
equals half the difference between the square of the sum and the sum of the squares.

The model is fitted by the driver on a bounded sample of labelled documents and then scores
every document where it is stored.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents
from ridgeline.sources.tables import table_path

WORD_SLOTS = 4096
BINS = 12
WORDS_KEPT = 500_000

OTHER, LOWER, UPPER, DIGIT, SPACE, PUNCTUATION = range(6)
#: The scripts end below this code point; what lies above counts as OTHER.
SCRIPTS_END = 0x32400


def _class_of(char: str) -> int:
    if char in "_.,;:?":
        return PUNCTUATION
    if char.isspace():
        return SPACE
    if char.isupper():
        return UPPER
    # Vowel signs and accents written as marks of their own belong to their letter.
    if char.isalpha() or unicodedata.category(char)[0] == "M":
        return LOWER
    return DIGIT if char.isnumeric() else OTHER


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point up to SCRIPTS_END, kept by the worker process."""
    return np.array([*map(_class_of, map(chr, range(SCRIPTS_END))), OTHER], dtype=np.uint8)


class Slots(dict):
    """Slot of each word met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        slot = self[word] = zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS
        return slot


SLOTS = Slots()


def describe(text: str, recorded_length: float) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Word slots of a text with their weights (of length 1 together), and its statistics."""
    words = text.split()
    slots = np.fromiter(map(SLOTS.__getitem__, words), dtype=np.int64, count=len(words))
    counts = np.bincount(slots, minlength=1)
    used = np.flatnonzero(counts)
    weights = np.log1p(counts[used])
    weights = weights / (np.linalg.norm(weights) or 1.0)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    classes = character_classes()[np.minimum(codes, SCRIPTS_END)]
    kinds = np.bincount(classes, minlength=6)
    chars, n, lines = max(1, len(codes)), max(1, len(words)), text.split("\n")
    letters = max(1, kinds[LOWER] + kinds[UPPER])
    word_ends = np.append(classes[1:] == SPACE, True)[: len(classes)]
    return used, weights, [
        np.log1p(recorded_length), np.log1p(len(words)), len(codes) / n,
        (kinds[OTHER] + kinds[PUNCTUATION]) / chars, kinds[UPPER] / letters, kinds[DIGIT] / chars,
        kinds[SPACE] / chars,
        len(used) / n, counts.max() / n,
        float((slots[1:] == slots[:-1]).mean()) if len(slots) > 1 else 0.0,
        ((classes == OTHER) & word_ends).sum() / n, text.count(" | ") / n,
        n / len(lines), len(set(lines)) / len(lines),
    ]


@dataclass
class FactorisationMachine:
    """Weights of a fitted model; ``edges`` are the inner bin edges of each statistic."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    edges: np.ndarray

    def slots_of(self, stats: list[float]) -> np.ndarray:
        """One slot for each statistic: the bin its value falls in."""
        return WORD_SLOTS + np.arange(len(stats)) * BINS + (self.edges < np.array(stats)[:, None]).sum(1)

    def score(self, slots: np.ndarray, weights: np.ndarray) -> float:
        """Probability of label 1 for one sparse document, in time linear in its features."""
        parts = self.factors[slots] * weights[:, None]
        pairs = 0.5 * ((parts.sum(0) ** 2).sum() - (parts**2).sum())
        logit = self.bias + self.linear[slots] @ weights + pairs
        return float(1.0 / (1.0 + np.exp(-np.clip(logit, -30, 30))))


def join_features(
    model: FactorisationMachine, slots: np.ndarray, weights: np.ndarray, stats: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    binned = model.slots_of(stats)
    share = np.full(len(binned), len(binned) ** -0.5)
    return np.concatenate([slots, binned]).astype(np.int64), np.concatenate([weights, share])


def fit(
    sample: pd.DataFrame, rank: int = 8, epochs: int = 25, rate: float = 0.02,
    decay: float = 1e-4, seed: int = 5,
) -> FactorisationMachine:
    """Fit to rows of slots, weights, stats and label by mini-batches of adaptive steps.

    Without rows of both labels the score is the smoothed share of label 1.
    """
    labels = sample["label"].to_numpy(dtype=float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    stats = np.stack(sample["stats"]) if len(sample) else np.zeros((1, 14))
    width = WORD_SLOTS + stats.shape[1] * BINS
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(width), np.zeros((width, rank)),
        np.quantile(stats, np.arange(1, BINS) / BINS, axis=0).T,
    )
    if len(set(labels)) < 2:
        return model
    model.factors = rng.normal(0, 0.05, (width, rank))
    rows = [join_features(model, *r) for r in zip(sample["slots"], sample["weights"], sample["stats"])]
    params = [np.array([model.bias]), model.linear, model.factors]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), 256):
            part = order[start : start + 256]
            x = np.zeros((len(part), width))
            for k, row in enumerate(part):
                x[k, rows[row][0]] = rows[row][1]
            bias, linear, factors = params
            sums, squares = x @ factors, x**2
            logit = bias + x @ linear + 0.5 * ((sums**2).sum(1) - squares @ (factors**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[part]) / len(part)
            slopes = [
                np.array([error.sum()]), x.T @ error + decay * linear,
                x.T @ (error[:, None] * sums) - factors * (squares.T @ error)[:, None] + decay * factors,
            ]
            step += 1
            for p, m, v, slope in zip(params, first, second, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.bias = float(params[0][0])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> FactorisationMachine:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of the id.

    ``docs`` needs doc_id, text and n_chars, ``labels`` doc_id and label (0 or 1); rows with a
    NULL label or id are left out. Only the sample's sparse features reach the driver.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null").select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [describe(t, n) for t, n in zip(batch["text"], batch["n_chars"])]
            yield pd.DataFrame(found, columns=["slots", "weights", "stats"]).assign(
                label=batch["label"].to_numpy(), doc_id=batch["doc_id"].to_numpy()
            )

    # At most max_rows ids and labels.
    rows = _inputs(docs).join(F.broadcast(chosen), "doc_id").mapInPandas(
        features, "doc_id long, slots array<int>, weights array<float>, stats array<double>, label int"
    )
    return fit(rows.toPandas().sort_values("doc_id", ignore_index=True))


def _inputs(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", text.alias("text"),
        F.greatest(F.coalesce("n_chars", F.length(text)), F.lit(0)).cast("double").alias("n_chars"),
    )


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better; replacing a column of that name) to every row.

    ``docs`` needs text and n_chars. NULL texts are scored as empty ones, and a missing
    n_chars is taken from the text. Equal texts with equal n_chars have equal scores.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in batches:
            yield pd.Series([
                model.score(*join_features(model, *describe(t, n))) for t, n in zip(texts, lengths)
            ], dtype=float)

    text = F.coalesce("text", F.lit(""))
    length = F.greatest(F.coalesce("n_chars", F.length(text)), F.lit(0)).cast("double")
    return docs.withColumn("score", score(text, length))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels for learning: those whose id's CRC-32 is no multiple of five."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the ids is never learnt from."""
    docs = documents(spark, tables_dir)
    model = learn_quality(docs, quality_labels(spark, tables_dir))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
