"""Near-duplicate documents by Order MinHash and banded alignment.

A text is read as runs of five words; a run that occurs again gets its occurrence number, so
all runs of a text differ. Each of several hash functions picks the three runs with the
smallest hashes and keeps them in text order. Two texts agree in such a sketch if they share
the runs and their order, which is likely only if one can be edited into the other. Texts
that agree in a sketch meet in a bucket, where an alignment within a band around the diagonal
verifies each link. The classes are the connected components of the verified links.

Equal texts are one text from the start. A bucket of many texts is dealt out in parts, so no
task holds more than a bounded number of texts. What the parts leave unlinked then meets the
rest of its bucket, by pairs of sketches where there are many such texts, so a text finds the
same links in a bucket of any size.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents, settled

SHINGLE = 5
SKETCHES, PICKED = 16, 3
WORDS_KEPT = 500_000

MIX = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.random.default_rng(3).integers(1, 2**63, size=SKETCHES, dtype=np.uint64) | np.uint64(1)

find_words = re.compile(r"\w+").findall


class Hashes(dict):
    """Hash of each word met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "replace"))
        return value


HASHES = Hashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of all runs of five words in text order; repeats carry their number.

    Case and punctuation do not count. A text of fewer words is one run, one without words has
    none.
    """
    words = find_words(text.lower())
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    runs = np.full(max(1, len(words) - SHINGLE + 1), min(len(words), SHINGLE), dtype=np.uint64)
    for j in range(min(len(words), SHINGLE)):
        runs = _mixed(runs + hashed[j : j + len(runs)])
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not new.all():
        starts = np.flatnonzero(new)
        number = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
        runs[order] = np.where(number > 0, _mixed(ordered + number.astype(np.uint64)), ordered)
    return runs


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One hash for each function: its smallest runs, combined in text order."""
    hashed = _mixed(runs[None, :] * MULTIPLIERS[:, None])
    kept = min(PICKED, len(runs))
    picked = np.argpartition(hashed, kept - 1, axis=1)[:, :kept] if kept < len(runs) else (
        np.tile(np.arange(kept), (SKETCHES, 1))
    )
    picked.sort(axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for j in range(kept):
        out = _mixed(out + runs[picked[:, j]])
    return out.astype(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs aligned in order over all runs of two texts; 0 where ``least`` is out of reach.

    Each run occurs once in a text, so the best alignment is the longest rising sequence of
    matching positions. A pair that reaches ``least`` leaves few runs unmatched, which bounds
    how far matches can be from the diagonal.
    """
    total = len(a) + len(b)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) / (1 + least) * total
    near = np.abs(at_a - at_b) <= band
    matched = at_b[near][np.argsort(at_a[near])]
    if len(matched) < least * (total - len(matched)):
        return 0.0
    length = len(matched)
    if (np.diff(matched) < 0).any():
        ends: list[int] = []
        for position in matched.tolist():
            k = bisect_left(ends, position)
            ends[k : k + 1] = [position]
        length = len(ends)
    return length / (total - length)


def link_bucket(
    ids: np.ndarray, runs: list[np.ndarray], sketches: np.ndarray, known: np.ndarray, least: float
) -> np.ndarray:
    """For each text of a bucket the smallest id it is linked to, directly or through others.

    Texts are taken in turn, first those already linked to others, and aligned with all texts
    not yet linked to them that agree in two sketches or more. That finds the links that
    matter, those between different classes, without aligning all pairs of a class. Texts of
    the same ``known`` class are linked from the start.
    """
    group = np.unique(known, return_inverse=True)[1]
    waiting = np.ones(len(ids), dtype=bool)
    sizes = np.bincount(group, minlength=len(ids))
    lengths = np.array([len(r) for r in runs])
    starts = np.cumsum(lengths) - lengths
    named = np.unique(np.concatenate(runs), return_inverse=True)[1]
    while waiting.any() and (group != group[0]).any():
        pivot = int(np.argmax(np.where(waiting, sizes[group], 0)))
        waiting[pivot] = False
        alike = (sketches == sketches[pivot]).sum(1) >= min(2, SKETCHES)
        alike &= waiting & (group != group[pivot])
        if not alike.any():
            continue
        # Only texts that share enough runs in any order can have them aligned.
        held = np.zeros(len(named), dtype=np.int32)
        held[named[starts[pivot] : starts[pivot] + lengths[pivot]]] = 1
        shared = np.add.reduceat(held[named], starts)
        alike &= shared >= least * (lengths + lengths[pivot] - shared)
        for other in np.flatnonzero(alike).tolist():
            if group[other] != group[pivot] and aligned_share(runs[pivot], runs[other], least) >= least:
                old, new = group[other], group[pivot]
                sizes[new] += sizes[old]
                group[group == old] = new
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return smallest[group]


def sketch_texts(docs: DataFrame) -> DataFrame:
    """Digest and sketches of each document's text (doc_id, digest, sketches)."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = map(shingles, batch["text"])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "digest": batch["digest"],
                "sketches": [order_sketches(r) if len(r) else [] for r in runs],
            })

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.md5(text).alias("digest")).mapInPandas(
        sketch, "doc_id long, digest string, sketches array<long>"
    )


def buckets(sketched: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Parts (doc_id, bucket, class_id) of texts that agree in a sketch, and the large buckets.

    A bucket of up to ``most`` texts is one part. A larger one is dealt out by a hash that
    differs from bucket to bucket, each part with the smallest text, which links most of a
    group of similar texts. Buckets with the same texts are dealt once. The large buckets
    (doc_id, bucket) come back whole for :func:`parts_apart`; None if there are none.
    """
    rows = sketched.select("doc_id", F.posexplode("sketches").alias("nth", "sketch")).select(
        "doc_id", F.xxhash64("nth", "sketch").alias("bucket")
    )
    members = F.struct(
        F.count("*").alias("n"), F.min("doc_id").alias("least"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("sum")
    )
    counts = settled(rows.groupBy("bucket").agg(members.alias("who")).where("who.n > 1"))
    once = counts.groupBy("who").agg(F.min("bucket").alias("bucket")).select("bucket", "who.n", "who.least")
    large = counts.where(F.col("who.n") > most).select("bucket")
    fits = once.where(F.col("n") <= most).select("bucket")
    small = rows.join(fits, "bucket").select("doc_id", "bucket")
    if large.isEmpty():
        return small.withColumn("class_id", F.col("doc_id")), None
    part = F.xxhash64("bucket", F.pmod(F.xxhash64("doc_id", "bucket"), F.expr(f"n div {_half(most)} + 1")))
    dealt = rows.join(once.where(F.col("n") > most), "bucket").select("doc_id", "least", part.alias("bucket"))
    parts = small.unionByName(dealt.select("doc_id", "bucket")).unionByName(
        dealt.select(F.col("least").alias("doc_id"), "bucket").distinct()
    )
    return parts.distinct().withColumn("class_id", F.col("doc_id")), rows.join(large, "bucket").select("doc_id", "bucket")


def _half(most: int) -> int:
    return max(1, most // 2)


def class_mix(rows: DataFrame) -> DataFrame:
    """Buckets of several classes: their texts ``n``, the most ``common`` class, the texts ``apart``
    from it, and ``who``, which is the same for buckets of the same texts."""
    ids = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
    return (
        rows.groupBy("bucket", "class_id").agg(F.count("*").alias("n"), ids.alias("who"))
        .groupBy("bucket").agg(
            F.sum("n").alias("n"), F.sum("who").alias("who"), F.max(F.struct("n", "class_id")).alias("most")
        )
        .where("n > most.n")
        .select("bucket", "n", "who", F.col("most.class_id").alias("common"), F.expr("n - most.n").alias("apart"))
    )


def meet_in_blocks(rows: DataFrame, mix: DataFrame, most: int) -> DataFrame:
    """Parts of up to ``most`` texts in which every text outside a bucket's most common class
    meets all texts of the bucket. Of buckets with the same texts one is used."""
    once = mix.groupBy("n", "who", "common", "apart").agg(F.min("bucket").alias("bucket"))
    blocks = once.select(
        "bucket", "common",
        F.expr(f"int(if(n > {most}, n div {_half(most)}, 0))").alias("last_block"),
        F.expr(f"int(if(n > {most}, apart div {_half(most)}, 0))").alias("last_apart"),
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("last_block") + 1)
    apart = F.pmod(F.xxhash64("doc_id"), F.col("last_apart") + 1)
    as_any = F.transform(F.sequence(F.lit(0), "last_apart"), lambda i: F.xxhash64("bucket", i.cast("long"), block))
    as_apart = F.transform(F.sequence(F.lit(0), "last_block"), lambda i: F.xxhash64("bucket", apart, i.cast("long")))
    met = F.when(F.col("class_id") == F.col("common"), as_any).otherwise(F.array_union(as_any, as_apart))
    return rows.join(blocks, "bucket").select("doc_id", "class_id", F.explode(met).alias("bucket"))


def parts_apart(large: DataFrame, classes: DataFrame, most: int) -> DataFrame:
    """Parts (doc_id, bucket, class_id) in which texts of different classes meet that share
    large buckets.

    Where few texts of a bucket are outside its most common class, these meet all others. The
    rest are crowded buckets of unlinked texts, such as pages around the same passage. A link
    needs two sketches to agree, so two texts that only share crowded buckets share two of them:
    they meet in a bucket for that pair, which far fewer texts have in common.
    """
    rows = settled(
        large.join(classes, "doc_id", "left")
        .select("doc_id", "bucket", F.coalesce("class_id", "doc_id").alias("class_id"))
    )
    mix = settled(class_mix(rows))
    crowded = F.col("apart") > _half(most)
    own = F.array_sort(F.collect_set("bucket"))
    pairs = F.flatten(F.transform("own", lambda a, i: F.transform(
        F.slice("own", i + 2, F.size("own")), lambda b: F.xxhash64(a, b)
    )))
    in_two = settled(
        rows.join(mix.where(crowded).select("bucket"), "bucket")
        .groupBy("doc_id", "class_id").agg(own.alias("own"))
        .select("doc_id", "class_id", F.explode(pairs).alias("bucket"))
    )
    return meet_in_blocks(rows, mix.where(~crowded), most).unionByName(
        meet_in_blocks(in_two, class_mix(in_two), most)
    )


def verified_links(docs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Links (doc_id, to), each to the smallest text of the same class in a bucket.

    ``members`` has doc_id, bucket and the class_id known so far; of each such class in a
    bucket one text is linked.
    """
    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [shingles(text) for text in batch["text"]]
            each = batch["buckets"].map(len)
            yield pd.DataFrame({
                "bucket": np.concatenate(batch["buckets"].to_numpy()) if len(batch) else [],
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), each),
                "class_id": np.repeat(batch["class_id"].to_numpy(), each),
                "sketches": np.repeat(np.array([order_sketches(r).tobytes() for r in runs], dtype=object), each),
                "runs": np.repeat(np.array([r.astype("<u4").tobytes() for r in runs], dtype=object), each),
            })

    def link(bucket: pd.DataFrame) -> pd.DataFrame:
        ids = bucket["doc_id"].to_numpy()
        runs = [np.frombuffer(r, dtype="<u4") for r in bucket["runs"]]
        sketches = np.frombuffer(b"".join(bucket["sketches"]), dtype=np.int64).reshape(len(ids), -1)
        known = bucket["class_id"].to_numpy()
        to = link_bucket(ids, runs, sketches, known, least)
        return pd.DataFrame({"doc_id": ids, "to": to})[(to < ids) & ~bucket["class_id"].duplicated().to_numpy()]

    texts = members.groupBy("doc_id").agg(
        F.collect_set("bucket").alias("buckets"), F.first("class_id").alias("class_id")
    ).join(
        docs.select("doc_id", "text"), "doc_id"
    )
    return (
        texts.mapInPandas(prepare, "bucket long, doc_id long, class_id long, sketches binary, runs binary")
        .groupBy("bucket").applyInPandas(link, "doc_id long, to long").distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``class_id``) of the component of every ``doc_id`` in ``links``.

    In each round every text points to the smallest one that it or a linked text points to,
    and links move on to there, until none moves.
    """
    links = settled(links)
    while True:
        both = links.unionByName(links.select(F.col("to").alias("doc_id"), F.col("doc_id").alias("to")))
        nearest = both.groupBy("doc_id").agg(F.least(F.min("to"), F.col("doc_id")).alias("root"))
        up = both.join(nearest, "doc_id").where("to > root").select(
            F.col("to").alias("doc_id"), F.col("root").alias("to")
        )
        down = up.groupBy("doc_id").agg(F.min("to").alias("root"))
        moved = settled(
            up.join(down, "doc_id").select(
                F.explode(F.array(F.struct("doc_id", F.col("root").alias("to")),
                                  F.struct(F.col("to").alias("doc_id"), F.col("root").alias("to")))).alias("x")
            ).select("x.*").where("doc_id > to").distinct()
        )
        if moved.count() == links.count() and moved.exceptAll(links).isEmpty():
            return moved.select("doc_id", F.col("to").alias("class_id"))
        links = moved


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, bucket_rows: int = 1000) -> DataFrame:
    """The class of near duplicates of every document, named by its smallest ``doc_id``.

    Texts are near duplicates if runs of five words aligned in order make up ``least`` of all
    their runs; classes also join texts linked through others. ``docs`` needs doc_id and text;
    other columns are ignored. NULL and empty texts are equal texts; a text of fewer than five
    words matches only the same words. A document without any duplicate is its own class. Rows
    that repeat a ``doc_id`` count as one document.

    Returns doc_id and class_id, one row for each row of ``docs``.
    """
    sketched = settled(sketch_texts(docs))
    distinct = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.first("sketches").alias("sketches")
    )
    members, large = buckets(settled(distinct.select(F.col("text_id").alias("doc_id"), "sketches")), bucket_rows)
    classes = components(verified_links(docs, settled(members), least))
    if large is not None:
        apart = settled(parts_apart(large, classes, bucket_rows))
        if not apart.isEmpty():
            known = classes.withColumnRenamed("class_id", "to")
            classes = components(known.unionByName(verified_links(docs, apart, least)))
    links = classes.withColumnRenamed("doc_id", "text_id")
    of_text = distinct.select("digest", "text_id").join(links, "text_id", "left").select(
        "digest", F.coalesce("class_id", "text_id").alias("class_id")
    )
    return sketched.select("doc_id", "digest").join(of_text, "digest").select("doc_id", "class_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the class of near duplicates that each belongs to."""
    return near_duplicate_classes(documents(spark, tables_dir))
