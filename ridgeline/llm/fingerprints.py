"""Document fingerprints from closed syncmers.

A run of k words is an anchor if its smallest inner run of s words (by hash) stands at the
run's start or end. That depends on the run alone, not on what surrounds it, so an unchanged
passage keeps its anchors wherever it moves, and anchors of two texts can be matched by hash
and position. A fingerprint is the fixed-size sample of a text's anchors with the smallest
hashes; the share of common anchors in two such samples estimates how alike the texts are.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents

#: Words, or single characters of scripts written without spaces.
WORDS = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
    r"|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+"
)
K, S, ANCHORS_KEPT = 5, 2, 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def _run_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + j) for j in range(length)])


def syncmers(text: Column, k: int = K, s: int = S) -> Column:
    """Anchors of ``text``: an array of (position, hash), position in words from 0.

    Words are compared without case and punctuation. A text without any anchor, such as one
    of fewer than ``k`` words, has its whole text as the only one; empty text has none.
    """
    inner = k - s + 1

    def anchors(words: Column, starts: Column) -> Column:
        def anchor(at: Column) -> Column:
            edges = F.least(F.get(starts, at), F.get(starts, at + (inner - 1)))
            between = F.least(*[F.get(starts, at + j) for j in range(1, inner - 1)])
            found = F.struct(at.alias("position"), _run_hash(words, at, k).alias("hash"))
            return F.when(edges <= between, found)

        return F.filter(F.transform(_positions(words, k), anchor), lambda a: a.isNotNull())

    def whole(text: Column) -> Column:
        only = F.struct(F.lit(0).alias("position"), F.xxhash64(text).alias("hash"))
        return F.when(text == "", F.slice(F.array(only), 1, 0)).otherwise(F.array(only))

    hashed = F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0)), lambda word: F.xxhash64(word))
    found = _let(hashed, lambda words: _let(
        F.transform(_positions(words, s), lambda at: _run_hash(words, at, s)),
        lambda starts: anchors(words, starts),
    ))
    return _let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole(text)))


def _positions(words: Column, length: int) -> Column:
    """0, 1, ... for every run of ``length`` words; none if there are fewer words."""
    runs = F.size(words) - length
    return F.when(runs >= 0, F.sequence(F.lit(0), F.greatest(runs, F.lit(0)))).otherwise(
        F.slice(F.array(F.lit(0)), 1, 0)
    )


def sketch(anchors: Column, kept: int = ANCHORS_KEPT) -> Column:
    """The ``kept`` smallest distinct anchor hashes, in order."""
    hashes = F.array_distinct(F.transform(anchors, lambda a: a["hash"]))
    return F.slice(F.array_sort(hashes), 1, kept)


def likeness(a: Column, b: Column, kept: int = ANCHORS_KEPT) -> Column:
    """Estimated share of common anchors among all anchors of two texts, from their sketches.

    Two empty sketches are alike (1.0).
    """
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, kept)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def anchor_steps(anchors: Column) -> Column:
    """One hash for each anchor, of itself, the next anchor and the words between the two.

    Steps of two texts agree where the same anchors stand at the same distance, wherever the
    passage begins in either text. The last anchor's step leads to the text's end.
    """
    following = F.slice(anchors, 2, F.size(anchors))
    step = F.zip_with(anchors, following, lambda a, b: F.hash(a["hash"], b["hash"], b["position"] - a["position"]))
    return F.array_distinct(step)


def matched_share(steps: Column, other: Column) -> Column:
    """Share of a text's distinct ``steps`` that ``other`` has as well: how much of the text is
    found there in place. A text without any step has all of them (1.0)."""
    return F.when(F.size(steps) == 0, 1.0).otherwise(F.size(F.array_intersect(steps, other)) / F.size(steps))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".")


def with_next(rows: DataFrame, key: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row gets the first's.

    The key's range is cut into ``blocks`` blocks of about equal size; only the first key of
    each is read by the driver. A block also gets the first row of the block after it, so
    rows are shuffled once and no task sorts more than a block. Keys must be unique.
    """
    cuts = rows.agg(F.percentile_approx(
        key, F.array(*[F.lit(i / blocks) for i in range(1, blocks)]), F.lit(100 * blocks)
    )).first()[0]
    heads = [r[0] for r in (
        rows.select(_block(F.col(key), sorted(set(cuts or []))).alias("block"), F.col(key).alias("key"))
        .groupBy("block").agg(F.min("key").alias("head")).select("head").collect()
    )]
    heads = sorted(h for h in heads if h is not None)
    block = _block(F.col(key), heads[1:])
    before = F.when(block == 0, len(heads) - 1).otherwise(block - 1)
    own = F.struct(block.alias("block"), F.lit(0).alias("visits"))
    guest = F.struct(before.alias("block"), F.lit(1).alias("visits"))
    is_head = F.array_contains(F.lit(heads), F.col(key)) if heads else F.lit(False)
    places = F.when(is_head, F.array(own, guest)).otherwise(F.array(own))
    order = Window.partitionBy("place.block").orderBy("place.visits", key)
    return (
        rows.withColumn("place", F.explode(places))
        .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where(F.col("place.visits") == 0)
        .drop("place")
    )


def _block(key: Column, heads: list[int]) -> Column:
    """Number of ``heads`` up to ``key``, found in two steps of about their square root."""
    if not heads:
        return F.lit(0)
    step = max(1, int(len(heads) ** 0.5))
    groups = [heads[i : i + step] for i in range(0, len(heads), step)]
    group = F.size(F.filter(F.lit([g[0] for g in groups]), lambda head: head <= key))
    within = F.get(F.array(*[F.lit(g) for g in groups]), group - 1)
    return F.when(group == 0, 0).otherwise(
        (group - 1) * step + F.size(F.filter(within, lambda head: head <= key))
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The edited copy ends in the start of the next document by id instead of its own second
    half. ``near_edited`` and ``near_next`` tell how alike the document's fingerprint is to
    the copy's and to the next document's. ``kept_in_place`` is the share of the document that
    the copy still holds, from all anchors and their distances instead of a sample. NULL texts
    count as empty; an empty table gives no rows, and other columns are ignored.
    """
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = texts.withColumn("all", syncmers(F.col("text"))).select(
        "doc_id", "text", sketch(F.col("all")).alias("anchors"), anchor_steps(F.col("all")).alias("steps")
    )
    half = F.expr("length(text) div 2")
    edited = with_next(own, "doc_id", ["text", "anchors"], blocks).select(
        "doc_id", "anchors", "next_anchors", "steps",
        F.length("text").cast("long").alias("n_chars"),
        F.concat(
            F.substring("text", F.lit(1), F.length("text") - half),
            F.substring("next_text", F.lit(1), half),
        ).alias("edited"),
    )
    return edited.withColumn("all", syncmers(F.col("edited"))).withColumn("edited_anchors", sketch(F.col("all"))).select(
        "doc_id", "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"),
        as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
        matched_share(F.col("steps"), anchor_steps(F.col("all"))).alias("kept_in_place"),
    )
