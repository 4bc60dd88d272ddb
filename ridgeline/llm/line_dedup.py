"""Delete later copies of repeated runs of lines.

The corpus is read as one long sequence of line ids. Prefix doubling groups its suffixes by
their first 1, 2, 4, ... lines: two suffixes share 2h lines if they share h lines and so do the
suffixes h lines on. A group is named by its first suffix in the corpus, so its name also tells
whether an earlier copy exists. The suffixes that share m lines, an interval of common
prefixes in the suffix order, are those that agree in the two groups of a power of two lines
which together cover the m lines. Suffixes that share nothing with any other leave early, so
later rounds only see repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents, settled


def _numbered_lines(text: Column) -> Column:
    """Lines that hold a word, as (line, key, words): number in the text, hash, word count."""
    def described(words: Column, number: Column) -> Column:
        spaces = F.length(words) - F.length(F.replace(words, F.lit(" ")))
        return F.struct(
            number.alias("line"),
            F.struct(F.xxhash64(words).alias("a"), F.xxhash64(F.lit(1), words).alias("b")).alias("key"),
            F.when(words == "", 0).otherwise(spaces + 1).alias("words"),
        )

    def line(value: Column, number: Column) -> Column:
        # The inner loop over one element keeps the cleaned line, which is used several times.
        cleaned = F.trim(F.regexp_replace(value, r"\s+", " "))
        return F.transform(F.array(cleaned), lambda words: described(words, number))[0]

    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["words"] > 0)


def suffix_groups(lines: DataFrame, longest: int) -> DataFrame:
    """Groups of suffixes by their first 2^level lines, for 2^level up to ``longest``.

    ``lines`` has doc_id, at and key. Returns doc_id, at, level and ``first``, the (doc_id, at)
    of the group's first suffix; suffixes alone in their group are left out.
    """
    here = F.struct("doc_id", "at")
    groups, known, level = None, lines.withColumnRenamed("key", "head"), 0
    while True:
        pair = ["head"] if level == 0 else ["head", "tail"]
        # Stored on their own, the groups leave Spark free to split the join at very common lines.
        shared = settled(
            known.groupBy(*pair).agg(F.min(here).alias("first"), F.count("*").alias("suffixes"))
            .where("suffixes > 1").drop("suffixes")
        )
        named = settled(known.join(shared, pair).select("doc_id", "at", "first"))
        with_level = named.withColumn("level", F.lit(level))
        groups = with_level if groups is None else groups.unionByName(with_level)
        level += 1
        if 2**level > longest or named.isEmpty():
            return groups
        half = 2 ** (level - 1)
        ahead = Window.partitionBy("doc_id").orderBy("at").rangeBetween(half, half)
        known = named.select(
            "doc_id", "at", F.col("first").alias("head"), F.first("first").over(ahead).alias("tail")
        ).where(F.col("tail").isNotNull())


def smallest_runs(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """For every line the shortest run from it, and the shortest up to it, of ``min_words`` words.

    A repeated passage of that many words is covered by such runs, each repeated with it.
    Input rows hold a document's repeated lines in order; a gap in ``at`` ends a run.
    """
    for batch in batches:
        found = []
        for doc_id, lines in zip(batch["doc_id"], batch["lines"]):
            at, number, words = (np.array([x[f] for x in lines]) for f in ("at", "line", "words"))
            upto = np.concatenate([[0], np.cumsum(words)])
            breaks = np.flatnonzero(np.diff(at) != 1) + 1
            starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]])
            part = np.repeat(np.arange(len(starts)), ends - starts)
            index = np.arange(len(at))
            stop = np.searchsorted(upto, upto[:-1] + min_words)
            start = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
            forward, back = stop <= ends[part], start >= starts[part]
            runs = np.unique(np.concatenate([
                np.stack([index[forward], stop[forward]], 1), np.stack([start[back], index[back] + 1], 1)
            ]), axis=0)
            found.append(pd.DataFrame({
                "doc_id": doc_id, "at": at[runs[:, 0]], "lines": runs[:, 1] - runs[:, 0],
                "numbers": [number[start:stop] for start, stop in runs],
            }))
        yield pd.concat(found) if found else pd.DataFrame()


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines (doc_id, from_line, to_line) of ``min_words`` words or more that already
    occurred in an earlier document or further up; runs may overlap.

    Where a run overlaps its own first copy, only the lines after that copy are returned.
    """
    lines = settled(
        docs.select("doc_id", F.posexplode(_numbered_lines(F.col("text"))).alias("at", "x"))
        .select("doc_id", F.col("at").cast("long").alias("at"), "x.*")
    )
    groups = suffix_groups(lines.select("doc_id", "at", "key"), min_words)
    repeated = groups.where("level = 0").select("doc_id", "at").join(
        lines.select("doc_id", "at", "line", "words"), ["doc_id", "at"]
    )
    runs = settled(
        repeated.groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", "line", "words"))).alias("lines"))
        .mapInPandas(lambda batches: smallest_runs(batches, min_words),
                     "doc_id long, at long, lines long, numbers array<int>")
    ).withColumn("level", F.floor(F.log2("lines")).cast("int"))
    end_at = (F.col("at") + F.col("lines") - F.pow(F.lit(2), F.col("level")).cast("long")).alias("end_at")
    heads = groups.select("doc_id", "at", "level", F.col("first").alias("head"))
    tails = groups.select("doc_id", F.col("at").alias("end_at"), "level", F.col("first").alias("tail"))
    known = runs.select("*", end_at).join(heads, ["doc_id", "at", "level"]).join(
        tails, ["doc_id", "end_at", "level"]
    )
    content = ["lines", "head", "tail"]
    first = known.groupBy(*content).agg(F.min(F.struct("doc_id", "at")).alias("first"))
    shared = F.when(
        F.col("first.doc_id") == F.col("doc_id"), F.greatest(F.lit(0), F.col("first.at") + F.col("lines") - F.col("at"))
    ).otherwise(0).cast("int")
    return (
        known.join(first, content)
        .where(F.col("first") < F.struct("doc_id", "at"))
        .select("doc_id", F.get("numbers", shared).alias("from_line"), F.element_at("numbers", -1).alias("to_line"))
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines.

    A line goes if it lies in a run of consecutive lines with at least ``min_words`` words in
    total that occurred before as a whole: in a document with a smaller ``doc_id``, or further
    up in the same one. The first copy stays, also where a later one overlaps it, so of a line
    repeated without end ``min_words`` words are left. Lines are compared without regard to white
    space at their ends and its amount; blank lines neither count nor interrupt a run, and go
    with the run around them.

    All columns of ``docs`` stay, with the new ``text``, and ``lines_removed`` is added
    (replacing a column of that name). NULL and empty texts stay as they are. Rows that repeat
    a ``doc_id`` count as one document. Rows without a ``doc_id`` stay unchanged.
    """
    ranges = (
        repeated_runs(docs.select("doc_id", "text").where("doc_id is not null"), min_words)
        .groupBy("doc_id").agg(F.collect_set(F.struct("from_line", "to_line")).alias("_runs"))
        .mapInPandas(_merged, "_of bigint, _from array<int>, _to array<int>")
    )
    gone = F.arrays_zip("_from", "_to")
    kept = F.filter(
        F.split("text", "\n"),
        lambda _, i: ~F.exists(gone, lambda r: (r["_from"] <= i) & (i <= r["_to"])),
    )
    removed = F.aggregate(gone, F.lit(0), lambda n, r: n + r["_to"] - r["_from"] + 1)
    columns = [docs[c] for c in docs.columns if c not in ("text", "lines_removed")]
    text = F.when(F.col("_of").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return docs.join(ranges, docs["doc_id"] == F.col("_of"), "left").select(
        *columns, text.alias("text"), F.coalesce(removed, F.lit(0)).alias("lines_removed")
    )


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's runs as disjoint ranges of lines."""
    for batch in batches:
        starts, ends = [], []
        for runs in batch["_runs"]:
            froms, tos = [], []
            for run in sorted(runs, key=lambda r: (r["from_line"], r["to_line"])):
                if tos and run["from_line"] <= tos[-1] + 1:
                    tos[-1] = max(tos[-1], run["to_line"])
                else:
                    froms.append(run["from_line"])
                    tos.append(run["to_line"])
            starts.append(froms)
            ends.append(tos)
        yield pd.DataFrame({"_of": batch["doc_id"], "_from": starts, "_to": ends})


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of passages of 50 words or more."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines_removed", "text")
