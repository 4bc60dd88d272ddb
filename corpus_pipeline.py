"""Prepare the documents for training: filter, deduplicate, mix and tokenise.

Each stage takes (spark, docs, tables_dir) and works on everything its predecessor kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.byte_bpe import encode_texts, read_vocabulary
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.llm.mixing import mix_sources
from ridgeline.llm.near_dedup import near_duplicate_classes
from ridgeline.llm.quality import learn_quality, quality_labels, score_quality
from ridgeline.llm.texts import documents
from ridgeline.session import new_output_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more."""
    model = learn_quality(docs, quality_labels(spark, tables_dir))
    return score_quality(docs, model).where("score >= 0.3").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left empty go."""
    left = drop_repeated_lines(docs.select(*COLUMNS))
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        left.withColumn("n_chars", length.cast("long"))
        .where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
        .select(*COLUMNS)
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    others = near_duplicate_classes(docs).where("doc_id > class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One and a half times the words, with sources as near to their weights as they allow.

    Each document is written as often as the mix takes it, twice at most. Rows that share a
    doc_id are taken alike.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    plain = docs.select(*COLUMNS)
    taken = plain.join(copies, plain["doc_id"].eqNullSafe(copies["of"]))
    each_copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")
    return taken.select(*COLUMNS, each_copy).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) and their number, with the origin."""
    return encode_texts(docs, read_vocabulary()).select(
        "doc_id", "lang", "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
    )


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each keeps is stored before the next one."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
