"""Token totals for every context limit, from one exact histogram of document lengths.

Documents are counted by encoded length. The histogram has one row for each length that
occurs, however many documents there are; running sums over it answer totals, quantiles and
truncated totals for any limit without another look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.byte_bpe import count_tokens, read_vocabulary
from ridgeline.llm.texts import documents, settled

LENGTHS_IN_BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Exact histogram of ``length`` with sums from both ends.

    One row for each length that occurs: ``documents`` and ``tokens`` of exactly that length;
    ``documents_at_least`` and ``tokens_at_least`` of this length or more; ``tokens_below`` of
    shorter documents; ``share_up_to``, the share of documents up to this length (a length is
    the q-quantile if it is the first with a share of q or more); and ``truncated_tokens``,
    what is left if every document is cut at this length. For a limit between two lengths,
    take the row of the next length: tokens_below + limit x documents_at_least.

    NULL lengths are left out; an empty table gives an empty histogram.
    """
    # The counts are read twice below; stored, they need only one pass over the texts.
    counted = settled(
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("n_tokens"))
        .agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
        .withColumn("block", F.expr(f"n_tokens div {LENGTHS_IN_BLOCK}"))
    )
    # Sums run within blocks of lengths and over the few block totals, not in one long task.
    shorter_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every_block = Window.partitionBy()
    blocks = counted.groupBy("block").agg(
        F.sum("documents").alias("d"), F.sum("tokens").alias("t")
    ).select(
        "block",
        F.coalesce(F.sum("d").over(shorter_blocks), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(shorter_blocks), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(every_block).alias("all_documents"),
        F.sum("t").over(every_block).alias("all_tokens"),
    )
    shorter = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, -1)

    def below(column: str) -> Column:
        in_block = F.coalesce(F.sum(column).over(shorter), F.lit(0))
        return F.col(f"{column}_before") + in_block

    return (
        counted.join(blocks, "block")
        .withColumn("documents_below", below("documents"))
        .withColumn("tokens_below", below("tokens"))
        .select(
            "n_tokens", "documents", "tokens",
            (F.col("all_documents") - F.col("documents_below")).alias("documents_at_least"),
            (F.col("all_tokens") - F.col("tokens_below")).alias("tokens_at_least"),
            "tokens_below",
            ((F.col("documents_below") + F.col("documents")) / F.col("all_documents")).alias("share_up_to"),
            (F.col("tokens_below") + F.col("n_tokens") * (F.col("all_documents") - F.col("documents_below")))
            .alias("truncated_tokens"),
        )
    )


def token_length_histogram(
    spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Histogram of all documents by their length in tokens; NULL and empty texts have none.

    The lengths are stored first. Otherwise the histogram's filter on them would encode every
    text once and its counts once more.
    """
    texts = documents(spark, tables_dir).select("text")
    lengths = count_tokens(texts, read_vocabulary(vocabulary_path)).select("n_tokens")
    return length_histogram(settled(lengths))
