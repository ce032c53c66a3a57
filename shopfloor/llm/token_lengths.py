"""Token counts of a corpus for every context limit, from one exact histogram."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.bpe import RANKS, load_encoding, pieces
from shopfloor.llm.storage import materialized
from shopfloor.llm.texts import map_texts


def length_histogram(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """``length`` in tokens and the number of ``documents`` of that length; null texts have length 0."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def length(data: bytes) -> tuple:
        encoding = load_encoding(ranks)
        return (sum(len(encoding.encode_ordinary(piece)) for piece in pieces(data.decode())),)

    lengths = map_texts(docs.select(docs[f"`{text}`"].alias("text")), "text", "length long", length)
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame, block: int = 4096) -> DataFrame:
    """What each context limit would cost: one row for every length that occurs.

    Per ``context_limit``: ``documents`` of just that length, ``longer_documents``
    that would be cut, ``kept_tokens`` if texts are truncated there,
    ``lost_tokens``, and ``quantile``, the share of documents that fit whole.
    Between two listed limits, ``kept_tokens`` grows by ``longer_documents`` a token.

    Suffix sums are taken in blocks of ``block`` lengths, then over the blocks,
    so no task orders more lengths than that.
    """
    rows = histogram.withColumn("block", F.floor(F.col("length") / block))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("n").over(Window.partitionBy()).alias("all_documents"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("n_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    t = F.col("t_above") + F.coalesce(F.sum(F.col("documents") * F.col("length")).over(longer), F.lit(0))
    rows = rows.join(blocks, "block").select("*", n.alias("longer_documents"), t.alias("longer_tokens"))
    lost = F.col("longer_tokens") - F.col("longer_documents") * F.col("length")
    return rows.select(
        F.col("length").alias("context_limit"),
        "documents",
        "longer_documents",
        (F.col("all_tokens") - lost).alias("kept_tokens"),
        lost.alias("lost_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, losses and quantiles of the documents for every context limit."""
    histogram = length_histogram(spark.read.parquet(f"{folder}/documents.parquet"))
    return context_limits(materialized(histogram))
