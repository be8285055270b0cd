"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and aggregated to one row per distinct length; a corpus of T tokens has at most about
sqrt(2 T) distinct lengths. Totals, quantiles and the effect of any context limit are computed from suffix sums over
those rows.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from weekwave.llm.batches import map_text_chunks
from weekwave.llm.tokenizing import broadcast_encoder
from weekwave.workspace import checkpoint_dataframe

# Lengths are summed in blocks of 2 ** 12. Texts have fewer than 2 ** 31 tokens, so there are at most 2 ** 19 blocks.
_BLOCK_BITS = 12


def token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``length`` in tokens, excluding special tokens.

    Null and empty texts have length 0, and texts are never truncated. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    length = map_text_chunks(
        lambda texts: pa.array(np.diff(get_encoder().encode(texts)[1])), pa.int64()
    )
    return docs.select("doc_id", length.alias("length"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``length``. Empty input produces no rows.

    ``n_docs`` counts the documents of exactly this length. ``docs_longer`` and ``tokens_longer`` are suffix sums: the
    number of longer documents and their total tokens. ``quantile`` is the fraction of documents at or below this
    length, and ``truncated_tokens`` is what remains of ``total_tokens`` if every document is truncated to it.
    """
    counts = checkpoint_dataframe(
        lengths.groupBy("length").agg(count("*").alias("n_docs"))
    ).withColumns(
        {
            "n_tokens": col("length") * col("n_docs"),
            "block": shiftright("length", _BLOCK_BITS),
        }
    )
    longer_in_block = (
        Window.partitionBy("block")
        .orderBy(desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longer_blocks = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_blocks = longer_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    units = ("docs", "tokens")
    block_totals = (
        counts.groupBy("block")
        .agg(*(F.sum(f"n_{unit}").alias(unit) for unit in units))
        .select(
            "block",
            *(
                zeroifnull(F.sum(unit).over(longer_blocks)).alias(f"{unit}_beyond")
                for unit in units
            ),
            *(F.sum(unit).over(all_blocks).alias(f"total_{unit}") for unit in units),
        )
    )
    suffix_sums = {
        f"{unit}_longer": col(f"{unit}_beyond")
        + zeroifnull(F.sum(f"n_{unit}").over(longer_in_block))
        for unit in units
    }
    dropped_tokens = col("tokens_longer") - col("length") * col("docs_longer")
    return (
        counts.join(broadcast(block_totals), "block")
        .withColumns(suffix_sums)
        .select(
            "length",
            "n_docs",
            *suffix_sums,
            ((col("total_docs") - col("docs_longer")) / col("total_docs")).alias(
                "quantile"
            ),
            (col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
            "total_docs",
            "total_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``length`` with at least that fraction of documents at or below it."""
    decimal_shares = array(*(lit(Decimal(str(share))) for share in shares))
    return (
        histogram.withColumn("share", explode(decimal_shares))
        .filter(
            col("total_docs") - col("docs_longer") >= col("share") * col("total_docs")
        )
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``docs_cut``) and remaining tokens (``truncated_tokens``) per context ``limit``."""
    # Suffix sums never increase with length, so their minimum over lengths within a limit is the value at that limit.
    within_limit = col("length") <= col("limit")
    docs_cut = F.min(
        when(within_limit, col("docs_longer")).otherwise(col("total_docs"))
    )
    long_doc_tokens = F.min(
        when(within_limit, col("tokens_longer")).otherwise(col("total_tokens"))
    )
    remaining_tokens = F.max("total_tokens") - long_doc_tokens + col("limit") * docs_cut
    return (
        histogram.withColumn("limit", explode(lit(list(limits))))
        .groupBy("limit")
        .agg(docs_cut.alias("docs_cut"), remaining_tokens.alias("truncated_tokens"))
    )
