"""Hierarchical multi-length packing of documents into training sequences.

1. Bucket: assign each document to the smallest context tier that fits it, first splitting oversized documents
   into chunks of the maximum context length.
2. Pack: starting from the longest tier, greedily fill each sequence with the longest pieces of its tier that fit.
3. Fill: use pieces from shorter tiers for the remaining capacity, splitting one if no whole piece fits.
4. Balance: group sequences of the same tier and similar attention cost into training steps to avoid stragglers.

Steps 1 to 3 run map-side on a few megabytes of text at a time, so they do not shuffle any tokens.
Step 4 globally sorts one small row per sequence.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weekwave.llm.batches import iter_chunk_slices, prepare_workers, valid_utf8_text
from weekwave.llm.tokenizing import broadcast_encoder
from weekwave.operators.ordering import with_row_number
from weekwave.workspace import written

LENGTH_TIERS = (512, 1024, 2048)
END_OF_DOCUMENT_ID = 1
DEVICES_PER_STEP = 8

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_TASK = 1 << 33


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each sequence's tier and pieces. ``tiers`` must be ascending. Only the last sequence may be underfilled."""
    buckets: list[list[Piece]] = [[] for _ in tiers]

    def add_to_bucket(piece: Piece) -> None:
        insort(buckets[bisect_left(tiers, piece.length)], piece)

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            add_to_bucket(Piece(min(tiers[-1], length - start), doc_index, start))

    for tier_index, tier in reversed(list(enumerate(tiers))):
        while buckets[tier_index]:
            pieces, remaining = [], tier
            for bucket in buckets[tier_index::-1]:
                while n_fitting := bisect_right(
                    bucket, remaining, key=attrgetter("length")
                ):
                    pieces.append(bucket.pop(n_fitting - 1))
                    remaining -= pieces[-1].length
            if remaining and any(buckets):
                shortest = next(filter(None, buckets)).pop(0)
                pieces.append(shortest._replace(length=remaining))
                add_to_bucket(
                    Piece(
                        shortest.length - remaining,
                        shortest.document,
                        shortest.start + remaining,
                    )
                )
            yield tier, pieces


def _pack_chunk(
    docs: pa.RecordBatch,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    tiers: Sequence[int],
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_tokens, placements = np.diff(offsets), []
    for sequence_id, (tier, pieces) in enumerate(
        plan_sequences(doc_tokens.tolist(), tiers), first_sequence_id
    ):
        offset = 0
        for piece in pieces:
            placements.append((*piece, sequence_id, offset, tier))
            offset += piece.length
    lengths, doc_indices, starts, sequence_ids, piece_offsets, piece_tiers = np.array(
        placements, np.int64
    ).T
    piece_bytes = [
        token_ids[start : start + size].tobytes()
        for start, size in zip(offsets[doc_indices] + starts, lengths)
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "row_id": docs["row_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_offsets,
            "tier": piece_tiers,
            "ids": pa.array(piece_bytes, pa.binary()),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = LENGTH_TIERS,
    eod_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id`` and assign every token to exactly one piece of one sequence.

    Returns one row per piece: ``doc_id``, ``row_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``offset`` in sequence ``sequence_id`` of context size ``tier``, and the token ``ids``
    as little-endian 32-bit integers. At most one sequence per chunk (a few megabytes of text) is underfilled.

    Null or empty texts produce only the end-of-document token, and long texts span as many sequences as needed.
    Rows with null or duplicate ids are all packed and can be distinguished by ``row_id``. Length ties are broken by
    a row hash, so task retries are deterministic. Empty input returns no rows, and extra columns are ignored.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Give at least one tier, and only positive ones")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                token_ids, offsets = get_encoder().encode(batch["text"][chunk_slice])
                ids_with_eod = np.insert(
                    token_ids.astype(_TOKEN_ID_DTYPE), offsets[1:], eod_token_id
                )
                pieces = _pack_chunk(
                    batch[chunk_slice],
                    ids_with_eod,
                    offsets + np.arange(len(offsets)),
                    tiers,
                    next_sequence_id,
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    prepare_workers(docs.sparkSession)
    return (
        docs.select(
            col("doc_id").cast("long"),
            valid_utf8_text(),
            xxhash64("doc_id", "text").alias("order"),
        )
        .sortWithinPartitions("order")
        .withColumn("row_id", monotonically_increasing_id())
        .mapInArrow(
            pack_partition,
            "doc_id long, row_id long, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, tier long, ids binary",
        )
    )


def assign_step_groups(
    pieces: DataFrame, n_devices: int = DEVICES_PER_STEP
) -> DataFrame:
    """Return the ``attention_cost``, training ``step`` and ``device`` for each ``sequence_id``.

    Attention does not cross piece boundaries, so a sequence's cost is the sum of its squared piece lengths. Each step
    contains ``n_devices`` sequences of the same tier that are adjacent in cost order; only a tier's last step may
    have fewer. Steps are numbered by tier and cost, so randomize their order for training.
    """
    costs = pieces.groupBy("sequence_id", "tier").agg(
        F.sum(col("length") * col("length")).alias("attention_cost")
    )
    ranked = with_row_number(costs, ["tier", "attention_cost", "sequence_id"])
    slot = col("position") - 1
    for tier, n_sequences in ranked.groupBy("tier").count().collect():
        slot += when(col("tier") > tier, -n_sequences % n_devices).otherwise(0)
    step = floor(slot / n_devices).alias("step")
    device = (slot % n_devices).alias("device")
    return ranked.select("sequence_id", "attention_cost", step, device)


def with_step_groups(pieces: DataFrame, n_devices: int = DEVICES_PER_STEP) -> DataFrame:
    """Add the ``assign_step_groups`` columns to ``pieces``, materializing it first to avoid tokenizing twice."""
    materialized = written(pieces, "pieces")
    return materialized.join(
        assign_step_groups(materialized, n_devices), "sequence_id"
    ).select(*pieces.columns, "attention_cost", "step", "device")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into data loader rows: ``sequence_id``, ``tier``, ``piece_lengths`` and zero-padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        (col("tier") * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(b"\0"),
    )
    return (
        pieces.groupBy("sequence_id", "tier")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            "tier",
            col("pieces.length").alias("piece_lengths"),
            padded_ids.alias("ids"),
        )
    )
