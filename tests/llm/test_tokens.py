"""Tests for encoding, token counts and sequence packing, using the tokenizer as the reference."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows, table
from weekwave.llm import tokenizing
from weekwave.llm.packing import assemble_sequences, pack_documents, plan_sequences
from weekwave.llm.queries import packed_pieces, token_histogram
from weekwave.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_lengths,
    truncated_totals,
)


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_contiguous(pieces, start_column):
    assert [piece[start_column] for piece in pieces] == list(
        accumulate((piece.length for piece in pieces[:-1]), initial=0)
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return tokenizing.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \t\n\x0b\x1c\xa0'sTΣé.1")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_encoder_ids_match_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    token_ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_encoder_ids_match_tokenizer_after_cache_eviction(
    encoder_and_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    encoder, tokenizer = encoder_and_tokenizer
    for text in (generate_text(seed, 40) for seed in range(10)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_token_lengths_for_edge_cases_and_long_texts(spark, encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    assert collect_sorted_rows(token_lengths(documents(spark, texts))) == [
        (i, len(encode(text))) for i, text in enumerate(texts)
    ]


def test_histogram_suffix_sums_give_quantiles_and_truncated_totals(spark):
    lengths = [2, 2, 5, 5, 5, 4095, 4096, 4097, 9000, 3_000_000]
    histogram = length_histogram(
        table(spark, "length long", [(length,) for length in lengths])
    )
    assert collect_sorted_rows(histogram.filter("length = 4095")) == [
        (4095, 1, 4, 3_017_193, 0.6, 20_494, 10, 3_021_307)
    ]
    limits = [0, 1, 2, 3, 5, 2048, 4096, 10**7]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == expected
    quantiles = [(0.0, 2), (0.2, 2), (0.21, 5), (0.7, 4096), (1.0, 3_000_000)]
    assert (
        collect_sorted_rows(
            length_quantiles(histogram, [probability for probability, _ in quantiles])
        )
        == quantiles
    )


def test_token_histogram_matches_reference_for_stored_documents(
    spark, data_dir, stored_documents, encode
):
    lengths = np.array([len(encode(row["text"])) for row in stored_documents.values()])
    expected = [
        (length, n, np.minimum(lengths, length).sum())
        for length, n in sorted(Counter(lengths).items())
    ]
    assert (
        collect_sorted_rows(
            token_histogram(spark, data_dir).select(
                "length", "n_docs", "truncated_tokens"
            )
        )
        == expected
    )


def test_long_sequences_are_filled_from_shorter_tiers():
    sequences = list(plan_sequences([21, 11, 7, 3, 2], [4, 8, 16]))
    assert sequences == [
        (16, [(16, 0, 0)]),
        (16, [(11, 1, 0), (5, 0, 16)]),
        (8, [(7, 2, 0), (1, 4, 0)]),
        (4, [(3, 3, 0), (1, 4, 1)]),
    ]


@given(st.lists(st.integers(1, 70), max_size=40))
def test_each_token_is_packed_once_and_only_last_sequence_needs_padding(lengths):
    sequences = list(plan_sequences(lengths, [4, 8, 32]))
    positions = [
        (piece.document, piece.start + i)
        for _, pieces in sequences
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(positions) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    padding_lengths = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert not any(padding_lengths[:-1]) and min(padding_lengths, default=0) >= 0


def test_packing_round_trips_edge_cases_and_duplicate_rows(spark, configure, encode):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), 77, 77, None]
    packed_df = pack_documents(documents(spark, texts, doc_ids))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.tier for row in sequences.values())

    def get_token_ids(piece):
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        return sequence[piece.offset : piece.offset + piece.length].tolist()

    piece_groups = group_pieces(packed_df.collect(), "row_id", "start").values()
    assert Counter(
        (pieces[0].doc_id, *(i for piece in pieces for i in get_token_ids(piece)))
        for pieces in piece_groups
    ) == Counter((doc_id, *encode(text), 1) for doc_id, text in zip(doc_ids, texts))


def test_stored_documents_are_packed_into_balanced_training_steps(
    spark, data_dir, stored_documents, encode
):
    pieces = packed_pieces(spark, data_dir).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == stored_documents.keys()
    for doc_id, group in pieces_by_doc.items():
        token_ids = np.array([*encode(stored_documents[doc_id]["text"]), 1], "<u4")
        assert_contiguous(group, "start")
        assert (
            sum(piece.length for piece in group)
            == group[0].doc_tokens
            == len(token_ids)
        )
        assert all(
            piece.ids_crc32
            == zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            for piece in group
        )

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    for group in sequences:
        assert_contiguous(group, "offset")
    assert sum(group[0].tier for group in sequences) < 1.005 * sum(
        piece.length for piece in pieces
    )

    sequences_per_tier = Counter(group[0].tier for group in sequences)
    steps = group_pieces((group[0] for group in sequences), "step", "device")
    assert sequences_per_tier.keys() == {512, 1024, 2048}
    assert sorted(steps) == list(
        range(sum(math.ceil(n / 8) for n in sequences_per_tier.values()))
    )
    for group in steps.values():
        assert [(row.device, row.tier) for row in group] == [
            (i, group[0].tier) for i in range(len(group))
        ]
    synchronized_cost = sum(
        len(group) * max(row.attention_cost for row in group)
        for group in steps.values()
    )
    assert synchronized_cost < 1.02 * sum(piece.length**2 for piece in pieces)
