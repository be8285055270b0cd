"""Tests for the shared join, sampling, batching and connected components utilities."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, get_executed_plan, reference_components
from tests.support import collect_sorted_rows, table
from weekwave.llm import batches, frames
from weekwave.llm.components import connected_components
from weekwave.llm.token_counts import token_lengths


def test_keys_are_broadcast_only_up_to_the_limit(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 3)
    for n_keys in (3, 4):
        filtered_df = frames.filter_by_keys(spark.range(10), spark.range(n_keys))
        assert (
            "BroadcastHashJoin" in get_executed_plan(filtered_df),
            filtered_df.count(),
        ) == (n_keys == 3, n_keys)


def test_rows_are_repeated_across_blocks(spark):
    repeated_df = frames.repeated(
        table(spark, "times long", [(0,), (1,), (20_001,)]), "times", "index"
    )
    assert collect_sorted_rows(repeated_df) == [
        (1, 0),
        *((20_001, i) for i in range(20_001)),
    ]


def test_sample_is_capped_per_group_and_ignores_duplicates(spark):
    texts = [*(f"text {i}" for i in range(1000)), *["copy"] * 5000, "rare", None]
    docs = documents(spark, texts, langs=["large"] * 6000 + ["small"] * 2)
    sample = frames.sample_texts(docs, col("lang"), 100, max_groups=2).collect()
    assert Counter(row.group for row in set(sample)) == {"large": 100, "small": 1}
    with pytest.raises(ValueError, match="more than 1 groups"):
        frames.sample_texts(docs, col("lang"), 100)


@pytest.mark.parametrize(
    "lengths", [[], [0], [0, 0], [3, 0, 50, 0, 2, 9, 9, 0], [10, 10]]
)
def test_chunks_cover_every_text_once(lengths):
    chunks = [
        lengths[chunk_slice]
        for chunk_slice in batches.iter_chunk_slices(
            pa.array(["x" * n for n in lengths], pa.string()), 10
        )
    ]
    assert [n for chunk in chunks for n in chunk] == lengths
    assert all(chunk and sum(chunk) - max(chunk) <= 10 for chunk in chunks)


def test_invalid_utf8_is_decoded_with_replacement_characters(spark, encode):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "cast(X'61FF62' AS string) AS text"
    )
    assert token_lengths(docs).first().length == len(encode("a�b"))


def test_connected_components_on_long_path_and_star_graphs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(path),
        *((999, i) for i in range(500, 600)),
        *((1000, i) for i in range(1000, 1050)),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(spark, "a long, b long", [*edges, *edges[:5], (None, 3), (None, None)])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
