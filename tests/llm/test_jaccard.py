"""Tests for the shingle-based Jaccard similarity join against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_components,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows
from weekwave.llm import jaccard
from weekwave.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from weekwave.llm.queries import text_duplicates
from weekwave.llm.shingles import Tile, mark_prefixes


def reference_shingles(text, n_words=5):
    words = split_on_whitespace((text or "").translate(ASCII_LOWER))
    return frozenset(
        " ".join(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, percent=80):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    unions = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in unions
        if 100 * overlap >= percent * union
    }


def reference_duplicate_classes(shingle_sets, percent=80):
    components = reference_components(
        shingle_sets, reference_similar_pairs(shingle_sets, percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_texts():
    """Generate edit chains near the similarity threshold, texts sharing only a passage, duplicates and edge cases."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two words"]
    for seed, length in enumerate([6, 12, 30, 60, 60, 150]):
        variants = [generate_text(seed, length).split()]
        for edit in range(35):
            words = list(rng.choice(variants))
            position = rng.choice([0, length, rng.randrange(length)])
            words[position : position + rng.randrange(3)] = [
                f"edit{edit}"
            ] * rng.randrange(3)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(100 + i, 1 + i % 25)} {generate_text(99, 50)}"
        for i in range(70)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(chunk_sets=6),
        JaccardSettings(n_words=2, percent=55, n_orders=8, chunk_shingles=900),
    ],
)
def test_classes_and_pairs_match_brute_force(spark, like_a_cluster, settings):
    texts = make_near_duplicate_texts()
    docs = documents(spark, texts)
    shingle_sets = {
        i: reference_shingles(text, settings.n_words) for i, text in enumerate(texts)
    }
    classes = collect_sorted_rows(near_duplicate_classes(docs, settings))
    assert [row[:3] for row in classes] == reference_duplicate_classes(
        shingle_sets, settings.percent
    )
    representatives = {set_id: shingle_sets[set_id] for *_, set_id in classes}
    expected = sorted(
        (*pair, similarity)
        for pair, similarity in reference_similar_pairs(
            representatives, settings.percent
        ).items()
    )
    assert collect_sorted_rows(find_similar_pairs(docs, settings)) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = generate_text(1, 150_000)
    other_words = [word.replace("w", "v") for word in words]
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        [long_text],
        [long_text, "end"],
        [long_text, generate_text(2, 50_000)],
    ]
    result = collect_sorted_rows(
        near_duplicate_classes(documents(spark, [" ".join(text) for text in texts]))
    )
    assert [row[2] for row in result] == [0, 0, 2, 3, 4, 4, 6]


def test_extra_prefix_orderings_prune_candidates_without_losing_matches():
    random_hashes = np.random.default_rng(0).integers(1 << 62, size=(41, 50))
    random_hashes[1:, :6] = random_hashes[0, :6]
    random_hashes[1, :46] = random_hashes[0, :46]
    prefix_marks = [
        mark_prefixes(hashes, np.zeros(50), 80, 8).tobytes() for hashes in random_hashes
    ]
    tiles = [
        Tile(pa.table({"shingles": list(random_hashes), "marks": prefix_marks}), 80, n)
        for n in (1, 3, 8)
    ]
    counts = [tile.candidates.sum() for tile in tiles]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]
    assert all(
        tile.similar_to(0, np.ones(41, bool))[0].tolist() == [1] for tile in tiles
    )


@pytest.fixture
def placed(monkeypatch):
    """Record the number of shingle sets assigned to tiles in each join pass."""
    counts = []
    original_finish_step = jaccard.finish_step

    def count_tile_rows(df):
        materialized_df = original_finish_step(df)
        counts.extend([materialized_df.count()] if "root" in df.columns else [])
        return materialized_df

    monkeypatch.setattr(jaccard, "finish_step", count_tile_rows)
    return counts


def test_near_duplicate_cluster_cost_is_linear_in_size(spark, placed):
    docs = documents(
        spark, [f"{generate_text(1, 100)} visitor{i}" for i in range(2000)]
    )
    assert {
        row.component_id
        for row in near_duplicate_classes(
            docs, JaccardSettings(chunk_sets=20)
        ).collect()
    } == {0}
    assert 2000 <= sum(placed) < 2500


@pytest.mark.parametrize("own_words", [range(13, 24), range(8, 24)])
def test_dissimilar_pages_sharing_a_template_are_not_compared(spark, placed, own_words):
    """With 96 shared shingles, two pages match if they have at most 24 page-specific words in total."""
    lengths = [own_words[page % len(own_words)] for page in range(1200)]
    texts = [
        " ".join([generate_text(1, 100), *(f"p{page}w{i}" for i in range(n))])
        for page, n in enumerate(lengths)
    ]
    classes = collect_sorted_rows(
        near_duplicate_classes(documents(spark, texts), JaccardSettings(chunk_sets=20))
    )
    assert [row[2] for row in classes] == [
        0 if n + lengths[0] <= 24 else page for page, n in enumerate(lengths)
    ]
    assert sum(placed) < len(texts)


def test_keeps_one_row_per_duplicate_class(spark):
    texts = ["a b c", "a b c", "A  b\nc", "other", "other", None, None, "a b c"]
    docs = documents(spark, texts, [5, -3, 9, 7, 7, 1, 2, None]).withColumn(
        "component_id", lit("own")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "component_id")) == [
        (doc_id, "own") for doc_id in (None, -3, 1, 2, 7)
    ]


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    texts = [
        "a b c",
        "a b c",
        "own text",
        "second own text",
        "second own text",
        "third",
        "a b c",
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [1, 2, 2, 2, 2, 3, 3])
    ).select("doc_id", "text")
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a b c"),
        (2, "own text"),
        (2, "second own text"),
        (3, "third"),
    ]


def test_sample_data_duplicates_match_brute_force(spark, data_dir, stored_documents):
    expected = reference_duplicate_classes(
        {
            doc_id: reference_shingles(row["text"])
            for doc_id, row in stored_documents.items()
        }
    )
    assert [
        row[:3] for row in collect_sorted_rows(text_duplicates(spark, data_dir))
    ] == expected
