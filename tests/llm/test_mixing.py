"""Tests for source mixing targets and the pivotal sampling used to meet them."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows, table
from weekwave.llm.mixing import (
    mix_sources,
    build_mixing_plan,
    pivotal_sample,
    compute_source_targets,
)
from weekwave.llm.queries import round_robin_weights, source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def assert_on_target(plan):
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert row.taken == row.size * row.copies <= 3 * row.size
            assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(spark, ["w"] * 6, sources=["a", None, "Z", "é", "a10", "a"])
    assert dict(round_robin_weights(docs).collect()) == {
        "Z": 1,
        "a": 2,
        "a10": 3,
        "é": 1,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # An equal split of 1000 words is 250 each. Capping "a" at 30 raises the others to 323; "b" is then capped at 270.
    sizes = table(
        spark,
        "source string, source_size long",
        [("a", 10), ("b", 90), ("c", 400), (None, 450), ("e", 50)],
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("b", 1.0), ("c", 1.0), (None, 1.0), ("unused", 9.0)],
    )
    targets = dict(
        compute_source_targets(sizes, weights).select("source", "target").collect()
    )
    assert targets == pytest.approx({"a": 30, "b": 270, "c": 350, None: 350, "e": 0})


def test_targets_are_capped_when_budget_exceeds_all_caps(spark):
    sizes = table(spark, "source string, source_size long", [("a", 10), ("b", 0)])
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 2.0)])
    assert collect_sorted_rows(compute_source_targets(sizes, weights, share=10)) == [
        ("a", 10, 30.0),
        ("b", 0, 0.0),
    ]


def test_pivotal_sample_preserves_inclusion_probabilities_and_group_totals(spark):
    probabilities = [0.1, 0.25, 0.5, 0.65, 0.9, 0.6]
    n_groups = 3000
    records = [
        (g, 6 * g + i, 7, probability, 6)
        for g in range(n_groups)
        for i, probability in enumerate(probabilities)
    ]
    items = table(
        spark,
        "group long, item long, size long, chance double, group_items long",
        records,
    )
    sampled_items = [item for (item,) in pivotal_sample(items, fan_in=2).collect()]
    assert Counter(item // 6 for item in sampled_items) == dict.fromkeys(
        range(n_groups), 3
    )
    counts_by_position = Counter(item % 6 for item in sampled_items)
    assert [counts_by_position[i] / n_groups for i in range(6)] == pytest.approx(
        probabilities, abs=0.03
    )


def test_skewed_source_meets_target_without_length_bias(spark, like_a_cluster):
    rng = random.Random(1)
    texts = ["w " * rng.choice([2, 40]) for _ in range(3000)]
    docs = documents(
        spark, texts, sources=rng.choices(["hot", "b", None], [8, 1, 1], k=3000)
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("b", 1.0), (None, 0.5)])
    plan = build_mixing_plan(docs, weights).collect()
    assert_on_target(plan)
    for size in (2, 40):
        hot_rows = [row for row in plan if (row.source, row.size) == ("hot", size)]
        assert sum(row.copies for row in hot_rows) / len(hot_rows) == pytest.approx(
            hot_rows[0].target / hot_rows[0].source_size, abs=0.05
        )
    assert sorted(build_mixing_plan(docs.repartition(7), weights).collect()) == sorted(
        plan
    )


def test_edge_case_and_duplicate_rows_are_planned_and_mixed(spark):
    texts = [*EDGE_CASE_TEXTS, *["said five times"] * 5, "no id", "no id either"]
    ids = [*range(len(EDGE_CASE_TEXTS)), *[99] * 5, None, None]
    docs = documents(
        spark, texts, ids, sources=["a"] * len(EDGE_CASE_TEXTS) + [None] * 7
    )
    docs = docs.withColumns(
        {"size": lit("own"), "item": lit(1), "copies": lit(-1), "document": lit(2)}
    )
    weights = round_robin_weights(docs)
    plan = build_mixing_plan(docs, weights).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        zip(ids, (len(split_on_whitespace(t)) for t in texts))
    )
    assert_on_target(plan)

    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_sample_data_targets_sum_to_total_word_count(spark, data_dir, stored_documents):
    plan = collect_by_id(source_mix(spark, data_dir))
    sizes = {
        doc_id: len(split_on_whitespace(row["text"]))
        for doc_id, row in stored_documents.items()
    }
    assert {doc_id: row.size for doc_id, row in plan.items()} == sizes
    assert sum(
        {row.source: row.target for row in plan.values()}.values()
    ) == pytest.approx(sum(row.size for row in plan.values()))
    assert_on_target(plan.values())
