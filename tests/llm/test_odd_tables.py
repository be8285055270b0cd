"""Tests for every query on empty input and on input with nulls, duplicate rows and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import table
from weekwave.llm import queries

PER_ROW_QUERIES = [
    queries.source_mix,
    queries.secret_findings,
    queries.document_languages,
    queries.fluency_scores,
    queries.license_findings,
    queries.quality_verdicts,
]
OTHER_QUERIES = [
    queries.embedding_duplicates,
    queries.packed_pieces,
    queries.text_duplicates,
    queries.token_histogram,
]
CONFLICTING_COLUMNS = "size key score spans kept group draw position weight length start order words result salt set tile".split()
ROWS = [
    *[(1, generate_text(1, 60), "xx", "web", 0)] * 2,
    (2, None, "xx", "web", 0),
    (3, generate_text(3, 60), None, None, None),
    (4, "", "xx", "", 0),
    (None, generate_text(5, 60), "xx", "web", 0),
    (None, None, None, None, None),
]


def write_tables(spark, directory, document_rows, embedding_rows):
    embeddings_schema = "vec_id long, embedding array<float>, label int"
    for name, schema, records in (
        ("documents", DOCUMENTS_SCHEMA, document_rows),
        ("embeddings", embeddings_schema, embedding_rows),
    ):
        df = table(spark, schema, records).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
        )
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    embeddings = [(1, [1.0], None), (1, [1.0], None), (2, [3.0], 7), (None, None, None)]
    return write_tables(spark, tmp_path_factory.mktemp("odd"), ROWS, embeddings)


@pytest.mark.parametrize(
    "query", [*PER_ROW_QUERIES, *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_returns_one_result_per_input_row(spark, odd_dir, query):
    assert Counter(row.doc_id for row in query(spark, odd_dir).collect()) == Counter(
        row[0] for row in ROWS
    )


def test_every_row_is_counted_and_packed(spark, odd_dir, encode):
    n_tokens = sum(len(encode(row[1])) for row in ROWS)
    assert queries.token_histogram(spark, odd_dir).first()[-2:] == (len(ROWS), n_tokens)
    assert sum(
        piece.length for piece in queries.packed_pieces(spark, odd_dir).collect()
    ) == n_tokens + len(ROWS)


def test_duplicate_rows_count_as_one_document_or_vector(spark, odd_dir):
    text_counts = Counter(
        (row.doc_id, row.component_id)
        for row in queries.text_duplicates(spark, odd_dir).collect()
    )
    assert text_counts == {(1, 1): 1, (2, 2): 1, (3, 3): 1, (4, 4): 1, (None, None): 2}
    vector_counts = Counter(
        map(tuple, queries.embedding_duplicates(spark, odd_dir).collect())
    )
    assert vector_counts == {
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
        (None, 0, None, True): 1,
    }


@pytest.mark.parametrize(
    "name, ids",
    [
        ("language_id", [1, 1, 3, None]),
        ("near_duplicates", [1, 2, 3, 4, None, None]),
        ("secret_scan", [1, 1, 2, 3, 4, None, None]),
    ],
)
def test_stage_keeps_expected_edge_case_rows(spark, odd_dir, name, ids):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, queries.load_documents(spark, odd_dir), odd_dir
    )
    assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_mix_and_pack_stages_handle_edge_case_rows(spark, odd_dir):
    # The null source has weight 3 and "web" has 2, so their targets are 2.4 and 1.6 of the four equal-sized texts.
    docs = queries.load_documents(spark, odd_dir)
    assert Counter(
        row.source for row in corpus_pipeline.mix(spark, docs, odd_dir).collect()
    ) == {None: 2, "web": 2}
    assert len(
        {piece.row_id for piece in corpus_pipeline.pack(spark, docs, odd_dir).collect()}
    ) == len(ROWS)
