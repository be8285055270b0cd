"""End-to-end pipeline test on a synthetic corpus with injected junk text, duplicates and a fake credential."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.support import documents, generate_text
from weekwave.workspace import written


def test_each_stage_output_propagates_to_packed_tokens(
    spark, tmp_path, encode, monkeypatch
):
    texts = [generate_text(seed, 100) for seed in range(60)]
    texts[1] += " password = hunter2hunter2"
    injected_texts = ["жук " * 80, "12 34", None, texts[4], texts[5] + " Edited."]
    docs = documents(
        spark,
        texts + injected_texts,
        langs=["xx"] * 60 + [None] * 5,
        sources=["a", "b"] * 32 + ["a"],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = {}

    def capture_stage_output(df, name):
        materialized_df = written(df, name)
        stage_outputs[name] = materialized_df.collect()
        assert name == "packing" or materialized_df.dtypes == docs.dtypes
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "written", capture_stage_output)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert sorted(row.doc_id for row in stage_outputs["language_id"]) == [
        *range(60),
        63,
        64,
    ]
    assert sorted(row.doc_id for row in stage_outputs["near_duplicates"]) == list(
        range(60)
    )
    texts[1] = generate_text(1, 100) + " [REDACTED]"
    assert sorted(
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs["secret_scan"]
    ) == [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    assert Counter(row.source for row in stage_outputs["source_mix"]) == {
        "a": 20,
        "b": 40,
    }

    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    mixed_ids = [row.doc_id for row in stage_outputs["source_mix"]]
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id in mixed_ids
        for token in enumerate([*encode(texts[doc_id]), 1])
    )
