"""Tests for license name and notice detection."""

import random
import re

import pytest

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from weekwave.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from weekwave.llm.licenses import license_spans, scan_licenses
from weekwave.llm.queries import license_findings

LICENSE_NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
# A synthetic notice of 40 distinct words.
NOTICE_WORDS = [f"term{i}" for i in range(40)]


def reference_license_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = {label: name.split() for label, name in LICENSE_NAMES.items()}
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_name_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU general-",
        "Public_License ",
        "mit\n",
        "LICENSE, ",
        "cc ",
        "BY-",
        "apache ",
        "é",
        "nc ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "MİT license",
        "cc by",
        "cc by " * 3000,
        generate_text(1, 50_000) + " MIT License",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_id(license_findings(spark, str(tmp_path)))
    assert [result[i][1:6] for i in range(len(texts))] == [
        reference_license_matches(text) for text in texts
    ]
    for row in result.values():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert row.score == (1 if row.labels else 0)


def test_edited_notice_matches_by_merging_neighbouring_diagonals(spark):
    edited = [
        *NOTICE_WORDS[:9],
        "new",
        "words",
        *NOTICE_WORDS[9:18],
        *NOTICE_WORDS[19:29],
        "other",
        *NOTICE_WORDS[30:],
    ]
    scattered = [
        word
        for start in range(0, 40, 5)
        for word in (*NOTICE_WORDS[start : start + 5], *["gap"] * 20)
    ]
    reordered = [
        word
        for start in (4, 0, 12, 8, 20, 16, 28, 24, 36, 32)
        for word in NOTICE_WORDS[start : start + 4]
    ]
    texts = [
        ["intro", *edited, "outro"],
        NOTICE_WORDS * 2,
        NOTICE_WORDS[:20],
        scattered,
        reordered,
        NOTICE_WORDS[:28],
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    spans_df = license_spans(
        docs, [LicenseTemplate("own", " ".join(NOTICE_WORDS), 0.7)]
    ).drop("label", "template")
    assert collect_sorted_rows(spans_df) == [
        (0, 1, 42, 37 / 41),
        (1, 0, 40, 1.0),
        (1, 40, 80, 1.0),
        (5, 0, 28, 0.7),
    ]


def test_detects_each_notice_in_a_source_comment(spark):
    texts = [
        generate_text(1, 30)
        + notice.text.upper().replace(" ", "\n * ").replace("THIS", "THAT", 1)
        for notice in NOTICE_TEMPLATES
    ]
    result = collect_by_id(
        scan_licenses(documents(spark, [*texts, generate_text(2, 500)]))
    )
    assert [{span.label for span in result[i].spans} for i in range(len(texts))] == [
        {n.label} for n in NOTICE_TEMPLATES
    ]
    assert result[len(texts)].spans == []


def test_rows_with_null_or_duplicate_ids_keep_their_own_spans(spark):
    docs = documents(
        spark,
        ["cc by", "cc by", "a mit license", "cc by", "nothing"],
        [1, 1, 1, None, None],
    )
    result_df = scan_licenses(docs).select("doc_id", "n_words", "spans.label")
    assert collect_sorted_rows(result_df) == [
        (None, 1, []),
        (None, 2, ["cc-by"]),
        (1, 2, ["cc-by"]),
        (1, 2, ["cc-by"]),
        (1, 3, ["mit"]),
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="templates of"):
        scan_licenses(documents(spark, ["text"]), [LicenseTemplate("short", "license")])


def test_duplicates_keep_spans_when_candidates_exceed_broadcast_limit(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("weekwave.llm.frames.MAX_BROADCAST_KEYS", 0)
    result = collect_by_id(
        scan_licenses(
            documents(spark, ["Under the MIT License."] * 50 + ["No terms here."])
        )
    )
    assert [[span.label for span in result[i].spans] for i in range(51)] == [
        ["mit"]
    ] * 50 + [[]]
