"""Detect license names and notices by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Each match votes for its diagonal:
the document position minus the template position. A verbatim quote puts all its votes on one diagonal, while each
inserted or deleted word shifts later matches by one, so neighbouring diagonals are merged into bands.
The span of each band with enough votes is then verified against the template by word-level edit distance.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    decode,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    lpad,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from weekwave.llm.columns import (
    count_matches,
    fields,
    let,
    extract_matches,
    text_or_empty,
)
from weekwave.llm.frames import filter_by_keys
from weekwave.llm.license_templates import TEMPLATES, LicenseTemplate
from weekwave.operators.joins import join_null_safe
from weekwave.workspace import checkpoint_dataframe

# Matches ASCII alphanumerics and all non-ASCII characters. Separators are listed individually so that Java's regex
# engine uses a single lookup table; ranges compile to a chain of predicates, which is up to 30 times slower.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Sizes are capped because templates are broadcast and verification encodes each word as one UTF-16 code unit.
MAX_TOTAL_WORDS = 1_000_000
MAX_TEMPLATE_WORDS = 50_000
# Short license names need bigrams; in notices, bigrams such as "of the" would match almost everywhere.
SHORT_GRAM, LONG_GRAM = 2, 4
MAX_DRIFT = 8
MIN_VOTE_SHARE = 0.2

_TEXT_JOIN_KEYS = ["doc_id", "row_hash"]
_TEMPLATES_SCHEMA = "array<struct<label string, text string, min_similarity double, template int, k int, drift int, min_votes double>>"


def _ngram_size(n_words: int) -> int:
    return LONG_GRAM if n_words >= LONG_GRAM else SHORT_GRAM


def _words(text: Column) -> Column:
    return extract_matches(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), WORD_PATTERN
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template with its ``words``, n-gram size ``k``, allowed ``drift`` and ``min_votes``."""
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if (
        not lengths
        or min(lengths) < SHORT_GRAM
        or max(lengths) > MAX_TEMPLATE_WORDS
        or sum(lengths) > MAX_TOTAL_WORDS
    ):
        raise ValueError(
            f"Give templates of {SHORT_GRAM} to {MAX_TEMPLATE_WORDS} words and {MAX_TOTAL_WORDS} in all"
        )
    rows = []
    for template_id, (template, n_words) in enumerate(zip(templates, lengths)):
        is_exact = template.min_similarity >= 1
        n_ngrams = n_words - _ngram_size(n_words) + 1
        rows.append(
            template._asdict()
            | {
                "template": template_id,
                "k": _ngram_size(n_words),
                "drift": 0 if is_exact else min(MAX_DRIFT, n_words // 4),
                "min_votes": n_ngrams * (1.0 if is_exact else MIN_VOTE_SHARE),
            }
        )
    template_table = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), _TEMPLATES_SCHEMA))
    )
    return template_table.withColumn("words", _words(col("text"))).drop("text")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its ``position``, ``size`` and hash (``gram``)."""
    words = col("words")
    position = col("position")

    def hash_ngram(size: int) -> Column:
        return xxhash64(*(get(words, position + i) for i in range(size)))

    return (
        df.withColumn("position", explode(sequence(lit(0), F.size(words))))
        .withColumn("size", explode(lit([SHORT_GRAM, LONG_GRAM])))
        .filter(position + col("size") <= F.size(words))
        .withColumn(
            "gram",
            when(col("size") == SHORT_GRAM, hash_ngram(SHORT_GRAM)).otherwise(
                hash_ngram(LONG_GRAM)
            ),
        )
        .drop("words")
    )


def _find_candidate_spans(texts: DataFrame, template_table: DataFrame) -> DataFrame:
    """Return the ``start`` and ``stop`` word offsets of each diagonal band with at least ``min_votes`` votes."""
    template_cols = ["template", "drift", "min_votes"]
    ngram_index = (
        _explode_ngrams(template_table)
        .filter(col("size") == col("k"))
        .select("gram", col("position").alias("at"), *template_cols)
    )
    matches = _explode_ngrams(
        texts.select(*_TEXT_JOIN_KEYS, _words(col("text")).alias("words"))
    ).join(broadcast(ngram_index), "gram")
    diagonals = matches.groupBy(
        *_TEXT_JOIN_KEYS,
        *template_cols,
        (col("position") - col("at")).alias("diagonal"),
    ).agg(
        count_distinct("position").alias("votes"),
        F.min("position").alias("start"),
        F.max(col("position") + col("size")).alias("stop"),
    )
    diagonal_window = Window.partitionBy(*_TEXT_JOIN_KEYS, "template").orderBy(
        "diagonal"
    )
    return (
        diagonals.withColumn(
            "is_apart",
            col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift"),
        )
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy(*_TEXT_JOIN_KEYS, *template_cols, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
        .filter(col("votes") >= col("min_votes"))
        .select(*_TEXT_JOIN_KEYS, "template", "start", "stop")
    )


def _edit_similarity(passage: Column, template: Column) -> Column:
    """Return one minus the edit distance between two word arrays, with the distance normalised by the longer length.

    ``levenshtein`` compares characters, so each word is encoded as one character based on its first template position.
    """

    def encode_words(words: Column) -> Column:
        code_units = transform(
            words,
            lambda word: lpad(F.hex(array_position(template, word) + 0x100), 4, "0"),
        )
        return decode(unhex(concat_ws("", code_units)), "UTF-16BE")

    max_length = greatest(F.size(passage), F.size(template))
    return (
        max_length - levenshtein(encode_words(passage), encode_words(template))
    ) / max_length


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select texts with a ``row_hash`` of both id and text, so duplicate texts do not create a hot join key."""
    return docs.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("row_hash"),
        text_or_empty().alias("text"),
    )


def _find_verified_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    texts = _select_hashed_texts(docs)
    template_table = _build_template_table(docs.sparkSession, templates)
    spans = collect_list(struct("template", "start", "stop")).alias("spans")
    candidate_spans = checkpoint_dataframe(
        _find_candidate_spans(texts, template_table)
        .groupBy(*_TEXT_JOIN_KEYS)
        .agg(spans)
    )
    candidate_texts = filter_by_keys(
        texts, candidate_spans.select("row_hash")
    ).dropDuplicates(_TEXT_JOIN_KEYS)

    def add_passages(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "passage", F.slice(words, span.start + 1, span.stop - span.start)
            ),
        )

    return (
        join_null_safe(candidate_texts, candidate_spans, _TEXT_JOIN_KEYS)
        .select(*_TEXT_JOIN_KEYS, inline(let(_words(col("text")), add_passages)))
        .join(broadcast(template_table), "template")
        .select(
            "*",
            fields(
                struct(
                    _edit_similarity(col("passage"), col("words")).alias("similarity")
                )
            ),
        )
        .filter(col("similarity") >= col("min_similarity"))
        .select(*_TEXT_JOIN_KEYS, "start", "stop", "label", "template", "similarity")
    )


def license_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find every document span that matches a license template.

    Returns ``doc_id``, ``start`` and ``stop`` (zero-based word offsets, stop exclusive), ``label``, ``template`` (its
    index in ``templates``) and ``similarity``. Matching ignores ASCII punctuation and ASCII case. Overlapping and tied
    matches are all returned. Null and empty texts have no spans, texts are never truncated, and spans from duplicate
    rows are returned once. Null ids are treated like any other id; other columns are ignored.
    """
    return _find_verified_spans(docs, templates).drop("row_hash")


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``spans`` (its ``license_spans`` matches, sorted by start).

    There is one output row per input row, including duplicates. ``spans`` is empty if nothing matches.
    """
    spans = sort_array(
        collect_list(struct("start", "stop", "label", "template", "similarity"))
    )
    spans_by_doc = (
        _find_verified_spans(docs, templates)
        .groupBy(*_TEXT_JOIN_KEYS)
        .agg(spans.alias("spans"))
    )
    word_counts = _select_hashed_texts(docs).select(
        *_TEXT_JOIN_KEYS, count_matches(col("text"), WORD_PATTERN).alias("n_words")
    )
    return join_null_safe(word_counts, spans_by_doc, _TEXT_JOIN_KEYS, "left").select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )
