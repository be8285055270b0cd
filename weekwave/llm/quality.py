"""Line-level and document-level quality filters, using only DataFrame operations and no shuffle.

Each line is evaluated independently and removed if it fails a rule. The document is then rejected if cleaning
removed too much of it. This strips navigation from good articles and drops pages that are mostly navigation.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from weekwave.llm.columns import (
    WORD_PATTERN,
    count_matches,
    fields,
    let,
    extract_matches,
    text_or_empty,
    total,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SENTENCE_END = r"[.!?…:][\"'”’»)\]]*(?:\s|$)|[。！？।؟]"
_PUNCTUATION_RUN = r"[!?]{2,}|[#*$%&<>=~^]{2,}"
_MENU_SEPARATOR = r"[|›•·]|\s>\s"
# Enough bits for any Spark array index.
_START_BITS = 31

# Link labels that indicate navigation when they make up an entire line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "sign in",
    "log in",
    "search",
    "share",
    "contact us",
    "about us",
)
# Phrases from notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line and document filters. Line densities are measured in matches per word."""

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    max_separators_per_word: float = 0.15
    max_punctuation_runs_per_word: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _exceeds_mark_density(line: Column, pattern: str, max_per_word: float) -> Column:
    """Check whether matches per word exceed the threshold. Most lines have no match and skip the word count."""
    return line.rlike(pattern) & (
        count_matches(line, pattern) > count_matches(line, WORD_PATTERN) * max_per_word
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_RULES`` that the line fails, or null. The line must contain at least one word."""
    is_menu = _exceeds_mark_density(
        line, _MENU_SEPARATOR, rules.max_separators_per_word
    )
    is_link = line.rlike(
        rf"(?i)\A[\s\p{{Punct}}]*{_build_phrase_pattern(rules.navigation_labels)}[\s\p{{Punct}}]*\z"
    )
    is_long = line.rlike(rf"\A\s*+(?:\S++\s++){{{rules.max_boilerplate_words}}}+\S")
    has_boilerplate = line.rlike(
        rf"(?i)\b{_build_phrase_pattern(rules.boilerplate_phrases)}\b"
    )
    is_noisy = _exceeds_mark_density(
        line, _PUNCTUATION_RUN, rules.max_punctuation_runs_per_word
    )
    return (
        when(is_menu | is_link, "navigation")
        .when(~is_long & has_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``, in O(n log n) by sorting. Items must sort by ``key`` first."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return let(sort_array(items), find_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Integers sort much faster than strings, so only n-grams with matching hashes are compared by their text.
    """
    ngram_count = size(words) - (REPEAT_WINDOW - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start], *(words[start + i] for i in range(1, REPEAT_WINDOW))]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    packed_hashes = transform(sequence(lit(0), ngram_count - 1), pack_hash_and_start)
    candidates = _find_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, _START_BITS)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda candidate: candidate["phrase"]
    )
    return when(
        ngram_count > 1, let(sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)


def _compute_metrics(text: Column, lines: Column, rules: QualityRules) -> Column:
    """Compute a text's quality metrics and label each distinct line with the first rule it fails."""

    def label_line(line: Column) -> Column:
        return struct(line.alias("line"), _first_failed_rule(line, rules).alias("rule"))

    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            _count_repeated_words(words).alias("n_repeat_words"),
            size(lines).cast("long").alias("n_lines"),
            length(concat_ws("\n", lines)).cast("long").alias("line_chars"),
            transform(array_distinct(lines), label_line).alias("judged"),
        ),
    )


def _apply_document_rules(metrics: Column, rules: QualityRules) -> Column:
    def get_lines_by_rule(rule: str | None) -> Column:
        return F.filter(
            metrics["judged"],
            lambda labelled_line: labelled_line["rule"].eqNullSafe(rule),
        )["line"]

    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    line_chars = metrics["line_chars"]
    clean_text = concat_ws("\n", get_lines_by_rule(None))
    removed_chars = line_chars - length(clean_text)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return struct(
        *(metrics[name].alias(name) for name in ("n_words", "word_chars", "n_symbols")),
        (metrics["n_lines"] - size(metrics["judged"])).alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * removed_chars <= rules.max_lost_percent * line_chars)
        ).alias("kept"),
        *(
            size(get_lines_by_rule(rule)).cast("long").alias(f"n_{rule}_lines")
            for rule in LINE_RULES
        ),
        (removed_chars / greatest(line_chars, lit(1))).alias("lost_share"),
        clean_text.alias("clean_text"),
    )


def _assessment_columns(rules: QualityRules) -> Column:
    text = text_or_empty()
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = let(lines_with_words, lambda lines: _compute_metrics(text, lines, rules))
    return fields(
        let(metrics, lambda bound_metrics: _apply_document_rules(bound_metrics, rules))
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``clean_text`` and a ``kept`` flag for each row.

    A line is removed if it duplicates an earlier line or fails a rule: *navigation* (a menu or a standalone link
    label), *boilerplate* (a short standard notice) or *punctuation* (no sentence terminator, or too many runs like
    ``!!`` and ``###``). ``lost_share`` is the fraction of characters removed; lines without words are dropped and
    do not count towards it. ``base_failed`` flags texts that are too short or too repetitive before cleaning.
    Values exactly at a threshold pass.

    Null texts are treated as empty: all counts are 0 and ``kept`` is false. Texts are never truncated. Each input
    row produces one output row, even with a null or duplicate id. Empty input returns no rows, and extra columns
    are ignored.
    """
    return docs.select("doc_id", "text").select("doc_id", _assessment_columns(rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with ``text`` cleaned and all other columns unchanged."""
    assessed = docs.select(struct("*").alias("document"), "text").select(
        "document", _assessment_columns(rules)
    )
    cleaned = col("document").withField("text", col("clean_text")).alias("document")
    return assessed.filter("kept").select(cleaned).select("document.*")
