"""Detect credentials using regex rules for known formats and a likelihood-ratio test for random strings.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is flagged when it is much more likely under the first model. This detects keys in formats
that no rule covers, without flagging identifiers like ``getUserAccountSettings``.
"""

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from weekwave.llm.batches import map_text_chunks

# Characters used in hexadecimal, base32, base62, base64 and URL-safe base64 keys.
KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
KEY_CHARACTER_PATTERN = r"[A-Za-z0-9+/_=-]"
MIN_TOKEN_LENGTH = 16
# Exclude short repeating patterns, which would inflate the score by counting the same transitions repeatedly.
MIN_DISTINCT_CHARACTERS = 6
# An ordinary string reaches a log-likelihood ratio of t with probability at most exp(-t).
MIN_LOG_RATIO = 12.0
MIN_LOG_RATIO_PER_CHARACTER = 0.4
REDACTED = "[REDACTED]"

_START_SYMBOL = "^"
_SYMBOLS = _START_SYMBOL + KEY_CHARACTERS
_BYTE_TO_SYMBOL = np.array([max(_SYMBOLS.find(chr(byte)), 0) for byte in range(256)])
# Interpolation weights for the uniform distribution and the unigram, bigram and trigram estimates.
_UNIFORM_WEIGHT = 0.02
_CONTEXT_WEIGHTS = (0.13, 0.35, 0.5)
_ORDER = len(_CONTEXT_WEIGHTS) - 1
_TOKEN_PATTERN = re.compile(f"{KEY_CHARACTER_PATTERN}{{{MIN_TOKEN_LENGTH},}}")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_ratio": pa.float64(),
        }
    )
)


class SecretRule(NamedTuple):
    """A known secret format. The last capture group is the secret and must have at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    min_length: int


RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        6,
    ),
    SecretRule("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
    SecretRule("hex", re.compile("([0-9a-f]{24,})"), 24),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    log_ratio: float


def _encode_symbols(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(text.encode(), np.uint8)]


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    def log_ratio(self, token: str) -> float:
        symbols = _encode_symbols(_START_SYMBOL * _ORDER + token)
        return float(
            self.log_ratios[
                tuple(symbols[i : len(symbols) - _ORDER + i] for i in range(_ORDER + 1))
            ].sum()
        )

    def looks_random(self, token: str) -> bool:
        threshold = max(MIN_LOG_RATIO, MIN_LOG_RATIO_PER_CHARACTER * len(token))
        return (
            len(set(token)) >= MIN_DISTINCT_CHARACTERS
            and self.log_ratio(token) >= threshold
        )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log P(character | context), interpolated over context lengths. Unseen contexts back off to shorter ones."""
    estimate = np.full(len(_SYMBOLS), 1 / len(_SYMBOLS))
    interpolated = _UNIFORM_WEIGHT * estimate
    for context_length, weight in enumerate(_CONTEXT_WEIGHTS):
        ngram_counts = counts.sum(axis=tuple(range(_ORDER - context_length)))
        estimate = (ngram_counts + len(_SYMBOLS) * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + len(_SYMBOLS)
        )
        interpolated = interpolated + weight * estimate
    return np.log(interpolated)


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov models on ``token`` and ``is_secret``, skipping rows where either is null.

    Transitions are aggregated in Spark, so the driver collects at most one count per label and ``KEY_CHARACTERS``
    trigram.
    """
    padded = concat(
        lit(_START_SYMBOL * _ORDER),
        regexp_replace("token", f"(?s)(?!{KEY_CHARACTER_PATTERN}).", _START_SYMBOL),
    )
    transitions = regexp_extract_all(padded, lit(f"(?=(.{{{_ORDER + 1}}}))"), 1)
    transition_counts = (
        samples.dropna(subset=["token", "is_secret"])
        .select(col("is_secret").cast("int"), explode(transitions).alias("transition"))
        .groupBy("is_secret", "transition")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_SYMBOLS)] * (_ORDER + 1)))
    symbols = (
        _encode_symbols("".join(transition_counts["transition"].to_pylist()))
        .reshape(-1, _ORDER + 1)
        .T
    )
    counts[transition_counts["is_secret"].to_numpy(), *symbols] = transition_counts[
        "count"
    ].to_numpy()
    return SecretModel(
        (_log_probabilities(counts[1]) - _log_probabilities(counts[0])).astype(
            np.float32
        )
    )


def _find_matching_rows(texts: pa.Array, pattern: re.Pattern) -> np.ndarray:
    """Return the indices of matching texts. Prefiltering in Arrow is much faster than searching each with ``re``."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern.pattern).to_numpy(zero_copy_only=False)
    )


def _find_spans(texts: pa.Array, model: SecretModel) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for rule in RULES:
        for row in _find_matching_rows(texts, rule.pattern):
            for match in rule.pattern.finditer(texts[row].as_py()):
                if len(value := match[match.lastindex]) >= rule.min_length:
                    spans_by_row[row].append(
                        Span(rule.kind, *match.span(), model.log_ratio(value))
                    )
    for row in _find_matching_rows(texts, _TOKEN_PATTERN):
        text = texts[row].as_py()
        rule_match_mask = np.zeros(len(text), bool)
        for span in spans_by_row[row]:
            rule_match_mask[span.start : span.end] = True
        for match in _TOKEN_PATTERN.finditer(text):
            if (
                model.looks_random(match[0])
                and not rule_match_mask[match.start() : match.end()].all()
            ):
                spans_by_row[row].append(
                    Span("random", *match.span(), model.log_ratio(match[0]))
                )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row.

    Each span has ``kind``, ``start``, ``end`` (code-point offsets, end exclusive) and ``log_ratio``. Every match of
    ``RULES`` is reported regardless of its model score. Tokens detected only by the model have kind ``random``.
    Spans are sorted by start, with ties in ``RULES`` order followed by ``random``.

    Null or empty texts have no spans, and texts are never truncated. Each input row produces one output row, even
    with a null or duplicate id. Empty input returns no rows, and extra columns are ignored.
    """
    spans = map_text_chunks(
        lambda texts: pa.array(_find_spans(texts, model), _SPANS_TYPE), _SPANS_TYPE
    )
    return docs.select("doc_id", spans.alias("spans"))


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], REDACTED]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each span detected by ``scan_secrets`` with ``REDACTED``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, model)
        return pa.array(
            [
                _redact(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, spans_by_row)
            ]
        )

    return docs.withColumn(
        "text", coalesce(map_text_chunks(redact_chunk, pa.string()), "text")
    )
