"""Test helpers and small corpora. All texts are synthetic."""

import random
import re
import string

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "no break space and\x1cseparator\x85 \x00 nul",
    "ÉCOLE école İstanbul Kelvin ΟΔΟΣ é 😀 日本語のテキスト",
    "1234 5678 !!! ###",
    "line\n\nline\r\nline\n \n \nline",
    "<|endoftext|> it's a<|startoftext|>b",
    "x" * 5000,
]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ni", "pel", "dor"),
):
    """Generate sentences of pseudo-words built from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame with three partitions. Ids default to a sequence starting at 0."""
    n = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    records = zip(
        ids or range(n), texts, langs or ["xx"] * n, sources or ["web"] * n, lengths
    )
    return table(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
