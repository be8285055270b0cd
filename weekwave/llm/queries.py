"""Predefined queries that take ``(spark, data_dir)`` and run a corpus operator over a full table.

``documents`` has columns ``doc_id, text, lang, source, n_chars``, and ``embeddings`` has ``vec_id, embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from weekwave.llm.embedding_dedup import find_near_duplicate_vectors
from weekwave.llm.jaccard import near_duplicate_classes
from weekwave.llm.language import fit_language_model, identify_languages
from weekwave.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from weekwave.llm.licenses import scan_licenses
from weekwave.llm.masked_lm import fit_masked_model, score_documents
from weekwave.llm.mixing import build_mixing_plan
from weekwave.llm.packing import pack_documents, with_step_groups
from weekwave.llm.quality import assess_quality
from weekwave.llm.secret_samples import build_labelled_samples
from weekwave.llm.secrets import RULES, fit_secret_model, scan_secrets
from weekwave.llm.token_counts import length_histogram, token_lengths
from weekwave.operators.ordering import with_row_number
from weekwave.sources.tables import table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return ranked_sources.select(
        "source", ((col("position") - 1) % 3 + 1).alias("weight")
    )


def is_held_out() -> Column:
    """Check whether a document is in the language model's 25% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, using round-robin source weights of 1, 2 and 3."""
    docs = load_documents(spark, data_dir)
    return build_mixing_plan(docs, round_robin_weights(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the rule-based spans, and all span locations."""
    docs = load_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(docs, fit_secret_model(build_labelled_samples(docs))).select(
        "doc_id",
        *(
            size(filter_spans(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        sha2(format_spans(filter_spans(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("random")).cast("long").alias("n_random"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether it is the retained representative."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence position and training step, with a checksum of its token ids."""
    pieces = pack_documents(load_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return with_step_groups(
        pieces.select(
            "doc_id",
            "start",
            "length",
            checksum,
            "doc_tokens",
            "sequence_id",
            "offset",
            "tier",
            "row_id",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest for evaluation."""
    docs = load_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicate_classes(load_documents(spark, data_dir))


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the same corpus."""
    docs = load_documents(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a document token-length histogram, with each length's quantile and the tokens retained at that limit."""
    return length_histogram(token_lengths(load_documents(spark, data_dir)))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched license labels and where it mentions the four main license families."""
    family_spans = F.filter(
        "spans",
        lambda span: span.template.isin(
            [TEMPLATES.index(name) for name in FAMILY_NAME_TEMPLATES]
        ),
    )

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans["start"]).cast("long").alias("first_word"),
        array_max(family_spans["start"]).cast("long").alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the number of lines removed per rule, and its ``kept`` flag."""
    return assess_quality(load_documents(spark, data_dir)).drop("clean_text")
