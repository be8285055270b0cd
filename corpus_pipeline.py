"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared directory and
read back as the next stage's input, so losing an executor never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from weekwave.llm.jaccard import drop_near_duplicates
from weekwave.llm.language import fit_language_model, keep_identified
from weekwave.llm.mixing import mix_sources
from weekwave.llm.packing import pack_documents, with_step_groups
from weekwave.llm.queries import load_documents, round_robin_weights
from weekwave.llm.secret_samples import build_labelled_samples
from weekwave.llm.secrets import fit_secret_model, redact_secrets
from weekwave.session import get_session
from weekwave.workspace import written

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any language labelled in the ``lang`` column.

    Null texts and texts without letters are dropped. Rows with a null label are not trained on but are still classified.
    """
    return keep_identified(docs, fit_language_model(docs)).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS), fit_secret_model(build_labelled_samples(docs))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match round-robin source weights of 1, 2 and 3, preserving ids.

    Null is treated as a separate source. Texts without words are dropped.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), round_robin_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into sequence pieces in balanced training steps."""
    return with_step_groups(pack_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Extra columns are dropped; empty input yields empty output."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
