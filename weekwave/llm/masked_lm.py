"""Score documents by masked language model pseudo-log-likelihood (Salazar et al., 2020).

A window network learns to predict a masked word from its left and right context. A document's score is the sum of the
log probabilities of its words, each masked in turn, so fluent text scores higher than shuffled or garbled text.
Low-quality text that is common in the training data also scores well, so fit on trusted texts to rank by quality.

The vocabulary is built from the whole corpus, and training covers every document. Each task trains a replica of the
network on its own partition with NumPy, and Spark averages the replicas' parameters several times per epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    floor,
    lit,
    log2,
    pmod,
    try_divide,
    xxhash64,
)

from weekwave.llm.batches import (
    WordBatch,
    iter_chunk_slices,
    hash_words,
    map_text_chunks,
    prepare_workers,
    split_words,
    valid_utf8_text,
)
from weekwave.llm.steps import finish_step
from weekwave.llm.window_network import Adagrad, WindowNetwork

_LEVELS_PER_DOUBLING = 8
# Gives a mini-batch of about 3,000 masked words per step.
_CHUNK_BYTES, _STEPS_PER_CHUNK = 4 << 20, 32
_TOKENS_PER_CALL = 2048
# Number of parameter blocks per replica, and number of replicas averaged together in the tree aggregation.
_BLOCKS, _FAN_IN = 64, 512
_SCORE_TYPE = pa.struct({"n_tokens": pa.int64(), "log_likelihood": pa.float64()})


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. The top ``n_words`` words get their own tokens; the rest share ``n_endings`` suffix buckets.

    Each epoch masks a ``mask_share`` fraction of each document's words and averages replicas ``syncs_per_epoch`` times.
    """

    n_words: int = 15_360
    n_endings: int = 1024
    radius: int = 2
    mask_share: float = 0.15
    epochs: int = 1
    syncs_per_epoch: int = 4
    learning_rate: float = 0.05
    seed: int = 0


def _extract_word_features(
    texts: pa.Array, n_suffix_buckets: int
) -> tuple[WordBatch, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased words, plus the hash and suffix bucket of each distinct word."""
    words = split_words(pc.ascii_lower(texts))
    suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words.distinct, -2))
    suffix_buckets = (
        hash_words(suffixes.dictionary) % np.uint64(n_suffix_buckets)
    ).astype(np.int64)
    return (
        words,
        hash_words(words.distinct).view(np.int64),
        suffix_buckets[suffixes.indices.to_numpy()],
    )


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from word ``hashes`` and suffix buckets to token ids, assigned in descending order of frequency.

    Out-of-vocabulary (OOV) words share their suffix bucket's token, so ``spelling_costs`` penalises them by the log of
    the bucket's OOV word count. Without this penalty, a nonsense word would be as likely as its whole bucket.
    """

    hashes: np.ndarray
    word_ids: np.ndarray
    ending_ids: np.ndarray
    counts: np.ndarray
    spelling_costs: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with the token id of each word, and the offsets of the texts in that array."""
        words, hashes, suffix_buckets = _extract_word_features(
            texts, len(self.ending_ids)
        )
        vocab_indices = (
            pc.index_in(hashes, value_set=pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        token_ids = self.ending_ids[suffix_buckets]
        token_ids[vocab_indices >= 0] = self.word_ids[vocab_indices[vocab_indices >= 0]]
        return token_ids[words.codes], words.offsets


@dataclass(frozen=True)
class MaskedLanguageModel:
    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def _select_top_words(word_counts: DataFrame, n_words: int) -> DataFrame:
    """Return the top ``n_words`` words, prefiltered by a histogram cutoff so partitions don't each send their top N."""
    count_bucket = floor(log2("uses") * _LEVELS_PER_DOUBLING)
    min_bucket, cumulative_size = 0, 0
    for min_bucket, bucket_size in sorted(
        word_counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        cumulative_size += bucket_size
        if cumulative_size >= n_words:
            break
    return (
        word_counts.filter(count_bucket >= min_bucket)
        .orderBy(desc("uses"), "word")
        .limit(n_words)
    )


def _build_vocabulary(texts: DataFrame, settings: TrainingSettings) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            words, hashes, suffix_buckets = _extract_word_features(
                chunk, settings.n_endings
            )
            yield pa.record_batch(
                {
                    "word": hashes,
                    "ending": suffix_buckets,
                    "uses": np.bincount(words.codes),
                }
            )

    total_count = F.sum("uses").alias("uses")
    partial_counts = texts.mapInArrow(count_words, "word long, ending long, uses long")
    word_counts = finish_step(partial_counts.groupBy("word", "ending").agg(total_count))
    top_words = _select_top_words(word_counts, settings.n_words).toArrow()
    suffix_counts = (
        word_counts.groupBy("ending")
        .agg(total_count, count("*").alias("words"))
        .toArrow()
    )

    def aggregate_by_suffix(table: pa.Table, column: str | None) -> np.ndarray:
        return np.bincount(
            table["ending"].to_numpy(),
            table[column].to_numpy() if column else None,
            settings.n_endings,
        )

    oov_counts = aggregate_by_suffix(suffix_counts, "uses") - aggregate_by_suffix(
        top_words, "uses"
    )
    oov_distinct_counts = aggregate_by_suffix(
        suffix_counts, "words"
    ) - aggregate_by_suffix(top_words, None)
    counts = np.concatenate([top_words["uses"].to_numpy(), oov_counts])
    costs = np.concatenate([np.zeros(len(top_words)), np.log1p(oov_distinct_counts)])
    order = np.argsort(-counts, kind="stable")
    word_ids, suffix_ids = np.split(
        np.argsort(order).astype(np.min_scalar_type(len(order))), [len(top_words)]
    )
    return Vocabulary(
        top_words["word"].to_numpy(), word_ids, suffix_ids, counts[order], costs[order]
    )


def _train_replicas(
    texts: DataFrame,
    model: MaskedLanguageModel,
    settings: TrainingSettings,
    sync_round: int,
) -> DataFrame:
    """Train one replica per partition and return its parameters in blocks, with its number of ``examples``."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([settings.seed, sync_round, partition_id])
        optimizer, n_examples = Adagrad(model.parameters, settings.learning_rate), 0
        for chunk in _iter_text_chunks(batches):
            padded, positions = model.network.pad(*model.vocabulary.encode(chunk))
            masked_positions = rng.permutation(
                positions[rng.random(len(positions)) < settings.mask_share]
            )
            n_examples += len(masked_positions)
            for minibatch in filter(
                len, np.array_split(masked_positions, _STEPS_PER_CHUNK)
            ):
                sorted_minibatch = minibatch[np.argsort(padded[minibatch])]
                model.network.add_gradient(
                    optimizer.parameters, padded, sorted_minibatch, optimizer.gradient
                )
                optimizer.step()
        if n_examples:
            blocks = enumerate(np.array_split(optimizer.parameters, _BLOCKS))
            rows = [
                {
                    "copy": partition_id,
                    "block": i,
                    "examples": n_examples,
                    "values": block.tobytes(),
                }
                for i, block in blocks
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return texts.mapInArrow(
        train_partition, "copy long, block long, examples long, values binary"
    )


def _average_block(copies: pa.Table) -> pa.Table:
    values = np.stack(
        [np.frombuffer(block, np.float32) for block in copies["values"].to_pylist()]
    )
    n_examples = copies["examples"].to_numpy()
    weighted_mean = (n_examples / n_examples.sum()) @ values
    averaged_block = {
        "examples": int(n_examples.sum()),
        "values": weighted_mean.astype(np.float32).tobytes(),
    }
    return pa.Table.from_pylist(
        [copies.select(["copy", "block"]).slice(0, 1).to_pylist()[0] | averaged_block]
    )


def _average_replicas(copies: DataFrame) -> np.ndarray:
    """Average the replicas, weighted by example count, in a two-level tree aggregation. Empty if there are none."""
    for parent in (floor(col("copy") / _FAN_IN), lit(0).cast("long")):
        copies = (
            copies.withColumn("copy", parent)
            .groupBy("copy", "block")
            .applyInArrow(_average_block, copies.schema)
        )
    blocks = sorted(copies.select("block", "values").collect())
    return np.frombuffer(b"".join(values for _, values in blocks), np.float32)


def fit_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedLanguageModel:
    """Train a model on the ``text`` of all rows. Rows are not deduplicated, and null and empty texts are ignored.

    Only the vocabulary and the averaged parameters are collected to the driver, and ``settings`` bounds both sizes.
    Frequency ties in the vocabulary are broken by word hash. Input with no words returns an untrained model.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = _build_vocabulary(docs.select(valid_utf8_text()), settings)
    network = WindowNetwork(len(vocabulary.counts), settings.radius)
    model = MaskedLanguageModel(
        vocabulary,
        network,
        network.initial_parameters(vocabulary.counts, settings.seed),
    )
    shard = pmod(xxhash64("doc_id", "text"), lit(settings.syncs_per_epoch))
    for sync_round in range(settings.epochs * settings.syncs_per_epoch):
        texts = docs.filter(shard == sync_round % settings.syncs_per_epoch).select(
            valid_utf8_text()
        )
        averaged_parameters = _average_replicas(
            _train_replicas(texts, model, settings, sync_round)
        )
        if len(averaged_parameters):
            model = replace(model, parameters=averaged_parameters)
    return model


def _score_chunk(texts: pa.Array, model: MaskedLanguageModel) -> pa.Array:
    tokens, offsets = model.vocabulary.encode(texts)
    padded, positions = model.network.pad(tokens, offsets)
    scores = -model.vocabulary.spelling_costs[tokens]
    sorted_indices = np.argsort(tokens, kind="stable")
    for start in range(0, len(tokens), _TOKENS_PER_CALL):
        batch_indices = sorted_indices[start : start + _TOKENS_PER_CALL]
        scores[batch_indices] += model.network.log_probabilities(
            model.parameters, padded, positions[batch_indices]
        )
    lengths = np.diff(offsets)
    log_likelihoods = np.bincount(
        np.repeat(np.arange(len(texts)), lengths), scores, len(texts)
    )
    return pa.StructArray.from_arrays([lengths, log_likelihoods], _SCORE_TYPE.names)


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, pseudo ``log_likelihood`` (natural log) and ``pseudo_perplexity``.

    Every word is scored with no truncation, and identical texts get the same score up to rounding. Null and empty texts
    have no tokens, a log-likelihood of 0 and a null perplexity. There is one output row per input row, even for null
    or duplicate ids. Empty input returns no rows, and other columns are ignored.
    """
    score = map_text_chunks(lambda texts: _score_chunk(texts, model), _SCORE_TYPE)
    return (
        docs.select("doc_id", score.alias("score"))
        .select("doc_id", "score.*")
        .withColumn(
            "pseudo_perplexity",
            exp(try_divide(-col("log_likelihood"), col("n_tokens"))),
        )
    )
