"""Text encoding using a vocabulary file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weekwave.llm.batches import (
    gather_slices,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_MEMO_BYTES = 40 << 20
_TEXTS_PER_CALL = 256
_PROBE = " It's  3.14,\tisn't it?\r\n\nNew York \x0b\x0c café "


class TextEncoder:
    """Encodes texts to the tokenizer's native ids, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's encoding is the concatenation of its word encodings. In that case
    each distinct word is encoded once and cached, which is several times faster. The cache is cleared when it exceeds
    ``_MEMO_BYTES``.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        full_text_ids, per_word_ids = (
            self._tokenize(pa.array(parts))[0] for parts in ([_PROBE], _PROBE.split())
        )
        self._encodes_by_word = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, where text ``i`` is encoded as ``ids[offsets[i] : offsets[i + 1]]``."""
        if not self._encodes_by_word:
            ids, lengths = self._tokenize(texts)
            return ids, lengths_to_offsets(lengths)
        words = split_words(texts)
        cache_indices = self._memorise(words.distinct.cast(pa.string()))
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        starts = starts[words.codes]
        lengths = lengths[words.codes]
        return (
            gather_slices(self._ids, starts, lengths),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), array("q")
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, self._id_type), np.array(lengths, np.int64)

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids, self._offsets = np.empty(0, self._id_type), np.zeros(1, np.int32)

    def _memorise(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        ids, lengths = self._tokenize(new_words)
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(lengths, dtype=np.int32)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TextEncoder]:
    """Return an encoder getter for use in tasks. The vocabulary is broadcast, so executors do not need the file.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return cache_per_worker(
        spark, TextEncoder, tokenizer_path.read_text(encoding="utf-8")
    )
