"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from weekwave.llm.columns import text_or_empty
from weekwave.models.per_series import register_package_by_value

CHUNK_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch. Text ``i`` has words ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def valid_utf8_text() -> Column:
    """Sanitise ``text`` for Python: null becomes an empty string and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(text_or_empty()).alias("text")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the slices of ``values`` defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return values[indices]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package with each task and limit the Arrow batch size unless the session already sets one."""
    register_package_by_value()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain each operator's peak allocation."""
    pa.default_memory_pool().release_unused()
    # The system allocator lets Arrow and NumPy reuse each other's freed blocks, and one call releases both.
    pa.set_memory_pool(pa.system_memory_pool())


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield similarly sized slices covering ``texts``, each up to roughly ``max_bytes``, without splitting a text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
    )
    for start, stop in pairwise(
        sorted({*np.searchsorted(offsets, target_offsets).tolist(), len(texts)})
    ):
        _release_memory()
        yield slice(start, stop)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(from_arrow_type(return_type))
    def from_text(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk_slice]).cast(return_type)
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    prepare_workers(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return from_text.asNondeterministic()(valid_utf8_text())


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def split_words(texts: pa.Array) -> WordBatch:
    """Split on ASCII whitespace and dictionary-encode the words so each distinct word is processed only once."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    encoded = pc.dictionary_encode(tokens.values.filter(is_word))
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
