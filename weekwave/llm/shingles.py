"""Build word shingle sets and compare them within a single task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekwave.llm.batches import (
    gather_slices,
    hash_words,
    lengths_to_offsets,
    split_words,
)

# Each global ordering uses one bit of a shingle's one-byte prefix bitmask.
MAX_ORDERS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit values."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.distinct)[words.codes]
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(_mix_hashes(ngram_hashes[-1][:-1]) + word_hashes[offset:])
    for start, stop in pairwise(words.offsets.tolist()):
        length = max(1, min(shingle_size, stop - start))
        sorted_hashes = np.sort(
            ngram_hashes[length - 1][start : stop - length + 1].view(np.int64)
        )
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def min_overlap(size: int, percent: int) -> int:
    """Return the minimum overlap a set of ``size`` shingles needs to reach ``percent`` Jaccard similarity."""
    return -(-size * percent // 100)


def mark_prefixes(
    shingles: np.ndarray, commonness: np.ndarray, percent: int, n_orders: int
) -> np.ndarray:
    """Return a one-byte bitmask per shingle, with bit k set if it is in the set's prefix under global ordering k.

    Each ordering sorts by ascending frequency (``commonness``) and breaks the many ties with a different hash. Prefix
    filtering is safe under any global ordering: the first shingle shared by two similar sets is in both prefixes.
    """
    prefix_length = len(shingles) - min_overlap(len(shingles), percent) + 1
    marks = np.zeros(len(shingles), np.uint8)
    tiebreakers = shingles.view(np.uint64)
    for order in range(n_orders):
        tiebreakers = _mix_hashes(tiebreakers)
        marks[np.lexsort((tiebreakers, commonness))[:prefix_length]] |= 1 << order
    return marks


def first_prefix(
    shingles: np.ndarray, commonness: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    """Return the shingles flagged by ``mark_prefixes`` for the first global ordering, sorted by that ordering."""
    indices = np.flatnonzero(marks & 1)
    prefix = shingles[indices]
    return prefix[
        np.lexsort((_mix_hashes(prefix.view(np.uint64)), commonness[indices]))
    ]


def _find_overlapping_sets(
    rows: np.ndarray, shingles: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return a boolean matrix of set pairs that share a shingle, using a bitmap index. ``rows`` must be ascending."""
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    bitmap_index = np.zeros((len(unique_shingles), -(-n_rows // 8)), np.uint8)
    np.bitwise_or.at(bitmap_index, (codes, rows // 8), (1 << rows % 8).astype(np.uint8))
    overlap_bitmaps = np.bitwise_or.reduceat(
        bitmap_index[codes], np.searchsorted(rows, np.arange(n_rows))
    )
    return np.unpackbits(
        overlap_bitmaps, axis=1, count=n_rows, bitorder="little"
    ).astype(bool)


class Tile:
    """A bounded block of sets, with ``shingles`` and ``marks`` columns, for pairwise comparison.

    ``candidates`` flags the pairs that pass both the size filter and the prefix filter (a shared prefix shingle
    under every ordering). Only candidate pairs are verified.
    """

    def __init__(self, sets: pa.Table, percent: int, n_orders: int):
        self._percent = percent
        self.sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.sizes)
        encoded = pc.dictionary_encode(
            pc.list_flatten(sets["shingles"]).combine_chunks()
        )
        self._codes = encoded.indices.to_numpy()
        self._is_held = np.zeros(len(encoded.dictionary), bool)

        marks = np.frombuffer(b"".join(sets["marks"].to_pylist()), np.uint8)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        size_mask = 100 * self.sizes[:, None] >= percent * self.sizes
        self.candidates = size_mask & size_mask.T
        for order in range(n_orders):
            prefix_indices = np.flatnonzero(marks & (1 << order))
            self.candidates &= _find_overlapping_sets(
                rows[prefix_indices], self._codes[prefix_indices], len(sets)
            )

    def similar_to(
        self, row: int, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of later rows in ``row_mask`` that are similar to ``row``."""
        candidate_rows = (
            row + 1 + np.flatnonzero((self.candidates[row] & row_mask)[row + 1 :])
        )
        if not len(candidate_rows):
            return candidate_rows, np.empty(0)
        query_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self.sizes[candidate_rows]
        self._is_held[query_codes] = True
        is_shared = self._is_held[
            gather_slices(self._codes, self._offsets[candidate_rows], sizes)
        ]
        self._is_held[query_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(query_codes) + sizes - overlap
        is_similar = 100 * overlap >= self._percent * union
        return candidate_rows[is_similar], (overlap / union)[is_similar]
