"""Vectorized word splitting, hashing and shingling for a batch of texts, with no per-word Python objects."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulith.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    derive_hashes,
    from_binary,
    mix64,
    concat_ranges,
    row_sums,
    to_binary,
)


def make_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NON_WHITESPACE_BYTES = ~make_byte_mask(string.whitespace)


class Words:
    """The ASCII-lowercased words in a batch of texts. A word is a maximal run of `word_bytes`.

    `starts` and `ends` are byte offsets into `data`, the concatenated texts; `bounds` holds the per-text word offsets.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE_BYTES):
        self.data, self.text_bounds = from_binary(pc.ascii_lower(texts))
        self._inside = word_bytes.take(self.data)
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._inside[1:] & self._inside[:-1]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._inside & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def with_end_marks(self) -> tuple[pa.Array, np.ndarray]:
        """Return the words as an Arrow binary array with an empty sentinel after each text, plus per-text offsets."""
        sizes = np.insert(self.ends - self.starts, self.bounds[1:], 0)
        return to_binary(
            self.data[self._inside], sizes_to_offsets(sizes)
        ), self.bounds + np.arange(len(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        block_counts = (sizes + 7) >> 3
        block_offsets = concat_ranges(0, block_counts) << 3
        remaining_bytes = np.repeat(sizes, block_counts) - block_offsets
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
        blocks = (
            block_view[np.repeat(self.starts, block_counts) + block_offsets]
            << excess_bits
        )
        return row_sums(
            derive_hashes(mix64(blocks), remaining_bytes),
            sizes_to_offsets(block_counts),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each `width`-word shingle, plus per-text offsets. A shorter text yields one shingle."""
        word_counts = np.diff(self.bounds)
        padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for position in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[position : position + len(rolling_hashes)]
        shingle_counts = np.diff(padded_offsets) - width + 1
        return mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ), sizes_to_offsets(shingle_counts)
