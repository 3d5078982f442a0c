"""Tokenize a block of texts into words, represented as byte ranges, strings or 64-bit fingerprints."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from citeloom.llm.blocks import (
    SEPARATOR,
    TextBlock,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
)


def _build_translation_table(gap: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes matching the regex ``gap`` to the separator."""
    return re.sub(gap, bytes([SEPARATOR]), bytes(range(256)).lower())


NON_SPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def read_uint64(data: bytes, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Read ``sizes`` bytes (at most eight) at each offset in ``starts`` as a little-endian unsigned integer."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text ``i`` covers the word indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, translation_table: bytes) -> "Words":
        """Tokenize with ``NON_SPACE_TABLE`` or ``ALPHANUMERIC_TABLE``. Both lowercase A-Z and keep non-ASCII bytes in words."""
        data = block.data.translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SEPARATOR, prepend=False)
        )
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, block.offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data.translate(None, bytes([SEPARATOR])),
            sizes_to_offsets(self.lengths),
        )

    def fingerprints(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, each salted with its distance from the word's end."""
        hashes = self._piece_hashes(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), extra_chunk_counts
        )
        np.add.at(
            hashes,
            word_indices,
            self._piece_hashes(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def spaced(self, values: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word ``values`` with ``gap`` zeros after each text, and return the padded array and its text offsets."""
        offsets = self.offsets + gap * np.arange(len(self.offsets))
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], self.counts)] = values
        return padded, offsets

    def _piece_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            read_uint64(self.data, starts, remaining_bytes)
            + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )
