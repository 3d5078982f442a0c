"""Input features for the network: words, their character n-grams, and sliding windows of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.blocks import TextBlock, sizes_to_offsets, concat_ranges
from citeloom.llm.words import (
    ALPHANUMERIC_TABLE,
    NON_SPACE_TABLE,
    Words,
    read_uint64,
    mix64,
)

GRAM_BYTES = 5
# Small enough to pack a hash and a text's index within its block into 63 bits.
HASH_BITS = 42


@dataclass(frozen=True)
class Spelled:
    """Texts dictionary-encoded as word IDs (``numbers``), with hashes for each distinct word and its n-grams.

    Text ``i`` is ``numbers[offsets[i]:offsets[i + 1]]``. Word ``w`` has the hash ``words[w]``, and its n-grams,
    which include start and end markers, are ``grams[gram_offsets[w]:gram_offsets[w + 1]]``. The last word is
    the empty string, used to pad windows.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "Spelled":
        """Split texts into alphanumeric words and encode them."""
        words = Words.of(block, ALPHANUMERIC_TABLE)
        encoded = words.strings().dictionary_encode()
        vocabulary = pa.concat_arrays(
            [encoded.dictionary, pa.array([b""], pa.large_binary())]
        )
        prefixed = Words.of(
            TextBlock.of(pc.binary_replace_slice(vocabulary, 0, 0, "^")),
            NON_SPACE_TABLE,
        )
        word_lengths = prefixed.lengths + 1
        ngram_counts = np.maximum(word_lengths - GRAM_BYTES + 1, 1)
        ngram_lengths = np.repeat(np.minimum(word_lengths, GRAM_BYTES), ngram_counts)
        ngram_hashes = mix64(
            read_uint64(
                prefixed.data,
                concat_ranges(prefixed.starts, ngram_counts),
                ngram_lengths,
            )
        )
        hashes = (
            (values >> (64 - HASH_BITS)).view(np.int64)
            for values in (prefixed.fingerprints(), ngram_hashes)
        )
        return cls(
            encoded.indices.to_numpy(),
            words.offsets,
            *hashes,
            sizes_to_offsets(ngram_counts)
        )

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of word IDs with one window per column, and the offsets of each text's windows.

        Windows start every ``stride`` words until they cover the text. A text without words gets one empty window.
        """
        counts = 1 + np.maximum(0, -((size - np.diff(self.offsets)) // stride))
        starts = np.repeat(self.offsets[:-1], counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = starts + np.arange(size)[:, None]
        positions[positions >= np.repeat(self.offsets[1:], counts)] = len(self.numbers)
        return np.append(self.numbers, len(self.words) - 1)[
            positions
        ], sizes_to_offsets(counts)
