"""Charikar's SimHash: each bit of a text's fingerprint is the majority vote of its shingles' hashes."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from citeloom.llm.blocks import (
    SEPARATOR,
    TextBlock,
    make_block_udf,
    sizes_to_offsets,
    concat_ranges,
)
from citeloom.llm.words import NON_SPACE_TABLE, Words

FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Words are runs of non-space characters, with A-Z lowercased. Each shingle occurrence contributes the XXH64
    of its space-joined words, and tied bits resolve to 0. Text with fewer than ``shingle_words`` words is
    treated as one shingle. Returns 0 for null text or text without words.
    """
    return make_block_udf(
        partial(_compute_fingerprints, shingle_words, seed), "bits LONG"
    )(text)["bits"]


def _compute_fingerprints(shingle_words: int, seed: int, block: TextBlock) -> dict:
    words = Words.of(block, NON_SPACE_TABLE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_indices = np.repeat(np.arange(len(block)), shingle_counts)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    joined = _join_words(words)
    word_starts = sizes_to_offsets(words.lengths + 1)
    bit_counts = np.zeros((len(block), FINGERPRINT_BITS), np.int64)
    for start in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        batch_rows, batch_starts = (
            column[start : start + _SHINGLE_BATCH_SIZE]
            for column in (row_indices, shingle_starts)
        )
        ends = (
            word_starts[
                np.minimum(batch_starts + shingle_words, words.offsets[batch_rows + 1])
            ]
            - 1
        )
        shingles = map(
            joined.__getitem__,
            map(slice, word_starts[batch_starts].tolist(), ends.tolist()),
        )
        _accumulate_bit_counts(
            np.fromiter(
                map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(batch_rows)
            ),
            batch_rows,
            bit_counts,
        )
    return {
        "bits": np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    }


def _join_words(words: Words) -> bytes:
    """Concatenate the words with one space after each, so every shingle is a contiguous slice."""
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != SEPARATOR
    keep_mask[words.starts + words.lengths] = True
    return data[keep_mask].tobytes().replace(bytes([SEPARATOR]), b" ")


def _accumulate_bit_counts(
    hashes: np.ndarray, row_indices: np.ndarray, bit_counts: np.ndarray
) -> None:
    """Add each hash's set bits to its row of ``bit_counts`` in place. ``row_indices`` must be sorted ascending."""
    row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
    for bit in range(FINGERPRINT_BITS):
        bit_counts[row_indices[row_starts], bit] += np.add.reduceat(
            (hashes.view(np.int64) >> bit) & 1, row_starts
        )
