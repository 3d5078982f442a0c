"""Column functions for computing shingle sets and MinHash signatures."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.llm.blocks import TextBlock, make_block_udf
from citeloom.llm.words import GOLDEN_GAMMA, NON_SPACE_TABLE, Words, mix64

# Signatures store the low 16 bits of each MinHash value.
_MINHASH_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 512
_ALLOWED_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. Shingles are compared by 64-bit fingerprints. With the defaults, the probability that a pair
    shares no LSH band is 5e-6 at the threshold and 5e-8 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    def sketch(self, text_col: str) -> Column:
        """Return a struct of the shingle set's ``size``, exact-match ``digest`` and MinHash ``signature``."""
        return make_block_udf(
            self._sketches, "size LONG, digest BINARY, signature BINARY"
        )(text_col)

    def shingles(self, text_col: str) -> Column:
        """Return the distinct shingle fingerprints of a text."""

        def compute_shingles(block: TextBlock) -> dict:
            return {
                "shingles": [shingles.view(np.int64) for shingles in self._sets(block)]
            }

        return make_block_udf(compute_shingles, "shingles ARRAY<LONG>")(text_col)[
            "shingles"
        ]

    def buckets(self, signature_col: str) -> Column:
        """Return an LSH bucket key for each band of a signature."""
        band_bytes = self.band_rows * _MINHASH_DTYPE.itemsize
        bands = (
            F.substring(signature_col, band * band_bytes + 1, band_bytes)
            for band in range(self.bands)
        )
        return F.array(
            *(
                F.xxhash64(F.lit(band_index), band)
                for band_index, band in enumerate(bands)
            )
        )

    def signatures_agree(self, left_col: str, right_col: str) -> Column:
        """Check whether the estimated similarity is at most five standard deviations below the threshold."""
        threshold = self.percent / 100
        min_matches = self.hashes * threshold - _ALLOWED_DEVIATIONS * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )

        def compare_signatures(*batches: pa.Array) -> pa.Array:
            left, right = (
                np.frombuffer(b"".join(batch.to_pylist()), _MINHASH_DTYPE)
                for batch in batches
            )
            return pa.array(
                (left == right).reshape(-1, self.hashes).sum(axis=1) >= min_matches
            )

        return F.arrow_udf(compare_signatures, "boolean")(left_col, right_col)

    def texts_link(self, left_col: str, right_col: str) -> Column:
        """Check whether the Jaccard similarity of two texts' full shingle sets meets the threshold."""

        def compare_texts(left: TextBlock, right: TextBlock) -> dict:
            return {
                "linked": list(map(self._link, self._sets(left), self._sets(right)))
            }

        return make_block_udf(compare_texts, "linked BOOLEAN")(left_col, right_col)[
            "linked"
        ]

    def _link(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _sets(self, block: TextBlock) -> Iterator[np.ndarray]:
        """Yield each text's sorted shingle set. Non-empty texts with too few words are zero-padded to one shingle."""
        words = Words.of(block, NON_SPACE_TABLE)
        hashes, offsets = words.spaced(words.fingerprints(), gap=self.shingle_words)
        shingles = np.zeros(len(hashes) - self.shingle_words, np.uint64)
        for word_index in range(self.shingle_words):
            shingles *= GOLDEN_GAMMA
            shingles += hashes[word_index : word_index + len(shingles)]
        shingles = mix64(shingles)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        for start, count in zip(offsets.tolist(), counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )

    def _sketches(self, block: TextBlock) -> dict:
        """Compute each text's sketch. Each MinHash value uses its own ``(a * x + b) mod 2**32`` with an odd ``a``."""
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.hashes), dtype=np.uint32
        )
        multipliers |= 1
        sketches = {"size": [], "digest": [], "signature": []}
        for shingles in self._sets(block):
            keys = shingles.astype(np.uint32)
            min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = np.multiply.outer(
                    multipliers, keys[start : start + _SHINGLE_BATCH_SIZE]
                )
                hashed += offsets[:, None]
                np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
            sketches["size"].append(len(shingles))
            sketches["digest"].append(hashlib.sha256(shingles).digest()[:16])
            sketches["signature"].append(min_hashes.astype(_MINHASH_DTYPE).tobytes())
        return sketches
