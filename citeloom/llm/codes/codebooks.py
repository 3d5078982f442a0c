"""Product quantization codebooks, and vector encoding and decoding."""

import hashlib
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.llm.codes.trie import PartTrie, deduplicate_subvectors
from citeloom.llm.columns import with_struct_fields
from citeloom.llm.model_files import load_model, save_model
from citeloom.llm.vectors import make_matrix_udf

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class CodeParams:
    """Product quantization parameters.

    Attributes:
        parts: Number of contiguous subvectors per vector, each with its own codebook. Vectors are
            zero-padded at the end if their dimension is not divisible by this number.
        entries: Number of centroids per codebook. At most 256, so each subvector's code fits in a byte.
        rounds: Maximum number of k-means iterations.
        steps: Fixed-point scale factor. A component ``x`` is quantized to ``floor(steps * x)``.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    steps: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256 or self.parts < 1:
            raise InputError(
                "Codes need at least one part, and codebooks of 1 to 256 entries."
            )

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize vectors to integers and split them into shape ``(parts, num_vectors, subvector_dim)``.

        Raises:
            InputError: If a component is large enough that squared distances could overflow a long.
        """
        subvector_dim = math.ceil(vectors.shape[1] / self.parts)
        quantized = np.zeros((len(vectors), self.parts * subvector_dim))
        np.floor(
            vectors.astype(np.float64) * self.steps,
            out=quantized[:, : vectors.shape[1]],
        )
        if np.abs(quantized).max() > math.isqrt(_MAX_LONG // (4 * quantized.shape[1])):
            raise InputError(
                "A component is too large for exact distances. Scale the vectors or take fewer steps."
            )
        return (
            quantized.astype(np.int64)
            .reshape(len(vectors), self.parts, subvector_dim)
            .swapaxes(0, 1)
        )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) of shape ``(parts, num_centroids, subvector_dim)`` and their parameters."""

    entries: np.ndarray
    params: CodeParams = CodeParams()

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components. Codes are valid only for the same digest."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory. They are required to decode stored codes."""
        save_model(spark, path, asdict(self.params), entries=self.entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by :meth:`save`."""
        params, arrays = load_model(spark, path)
        return cls(arrays["entries"], CodeParams(**params))


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one nearest-centroid index byte per subvector) and quantization ``error``.

    The error is the sum of the subvectors' squared distances, in quantized units. Ties go to the lower index.
    ``df`` must come from :func:`citeloom.llm.vectors.filter_valid_vectors`. No shuffle is required.
    """

    def assign_centroids(vectors: np.ndarray) -> dict:
        indices = []
        error = np.zeros(len(vectors), np.int64)
        for subvectors, centroids in zip(
            codebooks.params.cut(vectors), codebooks.entries, strict=True
        ):
            distinct, leaf_indices = deduplicate_subvectors(subvectors)
            nearest, distances = PartTrie.of(distinct).nearest(centroids)
            indices.append(nearest[leaf_indices])
            error += distances[leaf_indices]
        return {"code": np.stack(indices, axis=1), "error": error}

    assigned = with_struct_fields(
        df, make_matrix_udf(assign_centroids, "code ARRAY<INT>, error LONG")(vector)
    )
    hex_bytes = (
        F.lpad(F.hex(F.col("code")[subspace]), 2, "0")
        for subspace in range(codebooks.params.parts)
    )
    return assigned.withColumn("code", F.unhex(F.concat(*hex_bytes)))


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, code: str = "code"
) -> DataFrame:
    """Add ``decoded``, the code's centroids concatenated and scaled to the original units. Null codes give null."""
    codebook_literals = (
        F.lit((centroids / codebooks.params.steps).tolist())
        for centroids in codebooks.entries
    )
    subvectors = (
        F.get(
            codebook.cast("array<array<double>>"),
            F.conv(F.hex(F.substring(code, byte_pos, 1)), 16, 10).cast("int"),
        )
        for byte_pos, codebook in enumerate(codebook_literals, start=1)
    )
    return df.withColumn("decoded", F.concat(*subvectors))
