"""Compress vectors into short codes with product quantization, using exact integer arithmetic."""

from citeloom.llm.codes.codebooks import (
    Codebooks,
    CodeParams,
    decode_vectors,
    encode_vectors,
)
from citeloom.llm.codes.training import train_codebooks

__all__ = [
    "CodeParams",
    "Codebooks",
    "decode_vectors",
    "encode_vectors",
    "train_codebooks",
]
