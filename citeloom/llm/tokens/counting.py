"""Token counting with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to one token, because the merge order may segment it differently.
Each entry is therefore tokenized once up front. Pre-tokens that match a verified entry count as one token,
and the rest are deduplicated before being tokenized.
"""

from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from citeloom.llm.blocks import SEPARATOR, TextBlock, make_block_udf, to_binary_array
from citeloom.llm.columns import with_struct_fields
from citeloom.llm.tokens.schemes import (
    ByteLevelScheme,
    TokenizerScheme,
    SentencePieceScheme,
)

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

_BLOCK_BYTES = 2 << 20
_MERGE_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer, its ``scheme``, and the byte strings that it encodes as exactly one token."""

    tokenizer: "Tokenizer | SentencePieceProcessor"
    scheme: TokenizerScheme
    whole_tokens: pa.Array

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level ``tokenizer.json`` or a SentencePiece ``.model``. Only the driver needs the file."""
        if not path.endswith(".model"):
            return cls.prove(Tokenizer.from_file(path))
        # Import lazily, since only .model files require sentencepiece.
        from sentencepiece import SentencePieceProcessor

        return cls.prove(SentencePieceProcessor(model_file=path))

    @classmethod
    def prove(cls, tokenizer: "Tokenizer | SentencePieceProcessor") -> "Vocabulary":
        """Build a vocabulary by tokenizing each entry's bytes and keeping those that yield a single token.

        Raises:
            InputError: If exact counts are not supported for this tokenizer.
        """
        scheme = (
            ByteLevelScheme(tokenizer)
            if isinstance(tokenizer, Tokenizer)
            else SentencePieceScheme(tokenizer)
        )
        whole_tokens = [
            entry for entry in scheme.entries() if scheme.merged_length(entry) == 1
        ]
        return cls(tokenizer, scheme, pa.array(whole_tokens, pa.large_binary()))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``n_whole`` (the number of tokens that needed no merging).

    No BOS or EOS token is added, special tokens in the text follow the tokenizer library's defaults, and texts
    are not truncated. All three counts are 0 for null or empty text. Returns one row per input row, including
    duplicates, so empty input produces empty output. Other columns are preserved unless an output column has
    the same name. Runs as a single scan with no shuffle.
    """
    count_udf = make_block_udf(
        _TokenCounter(vocabulary).count,
        "n_bytes LONG, n_tokens LONG, n_whole LONG",
        _BLOCK_BYTES,
    )
    return with_struct_fields(docs, count_udf(text))


class _MergeCache(dict):
    """A cache of token counts by pre-token, computed on first access."""

    def __init__(self, scheme: TokenizerScheme):
        super().__init__()
        self.scheme = scheme

    def __missing__(self, pretoken: bytes) -> int:
        count = self[pretoken] = self.scheme.merged_length(pretoken)
        return count


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.whole = pa.concat_arrays(
            [vocabulary.whole_tokens, pa.array([bytes([SEPARATOR])], pa.large_binary())]
        )
        self.scheme = vocabulary.scheme
        self.merges = _MergeCache(vocabulary.scheme)

    def count(self, block: TextBlock) -> dict:
        preprocessed, offsets = self.scheme.split(block)
        pretokens = to_binary_array(preprocessed.data, offsets).dictionary_encode()
        is_whole = pc.is_in(pretokens.dictionary, self.whole).to_numpy(
            zero_copy_only=False
        )
        if len(self.merges) > _MERGE_CACHE_SIZE:
            self.merges.clear()
        counts = np.ones(len(is_whole), np.int64)
        counts[~is_whole] = [
            self.merges[pretoken]
            for pretoken in pretokens.dictionary.filter(~is_whole).to_numpy(False)
        ]
        pretoken_ids = pretokens.indices.to_numpy()
        text_starts = np.searchsorted(offsets, preprocessed.offsets[:-1])

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return (
                np.add.reduceat(values[pretoken_ids], text_starts, dtype=np.int64) - 1
            )

        return {
            "n_bytes": np.diff(block.offsets) - 1,
            "n_tokens": sum_by_text(counts),
            "n_whole": sum_by_text(is_whole),
        }
