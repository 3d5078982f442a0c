"""Tokenizer adapters that expose vocabulary entries, pre-tokenization and token counts per pre-token."""

import codecs
from typing import TYPE_CHECKING, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from citeloom.errors import InputError
from citeloom.llm.blocks import SEPARATOR, TextBlock, to_binary_array
from citeloom.llm.tokens.pretokens import Splitter

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100 up.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenizerScheme(Protocol):
    """Interface for tokenizers whose tokens never cross pre-token boundaries."""

    def entries(self) -> list[bytes]:
        """Return the vocabulary entries that can match a full pre-token."""

    def split(self, block: TextBlock) -> tuple[TextBlock, np.ndarray]:
        """Return the preprocessed texts and their pre-token offsets. Each separator is its own pre-token."""

    def merged_length(self, pretoken: bytes) -> int:
        """Return the number of tokens that a pre-token encodes to."""


class ByteLevelScheme:
    """Byte-level BPE with standard pre-tokenization. Each special token in the text counts as one token."""

    def __init__(self, tokenizer: Tokenizer):
        model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not isinstance(model, models.BPE) or not isinstance(
            pre_tokenizer, pre_tokenizers.ByteLevel
        ):
            raise InputError(
                "Only byte-level BPE tokenizers and SentencePiece models are supported."
            )
        if (
            tokenizer.normalizer
            or model.dropout
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise InputError(
                "The tokenizer must use the standard split, without normalizer, dropout or prefix space."
            )
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise InputError("Special tokens must not depend on the text around them.")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self.specials = "|".join(
            "".join(f"\\x{byte:02x}" for byte in text.encode())
            for text in longest_first
        )
        self.model = model
        self.splitter = Splitter(pre_tokenizer)

    def entries(self) -> list[bytes]:
        unicode_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
        encoded_entries = sorted(
            filter(set(_BYTE_TO_UNICODE).issuperset, Tokenizer(self.model).get_vocab())
        )
        return [bytes(map(unicode_to_byte.get, entry)) for entry in encoded_entries]

    def split(self, block: TextBlock) -> tuple[TextBlock, np.ndarray]:
        """Replace special tokens with separators and pre-tokenize. Both count as one token and force a boundary."""
        if self.specials:
            texts = pc.binary_slice(to_binary_array(block.data, block.offsets), 0, -1)
            block = TextBlock.of(
                pc.replace_substring_regex(texts, self.specials, bytes([SEPARATOR]))
            )
        return block, self.splitter.offsets(block.data)

    def merged_length(self, pretoken: bytes) -> int:
        return len(
            self.model.tokenize(
                codecs.charmap_decode(pretoken, "strict", _BYTE_TO_UNICODE)[0]
            )
        )


class SentencePieceScheme:
    """A SentencePiece model. Control symbols in the input are treated as ordinary text.

    The model applies merges to the entire text. However, if no entry has a space after a non-space character,
    merges never cross word boundaries, so each word and its leading spaces can be treated as a pre-token.
    """

    def __init__(self, processor: "SentencePieceProcessor"):
        self.processor = processor
        pieces = self._pieces()
        if _SPACE_MARKER not in pieces or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        ):
            raise InputError(
                "The model's pieces must not reach from one word into the next."
            )
        if processor.normalize("a") != f"{_SPACE_MARKER}a":
            raise InputError("The model must put a space before each text.")

    def entries(self) -> list[bytes]:
        return sorted(
            piece.encode()
            for piece in self._pieces()
            if piece.startswith(_SPACE_MARKER)
        )

    def split(self, block: TextBlock) -> tuple[TextBlock, np.ndarray]:
        texts = (
            self.processor.normalize(block.text(row).decode())
            for row in range(len(block))
        )
        normalized = TextBlock.of(pa.array(texts, pa.large_string()))
        marker = _SPACE_MARKER.encode()
        data = np.frombuffer(normalized.data, np.uint8)
        is_space = np.logical_and.reduce(
            [np.roll(data, -offset) == byte for offset, byte in enumerate(marker)]
        )
        is_start = (is_space & ~np.roll(is_space, len(marker))) | (data == SEPARATOR)
        return normalized, np.append(np.flatnonzero(is_start), len(data))

    def merged_length(self, pretoken: bytes) -> int:
        """Count tokens after stripping the first space, which the model restores unless the remainder is empty."""
        return (
            len(self.processor.encode(pretoken.decode().removeprefix(_SPACE_MARKER)))
            or 1
        )

    def _pieces(self) -> list[str]:
        return self.processor.id_to_piece(list(range(len(self.processor))))
