"""Vectorized byte-level pre-tokenization of a text block.

A pre-token is an English contraction; a run of letters, digits or other symbols, including its leading
space; or a run of whitespace, whose last character is split off if anything else follows.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import PreTokenizer

from citeloom.llm.blocks import SEPARATOR

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _WHITE, _BREAK = range(6)
_REPRESENTATIVE_CHARS = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SEPARATOR_CODE = ord(bytes([SEPARATOR]).decode(errors="surrogateescape"))


class Splitter:
    """Finds pre-token boundaries.

    Each new character is classified once by the tokenizer itself, so that both use the same Unicode version.
    """

    def __init__(self, pre_tokenizer: PreTokenizer):
        self.pre_tokenizer = pre_tokenizer
        self.kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self.kinds[_SEPARATOR_CODE] = _BREAK

    def offsets(self, data: bytes) -> np.ndarray:
        """Return the byte offset of each pre-token, plus the end offset. Each separator is its own pre-token."""
        codepoints = np.frombuffer(
            data.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"),
            "<u4",
        )
        classes = self._kinds(codepoints)
        is_non_space = classes[1:] < _WHITE
        is_start = np.ones(len(codepoints), bool)
        is_start[1:] = (classes[1:] != classes[:-1]) & ~(
            is_non_space & (codepoints[:-1] == ord(" "))
        ) | (classes[1:] == _BREAK)
        is_start[:-1] |= is_non_space & (classes[:-1] == _WHITE)
        apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codepoints[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        is_start_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        is_start_byte[is_start_byte.copy()] = is_start
        return np.append(np.flatnonzero(is_start_byte), len(data))

    def _kinds(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self.kinds[codepoints]
        if classes.all():
            return classes
        for codepoint in np.flatnonzero(np.bincount(codepoints[classes == _UNKNOWN])):
            matches = (
                char_class
                for char_class, char in _REPRESENTATIVE_CHARS.items()
                if self._is_one_piece(char + chr(codepoint))
            )
            self.kinds[codepoint] = next(matches, _WHITE)
        return self.kinds[codepoints]

    def _is_one_piece(self, text: str) -> bool:
        return len(self.pre_tokenizer.pre_tokenize_str(text)) == 1
