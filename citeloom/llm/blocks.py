"""Whole texts packed into byte blocks of bounded size, which numpy works through without a loop over rows."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from citeloom.llm.columns import text_or_empty

# The byte after each text. UTF-8 never uses it.
SEPARATOR = 0xFF
DEFAULT_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class TextBlock:
    """The UTF-8 of some texts. Text ``i`` and its separator are ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Pack an array of texts without nulls."""
        nothing, separator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", bytes([SEPARATOR]))
        )
        ended = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), nothing, separator
        )
        offsets = sizes_to_offsets(pc.binary_length(ended).to_numpy())
        return cls(ended.buffers()[2][: offsets[-1]].to_pybytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, index: int) -> bytes:
        """One text, without its separator."""
        return self.data[self.offsets[index] : self.offsets[index + 1] - 1]


def split_into_blocks(
    *columns: pa.Array, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> Iterator[list[TextBlock]]:
    """The rows of text columns in runs of ``block_bytes`` plus at most one row, as a block per column."""
    before = sizes_to_offsets(
        sum(
            pc.binary_length(texts).to_numpy().astype(np.int64) + 1 for texts in columns
        )
    )[:-1]
    firsts = np.flatnonzero(np.diff(before // block_bytes, prepend=-1))
    for start, end in pairwise([*firsts, len(before)]):
        yield [TextBlock.of(texts[start:end]) for texts in columns]


def make_block_udf(
    step: Callable[..., Mapping[str, object]],
    schema: str,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> Callable[..., Column]:
    """Turn ``step`` into a function from text columns to a struct column with ``schema``.

    ``step`` gets a block per column and returns each field's values. It sees null as the empty text and
    broken UTF-8 as U+FFFD.
    """
    struct = StructType.fromDDL(schema)
    row_type = to_arrow_type(struct)

    def as_rows(fields: Mapping[str, object]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(fields[f.name], f.type) for f in row_type], fields=list(row_type)
        )

    def run(*columns: pa.Array) -> pa.Array:
        parts = [
            as_rows(step(*blocks))
            for blocks in split_into_blocks(*columns, block_bytes=block_bytes)
        ]
        return pa.chunked_array(parts, row_type).combine_chunks()

    function = F.arrow_udf(run, struct)
    return lambda *texts: function(
        *(F.make_valid_utf8(text_or_empty(text)) for text in texts)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of a row of pieces starts, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between ``offsets``, without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
