"""Scan a corpus for secrets, matching all rules in a single pass over the bytes without a shuffle."""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once
from citeloom.llm.blocks import SEPARATOR, TextBlock, make_block_udf
from citeloom.llm.columns import temp_column_name, with_struct_fields
from citeloom.llm.secrets.automaton import compile_forward_dfa, compile_reverse_dfa
from citeloom.llm.secrets.rules import DEFAULT_RULES, SecretRule


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and exclusive ``end`` in code points.

    Matches are sorted by start, then by rule order. Matches of different kinds may overlap. Null or empty
    text has no matches, and texts are not truncated. Returns one row per input row, including duplicates;
    empty input gives empty output. Other columns are preserved, but an existing ``secrets`` is overwritten.
    """
    scanner = _Scanner(rules)

    def scan_block(block: TextBlock) -> dict:
        matches_by_row = scanner.find(block)
        return {
            "secrets": [
                (
                    _to_code_point_spans(block.text(row), matches_by_row[row])
                    if row in matches_by_row
                    else []
                )
                for row in range(len(block))
            ]
        }

    return with_struct_fields(
        docs,
        make_block_udf(
            scan_block, "secrets ARRAY<STRUCT<kind STRING, start LONG, end LONG>>"
        )(text),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving prefixes such as ``password=``.

    Overlapping or adjacent secrets share one mask. Text without secrets, including null, is unchanged. For
    redacted rows, the column named by ``length`` is set to the new length in code points. Texts are not
    truncated. Returns the same columns and one row per input row, including duplicates; empty input gives
    empty output.
    """
    scanner = _Scanner(rules)

    def redact_block(block: TextBlock) -> dict:
        masked_by_row = {
            row: _mask_matches(block.text(row), matches, mask)
            for row, matches in scanner.find(block).items()
        }
        return {"masked": [masked_by_row.get(row) for row in range(len(block))]}

    masked_col = temp_column_name()
    updates = {text: F.col(masked_col)} | (
        {length: F.length(masked_col)} if length else {}
    )
    scanned_df = docs.withColumn(
        masked_col,
        evaluate_once(make_block_udf(redact_block, "masked STRING")(text)["masked"]),
    )
    return scanned_df.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    ).drop(masked_col)


class _Match(NamedTuple):
    """A rule match, with byte offsets relative to the start of its text."""

    start: int
    rule: int
    kind: str
    end: int
    secret: tuple[int, int]


class _Scanner:
    """A scanner that finds match starts for all rules in one reverse pass, then rescans only the matches."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [rule.pattern for rule in rules]
        self.rules = rules
        self.groups = [re.compile(pattern.encode()) for pattern in patterns]
        self.starts = compile_reverse_dfa(patterns)
        forward_dfa = compile_forward_dfa(patterns)
        self.moves = forward_dfa.transitions[:, list(forward_dfa.byte_classes)].tolist()
        self.accepts = forward_dfa.accepts.tolist()

    def find(self, block: TextBlock) -> dict[int, list[_Match]]:
        """Return matches keyed by row index, omitting rows with no matches."""
        states = self.starts.states_after(block.data[::-1])
        accept_positions = np.flatnonzero((self.starts.accepts != 0)[states])[::-1]
        starts = len(states) - 1 - accept_positions
        rule_masks = self.starts.accepts[states[accept_positions]]
        matches_by_row = {}
        for index, rule in enumerate(self.rules):
            for start, end in self._leftmost_longest(
                block.data, starts[rule_masks >> index & 1 == 1], 1 << index
            ):
                secret_start, secret_end = self._secret(index, block.data, start, end)
                if (
                    _count_code_points(block.data[secret_start:secret_end])
                    >= rule.min_length
                ):
                    row = int(np.searchsorted(block.offsets, start, "right")) - 1
                    offset = int(block.offsets[row])
                    match = _Match(
                        start - offset,
                        index,
                        rule.kind,
                        end - offset,
                        (secret_start - offset, secret_end - offset),
                    )
                    matches_by_row.setdefault(row, []).append(match)
        return matches_by_row

    def _leftmost_longest(
        self, data: bytes, starts: np.ndarray, rule_bit: int
    ) -> Iterator[tuple[int, int]]:
        transitions = self.moves
        accepts = self.accepts
        dead_state = self.moves[0][SEPARATOR]
        next_index = 0
        while next_index < len(starts):
            start = end = pos = int(starts[next_index])
            state = 0
            while state != dead_state:
                state = transitions[state][data[pos]]
                pos += 1
                if accepts[state] & rule_bit:
                    end = pos
            yield start, end
            next_index = np.searchsorted(starts, end)

    def _secret(
        self, rule_index: int, data: bytes, start: int, end: int
    ) -> tuple[int, int]:
        pattern = self.groups[rule_index]
        return (
            pattern.fullmatch(data, start, end).span("secret")
            if "secret" in pattern.groupindex
            else (start, end)
        )


def _count_code_points(data: bytes) -> int:
    return len(data.decode(errors="ignore"))


def _to_code_point_spans(
    text: bytes, matches: list[_Match]
) -> list[tuple[str, int, int]]:
    code_point_offsets = {0: 0}
    for prev_pos, pos in pairwise(
        sorted(
            {0, *(match.start for match in matches), *(match.end for match in matches)}
        )
    ):
        code_point_offsets[pos] = code_point_offsets[prev_pos] + _count_code_points(
            text[prev_pos:pos]
        )
    return [
        (match.kind, code_point_offsets[match.start], code_point_offsets[match.end])
        for match in sorted(matches)
    ]


def _mask_matches(text: bytes, matches: list[_Match], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(match.secret for match in matches):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.encode().join([*segments, text[cursor:]]).decode(errors="ignore")
