"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed by the standard library, combined into an NFA with Thompson's construction, converted
to a DFA by subset construction, and minimised with Moore's algorithm.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from re import _parser as syntax

import numpy as np

from citeloom.llm.blocks import SEPARATOR

MAX_PATTERNS = 63
MAX_STATES = 50_000
_LANE_BYTES = 256
_ANY_BYTE = frozenset(range(256)) - {SEPARATOR}
_CATEGORIES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA starting in state 0. Bit ``i`` of ``accepts[state]`` is set if pattern ``i`` matched."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes that run in lockstep, each speculatively beginning in the start state.
        If the previous lane ended in a different state, the lane is rerun until both runs converge, which
        takes a few bytes in prose. If they never converge, a sequential scan continues through the following lanes.
        """
        classes = np.frombuffer(
            (data + bytes(-len(data) % _LANE_BYTES)).translate(self.byte_classes),
            np.uint8,
        )
        lane_symbols = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        width = self.transitions.shape[1]
        states = np.zeros((_LANE_BYTES + 1, lane_symbols.shape[1]), np.int32)
        for pos, symbols in enumerate(lane_symbols):
            table.take(states[pos] * width + symbols, out=states[pos + 1], mode="clip")
        lanes = _find_unconverged_lanes(states)
        states[0, lanes] = current = states[-1, lanes - 1]
        for pos, symbols in enumerate(lane_symbols, 1):
            current = table[current * width + symbols[lanes]]
            differs = current != states[pos, lanes]
            lanes, current = lanes[differs], current[differs]
            if not len(lanes):
                break
            states[pos, lanes] = current
        table_view = memoryview(table)
        for lane in _find_unconverged_lanes(states):
            while lane < states.shape[1] and states[0, lane] != (
                entry_state := int(states[-1, lane - 1])
            ):
                lane_states = accumulate(
                    lane_symbols[:, lane].tolist(),
                    lambda state, symbol: table_view[state * width + symbol],
                    initial=entry_state,
                )
                states[:, lane], lane = list(lane_states), lane + 1
        return states[1:].T.ravel()[: len(data)]


def _find_unconverged_lanes(states: np.ndarray) -> np.ndarray:
    """Return the lanes whose initial state differs from the previous lane's final state."""
    return np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1


def compile_forward_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that runs from the start of a match and accepts at every possible end position."""
    return _minimise(_determinise(_Nfa(patterns, backwards=False), restart=False))


def compile_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts wherever a match starts."""
    return _minimise(_determinise(_Nfa(patterns, backwards=True), restart=True))


class _Nfa:
    """A nondeterministic finite automaton. Node 0 is the start, and ``ends[i]`` accepts pattern ``i``."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
        self.backwards = backwards
        self.free_moves: list[list[int]] = [[]]
        self.byte_moves: dict[int, tuple[frozenset[int], int]] = {}
        self.ends = []
        for pattern in patterns:
            tree = syntax.parse(pattern.encode("ascii"))
            if not tree.getwidth()[0]:
                raise ValueError(f"{pattern!r} matches the empty text.")
            self.ends.append(self._node(self._sequence(tree, 0, tree.state.flags)))

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``nodes``: all nodes reachable without consuming a byte."""
        visited = set(nodes)
        stack = list(visited)
        while stack:
            unvisited = set(self.free_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def _node(self, *sources: int) -> int:
        self.free_moves.append([])
        for source in sources:
            self.free_moves[source].append(len(self.free_moves) - 1)
        return len(self.free_moves) - 1

    def _sequence(self, items: Iterable, node: int, flags: int) -> int:
        for operator, argument in list(items)[:: -1 if self.backwards else 1]:
            node = self._item(operator.name, argument, self._node(node), flags)
        return node

    def _item(self, operator: str, argument, node: int, flags: int) -> int:
        if operator == "BRANCH":
            return self._node(
                *(self._sequence(branch, node, flags) for branch in argument[1])
            )
        if operator == "SUBPATTERN":
            _, added_flags, removed_flags, items = argument
            return self._sequence(items, node, (flags | added_flags) & ~removed_flags)
        if operator == "MAX_REPEAT":
            min_repeats, max_repeats, items = argument
            for _ in range(min_repeats):
                node = self._sequence(items, node, flags)
            if max_repeats == syntax.MAXREPEAT:
                loop = self._node(node)
                self.free_moves[self._sequence(items, loop, flags)].append(loop)
                return self._node(loop)
            for _ in range(max_repeats - min_repeats):
                node = self._node(node, self._sequence(items, node, flags))
            return node
        self.byte_moves[node] = (
            _byte_set(operator, argument, flags) & _ANY_BYTE,
            self._node(),
        )
        return self.byte_moves[node][1]


def _byte_set(operator: str, argument, flags: int) -> frozenset[int]:
    if operator in ("LITERAL", "RANGE"):
        charset = bytes(
            [argument] if operator == "LITERAL" else range(argument[0], argument[1] + 1)
        )
        return frozenset(
            charset + charset.swapcase() if flags & re.IGNORECASE else charset
        )
    if operator == "NOT_LITERAL":
        return _ANY_BYTE - _byte_set("LITERAL", argument, flags)
    if operator == "ANY":
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
    if operator == "CATEGORY":
        charset = frozenset(
            b"".join(
                re.findall(_CATEGORIES[argument.name.split("_")[-1]], bytes(range(256)))
            )
        )
        return _ANY_BYTE - charset if "_NOT_" in argument.name else charset
    if operator == "IN":
        negated = argument[0][0].name == "NEGATE"
        charset = frozenset().union(
            *(
                _byte_set(opcode.name, value, flags)
                for opcode, value in argument[negated:]
            )
        )
        return _ANY_BYTE - charset if negated else charset
    raise ValueError(f"A pattern uses {operator}, which the automaton cannot express.")


def _determinise(nfa: _Nfa, restart: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction. With ``restart``, a match may begin at any byte."""
    labels = list({label for label, _ in nfa.byte_moves.values()})
    signatures = [tuple(byte in label for label in labels) for byte in range(256)]
    classes = list(dict.fromkeys(signatures))
    byte_classes = bytes(map(classes.index, signatures))
    nfa_transitions = {
        node: ({byte_classes[byte] for byte in label}, nfa.closure([target]))
        for node, (label, target) in nfa.byte_moves.items()
    }
    start = nfa.closure([0])
    state_ids = {start: 0}
    subsets = [start]
    transitions = []
    for subset in subsets:
        targets = [set(start if restart else ()) for _ in classes]
        for input_classes, next_nodes in map(
            nfa_transitions.get, subset & nfa_transitions.keys()
        ):
            for byte_class in input_classes:
                targets[byte_class] |= next_nodes
        transitions.append([])
        for target in map(frozenset, targets):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions[-1].append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; replace counted repeats by open ones."
            )
    accepts = [
        sum(1 << index for index, end in enumerate(nfa.ends) if end in subset)
        for subset in subsets
    ]
    return Automaton(
        byte_classes, np.array(transitions, np.int32), np.array(accepts, np.int64)
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement."""
    groups, group_count = dfa.accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[dfa.transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == group_count:
            break
        group_count = len(representatives)
    retained_states = np.sort(representatives)
    new_ids = np.searchsorted(retained_states, representatives[groups]).astype(np.int32)
    return Automaton(
        dfa.byte_classes,
        new_ids[dfa.transitions[retained_states]],
        dfa.accepts[retained_states],
    )
