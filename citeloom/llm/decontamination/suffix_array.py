"""A suffix array over word ids, with vectorized search for many query suffixes."""

from typing import NamedTuple

import numpy as np

from citeloom.llm.words import GOLDEN_GAMMA

# Queries are prefiltered with a hash table of each suffix's leading words, which rejects most in one lookup.
PREFIX_WORDS = 4
_PREFIX_HASH_BITS = 24


def prefix_hash_slots(words: np.ndarray) -> np.ndarray:
    """Return the hash table slot for the first ``PREFIX_WORDS`` words of each suffix of ``words``."""
    padded = np.append(words, np.zeros(PREFIX_WORDS, words.dtype)).astype(np.uint32)
    slots = 0
    for offset in range(PREFIX_WORDS):
        slots = (slots + padded[offset : offset + len(words)]) * np.uint32(
            GOLDEN_GAMMA >> 32
        )
    return slots >> (32 - _PREFIX_HASH_BITS)


class SuffixMatches(NamedTuple):
    """Match ranges: suffixes ``order[low:high]`` share their first ``length`` words with the query at ``query``."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


class SuffixArray:
    """The suffixes of ``words`` in sorted ``order``. A 0 sentinel terminates a suffix; ``words`` must end with one."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def may_begin_with(self, slots: np.ndarray) -> np.ndarray:
        """Check which :func:`prefix_hash_slots` are occupied by a suffix. There are no false negatives."""
        is_occupied = np.zeros(1 << _PREFIX_HASH_BITS, bool)
        is_occupied[prefix_hash_slots(self.words)[self.order]] = True
        return is_occupied[slots]

    def search(
        self, queries: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[SuffixMatches, SuffixMatches]:
        """Look up the suffixes of ``queries`` at ``starts``, narrowing each match range word by word.

        A match needs at least ``min_lengths`` words. Returns the ranges at exactly that length, and every
        range at its maximum match length, shortest first. A query suffix is pruned once all its
        occurrences are contained in those of the preceding suffix.
        """
        shortest = [np.zeros((4, 0), np.int64)]
        longest = [np.zeros((4, 0), np.int64)]
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            targets = queries[starts + depth]
            if depth:
                new_low = self._first_at_least(targets, low, high, depth)
                new_high = self._first_at_least(targets + 1, new_low, high, depth)
            else:
                new_low, new_high = np.searchsorted(
                    self.words[self.order], [targets, targets + 1]
                )
            remaining = np.where(targets > 0, new_high - new_low, 0)
            ranges = np.stack([starts, low, high, np.full_like(starts, depth)])
            is_long_enough = depth >= min_lengths
            shortest.append(ranges[:, depth == min_lengths])
            longest.append(ranges[:, is_long_enough & (remaining < high - low)])
            active = remaining > 0
            active[1:] &= ~(
                is_long_enough[1:]
                & (np.diff(starts) == 1)
                & (remaining[:-1] == (high - low)[1:])
            )
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = new_low[active]
            high = new_high[active]
            depth += 1
        return SuffixMatches(*np.hstack(shortest)), SuffixMatches(*np.hstack(longest))

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search for the next word's lower bound in ranges whose suffixes share their first ``depth`` words."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below_target = self.words[self.order[middle] + depth] < targets[active]
            low[active[is_below_target]] = middle[is_below_target] + 1
            high[active[~is_below_target]] = middle[~is_below_target]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied.

    Every 0 sentinel gets a unique rank below all words, so comparisons never run past the end of a suffix.
    """
    order = np.flatnonzero(words)
    num_sentinels = len(words) - len(order)
    ranks = np.where(
        words == 0, np.cumsum(words == 0) - 1, num_sentinels + words.astype(np.int64)
    )
    base = len(words) + int(words.max(initial=0)) + 1
    tied = np.arange(len(order))
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks[suffixes + step]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = num_sentinels + np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        step = 2 * step
    return order
