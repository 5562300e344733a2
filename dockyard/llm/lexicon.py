"""A minimal acyclic transducer: words to token ids, in one memory-mapped file.

Words that share endings share states. Every edge carries the number of words
that sort before those behind it, so the sum along a word's path is its rank
among all words, and the rank leads to its ids. The transducer is one array of 64-bit
integers, which tasks map into memory and read only where words lead them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

HEADER = 6
MAX_WORD_BYTES = 64


def _states(words: list[bytes]) -> tuple[list[tuple], int]:
    """The minimal automaton's states, each (ends a word, edges (byte, target, rank)); the start."""
    known: dict[tuple, int] = {}
    sizes: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        final = low < high and len(words[low]) == depth
        at, rank, edges = low + final, int(final), []
        while at < high:
            byte, end = words[at][depth], at + 1
            while end < high and words[end][depth] == byte:
                end += 1
            target = state(at, end, depth + 1)
            edges.append((byte, target, rank))
            rank += sizes[target]
            at = end
        made = (final, tuple(edges))
        if made not in known:
            known[made] = len(known)
            sizes.append(rank)
        return known[made]

    start = state(0, len(words), 0)
    return list(known), start


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> np.ndarray:
    """The array of a transducer over ``entries``; words over 64 bytes are left out."""
    by_bytes = {w.encode(): ids for w, ids in entries.items()}
    words = sorted(w for w in by_bytes if w and len(w) <= MAX_WORD_BYTES)
    states, start = _states(words)
    edges = [(s << 8 | byte, target, rank) for s, (_, out) in enumerate(states)
             for byte, target, rank in out]
    keys, targets, ranks = np.array(edges, np.int64).reshape(-1, 3).T
    ids = [by_bytes[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.array([i for each in ids for i in each], np.int64)
    finals = np.array([final for final, _ in states], np.int64)
    header = np.array([start, len(keys), len(finals), len(ends), len(flat), 0], np.int64)
    return np.concatenate([header, keys, targets, ranks, finals, ends, flat])


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, array: np.ndarray):
        self.start, n_edges, n_states, n_ends, n_ids, _ = map(int, array[:HEADER])
        sizes = (n_edges, n_edges, n_edges, n_states, n_ends, n_ids)
        cuts = np.cumsum((HEADER, *sizes))
        self.keys, self.targets, self.ranks, self.finals, self.ends, self.ids = (
            array[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """A lexicon whose array is mapped from a file, so that all workers of a machine share its pages."""
        return cls(np.memmap(path, np.int64, "r"))

    def find(self, words: list[str]) -> np.ndarray:
        """The rank of each word among the lexicon's words, or -1 for a word it doesn't hold."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(words))
        ranks = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return ranks
        alive = np.flatnonzero((lengths > 0) & (lengths <= MAX_WORD_BYTES))
        text = np.frombuffer(b"".join(encoded), np.uint8)
        first = np.cumsum(lengths) - lengths
        at, rank, depth = np.full(len(alive), self.start), np.zeros(len(alive), np.int64), 0
        while len(alive):
            key = at << 8 | text[first[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            alive, edge = alive[there], edge[there]
            at, rank, depth = self.targets[edge], rank[there] + self.ranks[edge], depth + 1
            over = lengths[alive] == depth
            ends = over & (self.finals[at] == 1)
            ranks[alive[ends]] = rank[ends]
            alive, at, rank = alive[~over], at[~over], rank[~over]
        return ranks

    def ids_of(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words of these ranks, one after the other, and how many each has."""
        starts = self.ends[ranks]
        lengths = self.ends[ranks + 1] - starts
        return self.ids[ranges(starts, lengths)], lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(lengths.sum())
