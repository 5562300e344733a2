"""A compressed full-text index over sequences of words, searched backwards.

The Burrows-Wheeler transform of the text is kept in a wavelet tree: one row of
bits for each binary digit of the symbols, 64 to a machine word, with a running
count for each machine word. A step of backward search narrows the range of
suffixes that begin with what has been read so far; many searches take their
steps together.
"""

from __future__ import annotations

import numpy as np

from dockyard.llm.lexicon import ranges


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of a text in the order of their first ``depth`` symbols at least."""
    rank, length = text.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-length] = rank[length:] + 1
        key = rank * (int(ahead.max()) + 1) + ahead
        order = np.argsort(key, kind="stable")
        length *= 2
        if length >= depth or length >= len(text):
            return order
        in_order = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(in_order[1:] != in_order[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order


class Bits:
    """A row of bits that knows how many are set before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.units = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.units).astype(np.int64)
        self.before = (np.cumsum(counts) - counts).astype(np.int32)

    def ones(self, place: np.ndarray) -> np.ndarray:
        unit, rest = place >> 6, (place & 63).astype(np.uint64)
        below = self.units[unit] & ((np.uint64(1) << rest) - np.uint64(1))
        return self.before[unit] + np.bitwise_count(below).astype(np.int64)


class FMIndex:
    """Finds repeated sequences of up to ``depth`` symbols in a text of positive numbers.

    The text's last symbol must not be part of a searched sequence.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size, self.depth = len(text), depth
        counts = np.bincount(text)
        self.counts, self.smaller = counts, np.cumsum(counts) - counts
        column = text[suffix_order(text, depth) - 1]
        self.rows, self.zeros = [], []
        for digit in reversed(range(int(text.max()).bit_length())):
            bits = (column >> digit & 1).astype(np.uint8)
            self.rows.append((digit, Bits(bits)))
            self.zeros.append(len(bits) - int(bits.sum()))
            column = np.concatenate((column[bits == 0], column[bits == 1]))

        # Where each symbol's own places begin once all digits are sorted.
        self.own = self._sorted(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _sorted(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Follow places of the transform down the tree, by the digits of a symbol each."""
        for (digit, bits), zeros in zip(self.rows, self.zeros):
            ones = bits.ones(place)
            place = np.where(symbol >> digit & 1, zeros + ones, place - ones)
        return place

    def reach(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each sequence text[start:end], where its longest repeated ending begins.

        This is its matching statistic, the sequence's own occurrence aside: it
        equals ``start`` if the whole sequence occurs more than once.
        """
        reached, at, alive = ends.copy(), ends - 1, np.arange(len(starts))
        symbol = text[at]
        low, high = self.smaller[symbol], self.smaller[symbol] + self.counts[symbol]
        while len(alive):
            more = high - low > 1
            reached[alive[more]] = at[more]
            more &= at > starts[alive]
            alive, at = alive[more], at[more] - 1
            symbol = text[at]
            shift = self.smaller[symbol] - self.own[symbol]
            low = shift + self._sorted(symbol, low[more])
            high = shift + self._sorted(symbol, high[more])
        return reached

    def repeated_windows(self, text: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                         length: int) -> np.ndarray:
        """Which places of the text begin a repeated window, among ``count`` ones from each start on.

        If a sequence is repeated, so is every window in it: runs of windows
        are searched together, shorter ones after a failure. If the longest
        repeated ending of a window begins after the window does, no window
        before that place is repeated either, and the search moves on to it.
        """
        found = np.zeros(self.size, bool)
        # The index can search depth words, so longer runs are cut and searched side by side.
        most = self.depth - length + 1
        parts = -(-counts // most)
        offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        at = np.repeat(starts, parts) + offset
        last = at + np.minimum(most, np.repeat(counts, parts) - offset)
        run = last - at
        while len(at):
            reached = self.reach(text, at, at + run + length - 1)
            whole = reached == at
            found[ranges(at[whole], run[whole])] = True
            single = ~whole & (run == 1)
            at = np.where(whole, at + run, np.where(single, reached, at))
            run = np.where(whole, 2 * run, np.maximum(1, run // 4))
            on = at < last
            at, last, run = at[on], last[on], np.minimum(run, last - at)[on]
        return found
