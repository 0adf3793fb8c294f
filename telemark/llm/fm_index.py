"""A compressed full-text index over sequences of words, for many searches at once."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits in 64-bit words with a running count, so that zeros before any place are counted in one step."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64 + 64, bool)]), bitorder="little").view(np.uint64)
        self.words = packed
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)]).astype(np.int32)
        self.zeros = int(len(bits) - bits.sum())

    def zeros_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return at - self.ones[word] - np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts how often a symbol occurs before a place, one bit of the symbol a level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels: list[BitVector] = []
        for bit in reversed(range(self.depth)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append(BitVector(ones))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """``at`` carried through all levels; the gap between two places is the symbol's count between them."""
        for i, level in enumerate(self.levels):
            zeros = level.zeros_before(at)
            at = np.where(symbol >> (self.depth - 1 - i) & 1, level.zeros + at - zeros, zeros)
        return at


class FMIndex:
    """Burrows-Wheeler index of several word sequences.

    ``symbols`` holds the sequences on end, as numbers from 1, each closed by a 0.
    Matches never cross a 0.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols.astype(np.int64)
        closing = self.symbols == 0
        # Every closing 0 sorts as a symbol of its own, so no comparison runs past it.
        rank = np.where(closing, np.cumsum(closing) - 1, self.symbols + closing.sum())
        width, n = 1, len(rank)
        while True:
            order = np.argsort(rank, kind="stable")
            ordered = rank[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            if n == 0 or rank.max() == n - 1:
                break
            behind = np.zeros(n, np.int64)
            behind[: n - width] = rank[width:] + 1
            rank = rank * (n + 1) + behind
            width *= 2
        self.places = order
        self.tree = WaveletTree(self.symbols[order - 1])
        count = np.bincount(self.symbols, minlength=int(self.symbols.max(initial=0)) + 1)
        self.before = np.cumsum(count) - count
        self.origin = self.tree.step(np.arange(len(count)), np.zeros(len(count), np.int64))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index ranges of matches after one word is put before each."""
        base = self.before[symbol] - self.origin[symbol]
        return base + self.tree.step(symbol, low), base + self.tree.step(symbol, high)

    def first_places(self, start: np.ndarray, length: int) -> np.ndarray:
        """For each run of ``length`` words at ``start``: where the same words first occur.

        Backward search narrows the range of matches word by word; a run that
        matches nothing but itself is left early.
        """
        found = start.copy()
        active = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.symbols))
        for back in range(length - 1, -1, -1):
            low, high = self.extend(self.symbols[start[active] + back], low, high)
            many = high - low > 1
            active, low, high = active[many], low[many], high[many]
        if len(active):
            lows, of = np.unique(low, return_inverse=True)
            highs = np.zeros(len(lows), np.int64)
            highs[of] = high
            bounds = np.stack([lows, np.minimum(highs, len(self.places) - 1)], 1).ravel()
            least = np.minimum.reduceat(self.places, bounds)[::2]
            last = highs == len(self.places)  # reduceat can't end behind the last place
            least[last] = np.minimum(least[last], self.places[-1])
            found[active] = least[of]
        return found
