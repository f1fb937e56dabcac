"""Relative Lempel-Ziv parsing of word sequences against a block indexed by a suffix array.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes" (SPIRE 2010).
"""

import numpy as np

from wardveil.llm.arrays import merge_spans, segment_ids, ranges
from wardveil.llm.words import Words


class ReferenceBlock:
    """A block of concatenated passages, each parsed against the rest of the block.

    Each passage ends with a unique sentinel, so matches cannot cross passage boundaries.
    Symbols are dictionary-encoded words, not hashes. ``bounds`` holds the passage offsets.
    """

    def __init__(self, passages: Words, window: int):
        self.window = window
        self.bounds = passages.bounds + np.arange(len(passages.bounds))
        size = int(self.bounds[-1])
        codes = passages.strings().dictionary_encode().indices.to_numpy()
        symbols = np.empty(size, np.int32)
        symbols[np.arange(len(codes)) + segment_ids(passages.bounds)] = codes
        symbols[self.bounds[1:] - 1] = np.arange(len(codes), size)

        # Prefix doubling: equal ranks at level k mean that the next 2**k symbols are equal.
        self._ranks = [symbols]
        for level in range(window.bit_length()):
            pairs = self._ranks[-1].astype(np.int64) * size
            pairs[: -(1 << level)] += self._ranks[-1][1 << level :]
            self._suffixes = np.argsort(pairs)
            ranks = np.empty(size, np.int32)
            ranks[self._suffixes] = (
                np.cumsum(np.diff(pairs[self._suffixes], prepend=-1) > 0) - 1
            )
            self._ranks.append(ranks)
        self._places = np.empty(size, np.int64)
        self._places[self._suffixes] = np.arange(size)

    def _shared_with_neighbour(
        self, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        neighbours = self._suffixes.take(
            self._places[positions] + direction, mode="wrap"
        )
        lengths = np.zeros(len(positions), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (ranks[positions + lengths] == ranks[neighbours + lengths]) * (
                1 << level
            )
        return lengths

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the longest match length at each position, exact up to ``window`` words."""
        return np.maximum(
            *(
                self._shared_with_neighbour(positions, direction)
                for direction in (-1, 1)
            )
        )

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages into factor starts and lengths. Literals have length 0."""
        cursors = self.bounds[:-1]
        stops = self.bounds[1:] - 1
        lengths = np.full(self.bounds[-1], -1)
        while len(cursors):
            lengths[cursors] = self.longest_matches(cursors)
            cursors = cursors + np.maximum(lengths[cursors], 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        starts = np.flatnonzero(lengths >= 0)
        return starts, lengths[starts]

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the spans covered by repeated windows.

        A factor that starts inside a repeated window extends at least to its end, so the window
        either lies within one long factor or straddles two whose combined length exceeds its own.
        """
        starts, lengths = self.factors()
        boundaries = starts[1:]
        earliest = np.maximum(starts[:-1] + 1, boundaries - self.window + 1)
        latest = np.minimum(boundaries - 1, boundaries + lengths[1:] - self.window)
        straddling_starts = ranges(earliest, np.maximum(latest - earliest + 1, 0))
        starts = np.concatenate([starts, straddling_starts])
        lengths = np.concatenate([lengths, self.longest_matches(straddling_starts)])
        covers_window = lengths >= self.window
        return merge_spans(starts[covers_window], (starts + lengths)[covers_window])

    def first_of_their_kind(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask that selects one occurrence of each distinct window in the block."""
        return self._shared_with_neighbour(positions, -1) < self.window
