"""Encodings of recurring pieces of text, kept by each Python worker.

Tokenizers never merge across certain boundaries, so a text's tokens are those of
its pieces in turn. Most pieces recur; each is encoded once and then looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np

#: What one worker keeps: so many pieces, of so many characters in all.
MOST_PIECES = 400_000
MOST_CHARACTERS = 16 << 20


class PieceTable:
    """Token ids of pieces of text: piece i has ids[starts[i] : starts[i] + lengths[i]]."""

    def __init__(self, encode: Callable[[list], Iterable[Sequence[int]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict = {}
        self._characters = 0
        self.lengths = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096, np.int32)
        self._used = 0

    def numbers(self, pieces: list) -> np.ndarray:
        """The number of each piece; new pieces are encoded together. Numbers hold until the next call."""
        if len(self._numbers) > MOST_PIECES or self._characters > MOST_CHARACTERS:
            self._clear()
        if fresh := list(set(pieces).difference(self._numbers)):
            encoded = list(self._encode(fresh))
            first, n = len(self._numbers), len(fresh)
            lengths = np.fromiter(map(len, encoded), np.int64, n)
            flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
            self.lengths = _grown(self.lengths, first + n)
            self.starts = _grown(self.starts, first + n)
            self.ids = _grown(self.ids, self._used + len(flat))
            self.lengths[first : first + n] = lengths
            self.starts[first : first + n] = self._used + np.cumsum(lengths) - lengths
            self.ids[self._used : self._used + len(flat)] = flat
            self._used += len(flat)
            self._numbers.update(zip(fresh, range(first, first + n)))
            self._characters += sum(map(len, fresh))
        return np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces))


class HashedPieces:
    """A PieceTable whose pieces are known by 64-bit hashes.

    The hashes stand in a sorted array, which takes a small part of the memory of as many Python objects.
    """

    def __init__(self, encode: Callable[[list], Iterable[Sequence[int]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int32)
        self.ids = np.zeros(4096, np.int32)
        self._used = 0

    def numbers(self, hashes: np.ndarray, piece: Callable[[int], object]) -> np.ndarray:
        """The number of each hash's piece, for distinct hashes in order; `piece` gives the piece of the i-th.

        New pieces are encoded together. Numbers hold until the next call.
        """
        if len(self._hashes) > MOST_PIECES or self.ids.nbytes > MOST_CHARACTERS:
            self._clear()
        at = np.searchsorted(self._hashes, hashes)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            encoded = list(self._encode([piece(i) for i in new.tolist()]))
            lengths = np.fromiter(map(len, encoded), np.int32, len(new))
            used = self._used + int(lengths.sum())
            self.ids = _grown(self.ids, used)
            self.ids[self._used : used] = np.fromiter(chain.from_iterable(encoded), np.int32, used - self._used)
            first = len(self._hashes)
            self.starts = np.concatenate([self.starts, (self._used + np.cumsum(lengths) - lengths).astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths])
            self._places = np.insert(self._places, at[new], np.arange(first, first + len(new), dtype=np.int32))
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._used = used
            at = np.searchsorted(self._hashes, hashes)
        return self._places[at]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges values[start : start + length], one after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(total)]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of `counts` values each."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
