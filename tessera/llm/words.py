"""Words of whole texts as NumPy arrays, one Arrow batch at a time.

A word is a run of bytes other than the six ASCII white-space characters. Each
word gets a 64-bit hash, taken from running sums over the batch's bytes, so no
Python object is made per word. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone, whole.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value stands once, and for each value the number of its like."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


class TextBlock:
    """Some texts as one byte array, with the words that they hold.

    data: the bytes of all texts; offsets: where each text starts, and the end.
    starts, ends: byte range of each word; first_word: index of each text's
    first word, and the number of words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        solid = np.zeros(len(data) + 2, bool)
        np.logical_not(WHITE[data], out=solid[1:-1])
        begins = solid[1:-1] & ~solid[:-2]
        stops = solid[1:-1] & ~solid[2:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] |= solid[1:-1][inner]
        stops[inner - 1] |= solid[1:-1][inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first_word = np.searchsorted(self.starts, offsets)
        self._sums = self._inverse = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.first_word)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word stands in."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each range; equal bytes hash alike anywhere."""
        if self._sums is None:
            n = len(self.data)
            powers = np.full(n + 1, _BASE)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * powers[:n], out=self._sums[1:])
            self._inverse = np.full(n + 1, _BASE_INVERSE)
            self._inverse[0] = 1
            np.multiply.accumulate(self._inverse, out=self._inverse)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[self.offsets])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words, given the hashes of one text's words in order.

    A text of fewer words gives the hash of its whole sequence, and one without words nothing.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, np.uint64(size))
    for k in range(size):
        total = mix(total * _BASE + words[k : k + n])
    return total


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, nulls as empty, and where each text starts and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    return np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8), offsets


def byte_ranges(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most so many bytes, or a single longer row."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, TextBlock]]:
    """Cut a column of texts into blocks of about BLOCK_BYTES; yields each one's first row and block."""
    data, offsets = text_bytes(texts)
    for row, end in byte_ranges(offsets):
        at = offsets[row : end + 1]
        yield row, TextBlock(data[at[0] : at[-1]], at - at[0], lower)
