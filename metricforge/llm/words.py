"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers without a Python loop per word.

A word is a run of bytes outside space, tab, newline, vertical tab, form feed and carriage return;
only the letters A-Z are lower-cased. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text is still hashed whole.
CHUNK_BYTES = 1 << 20
#: Bytes of a word hashed as one polynomial; in longer ones regular patterns of two letters would collide.
PIECE_BYTES = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_POWERS = np.ones(1, dtype=np.uint64)


def _powers(size: int) -> np.ndarray:
    """The powers 0..size-1 of the hash base modulo 2**64."""
    global _POWERS
    if len(_POWERS) < size:
        steps = np.full(max(size, CHUNK_BYTES), _BASE)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xCA5A826395121157)
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of a few consecutive texts.

    `hashes[offsets[i]:offsets[i + 1]]` are the words of text i; `starts` and `ends` are their byte
    ranges in `data`.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        word = ~_SPACE[data]
        edge = np.diff(word, prepend=False, append=False)
        cuts = bounds[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        both = cuts[word[cuts] & word[cuts - 1]]  # two words that touch where one text ends and the next begins
        marks = np.flatnonzero(edge)
        if len(both):
            marks = np.sort(np.concatenate([marks, both, both]))
        self.starts, self.ends = marks[::2], marks[1::2]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.add.accumulate(_BYTE_CODES[data] * _powers(len(data)), out=self._sums[1:])
        self.hashes = self._hash(self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, bounds)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = self._polynomial(starts, np.minimum(starts + PIECE_BYTES, ends))
        long = np.flatnonzero(ends - starts > PIECE_BYTES)
        if len(long):
            pieces = -(-(ends - starts)[long] // PIECE_BYTES)
            first = np.cumsum(pieces) - pieces
            place = np.arange(pieces.sum()) - np.repeat(first, pieces)
            begins = np.repeat(starts[long], pieces) + place * PIECE_BYTES
            parts = self._polynomial(begins, np.minimum(begins + PIECE_BYTES, np.repeat(ends[long], pieces)))
            found[long] = mix(np.add.reduceat(mix(parts + place.astype(np.uint64)), first))
        return found

    def _polynomial(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # dividing by the power of the start makes the hash independent of the position
        return mix((self._sums[ends] - self._sums[starts]) * _inverse_powers(len(self.data) + 1)[starts])

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first `size` bytes of the words, different from those of whole words; 0 for shorter words."""
        found = self._hash(self.starts, np.minimum(self.starts + size, self.ends)) ^ np.uint64(size)
        return np.where(self.ends - self.starts > size, found, np.uint64(0))

    def __len__(self) -> int:
        return len(self.offsets) - 1


_INVERSES = np.ones(1, dtype=np.uint64)


def _inverse_powers(size: int) -> np.ndarray:
    """The inverses modulo 2**64 of the powers of the hash base."""
    global _INVERSES
    if len(_INVERSES) < size:
        steps = np.full(max(size, CHUNK_BYTES), np.uint64(pow(int(_BASE), -1, 2**64)))
        steps[0] = 1
        _INVERSES = np.multiply.accumulate(steps)
    return _INVERSES[:size]


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of consecutive slices of a text column, each about CHUNK_BYTES long."""
    row = 0
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        array = array.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            continue
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(array):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
            end = min(end, len(array))
            yield row + at, row + end, Words(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end
        row += len(array)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words; of the whole sequence if it is shorter; none if it is empty."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : len(words) - size + 1 + i]
    return mix(out + np.uint64(size))
