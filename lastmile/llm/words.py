"""Words, lines and word windows of whole text columns, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so the work is
done on the raw Arrow buffers: a batch is cut into blocks of whole texts of about
one megabyte and every step is one vectorised pass over a block. Nothing is
truncated; a text larger than a block is a block of its own, whose arrays take
about 40 bytes of memory per byte of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LINE_FEED = 10


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    if count:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_block_powers = (_powers(_BASE, BLOCK_BYTES), _powers(_BASE_INVERSE, BLOCK_BYTES))


def _position_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= BLOCK_BYTES:
        return _block_powers
    return _powers(_BASE, count), _powers(_BASE_INVERSE, count)


@dataclass
class Windows:
    """One value per window of consecutive words, in text order; `bounds` delimits the texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    first_word: np.ndarray


@dataclass
class TextBlock:
    """Some whole texts of a column: rows `first` to `first + n_rows - 1`, joined in `data`."""

    first: int
    data: np.ndarray
    row_starts: np.ndarray
    fold_case: bool

    @property
    def n_rows(self) -> int:
        return len(self.row_starts) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        codes = _FOLDED_CODES if self.fold_case else _BYTE_CODES
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * _position_powers(len(self.data))[0][: len(self.data)], out=sums[1:])
        return sums

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        inverse = _position_powers(len(self.data))[1]
        at = np.minimum(starts, max(len(self.data) - 1, 0))
        scale = inverse[at] if len(self.data) else np.zeros(len(at), dtype=np.uint64)
        length = (ends - starts).astype(np.uint64)
        return mix((self._prefix[ends] - self._prefix[starts]) * scale + length * np.uint64(_WORD_BASE))

    @cached_property
    def _word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        solid = ~_SPACE[self.data]
        size = len(self.data)
        edge = np.zeros(size + 1, dtype=bool)
        edge[self.row_starts] = True
        joined = np.zeros(size + 1, dtype=bool)
        if size > 1:
            joined[1:size] = solid[:-1] & solid[1:] & ~edge[1:size]
        return np.flatnonzero(solid & ~joined[:-1]), np.flatnonzero(solid & ~joined[1:]) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_spans[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_spans[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Where each text's words begin among all words; one more entry than texts."""
        return np.searchsorted(self.word_starts, self.row_starts)

    @cached_property
    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), np.diff(self.word_bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(self.word_starts, self.word_ends)

    @cached_property
    def _word_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.word_hashes) + 1, dtype=np.uint64)
        np.cumsum(self.word_hashes * _position_powers(len(self.word_hashes))[0][: len(self.word_hashes)], out=sums[1:])
        return sums

    def hash_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the words from `starts` to before `ends`, whatever white space stands between them."""
        return mix((self._word_sums[ends] - self._word_sums[starts]) * _position_powers(len(self.word_hashes))[1][starts])

    def windows(self, size: int) -> Windows:
        """The hash of every `size` consecutive words; a text with fewer words is one window of them all."""
        words, bounds, rows = self.word_hashes, self.word_bounds, self.word_rows
        counts = np.diff(bounds)
        place = np.arange(len(words)) - bounds[:-1][rows]
        first = np.flatnonzero(place <= np.maximum(counts - size, 0)[rows])
        own, reach = rows[first], np.minimum(counts, size)[rows[first]]
        padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
        total = np.zeros(len(first), dtype=np.uint64)
        for k, power in enumerate(_powers(_WORD_BASE, size)):
            step = padded[first + k] * power
            total += np.where(k < reach, step, np.uint64(0))
        per_row = np.minimum(counts, np.maximum(counts - size + 1, 1))
        return Windows(mix(total + reach.astype(np.uint64)), np.concatenate([[0], np.cumsum(per_row)]), own, first)

    @cached_property
    def line_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (split at line feeds only) and where each text's lines begin.

        A text of n line feeds has n + 1 lines, so an empty text has one empty line.
        """
        feeds = np.flatnonzero(self.data == _LINE_FEED)
        starts = np.concatenate([self.row_starts[:-1], feeds + 1])
        rows = np.concatenate([np.arange(self.n_rows), np.searchsorted(self.row_starts, feeds, side="right") - 1])
        order = np.lexsort((starts, rows))
        starts, rows = starts[order], rows[order]
        bounds = np.searchsorted(rows, np.arange(self.n_rows + 1))
        ends = np.empty(len(starts), dtype=np.int64)
        if len(starts):
            ends[:-1] = starts[1:] - 1
            ends[bounds[1:] - 1] = self.row_starts[1:]
        return starts, ends, bounds


def text_blocks(column: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        starts = offsets[first : last + 1]
        yield TextBlock(first, data[starts[0] : starts[-1]], starts - starts[0], fold_case)
        first = last


def sum_within(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of integer values between consecutive bounds; 0 for an empty stretch."""
    sums = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeats_within(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values also occur elsewhere in their text, and all but one of each set of equal values."""
    keys = hashes ^ mix(rows + 1)
    order = np.argsort(keys)
    keys = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[1:] == keys[:-1]
    repeated, surplus = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    repeated[order] = same[:-1] | same[1:]
    surplus[order] = same[:-1]
    return repeated, surplus


def sorted_sets(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct window hashes in ascending order, and the new bounds."""
    values = windows.hashes.copy()
    for start, end in zip(windows.bounds[:-1].tolist(), windows.bounds[1:].tolist()):
        values[start:end].sort()
    fresh = np.ones(len(values), dtype=bool)
    if len(values) > 1:
        fresh[1:] = values[1:] != values[:-1]
    starts = windows.bounds[:-1]
    fresh[starts[starts < windows.bounds[1:]]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[windows.bounds]
