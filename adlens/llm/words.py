"""Hash the words of whole Arrow batches of text at once.

A word is a run of bytes other than ASCII white space, so the rule
``[^\\x20\\x09-\\x0D]+`` can be applied to UTF-8 without decoding it.  Every
word gets a 64-bit polynomial hash from running sums over the text buffer;
hashes of word sequences come from running sums over the word hashes.  Work
proceeds in slices of a few hundred kilobytes, so memory does not depend on the
length of a text beyond the hashes themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 18
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

# What a byte belongs to: 0 separates words, other kinds form words of their own.
PLAIN = np.ones(256, np.uint8)
PLAIN[[0x20, *range(0x09, 0x0E)]] = 0
SPACE = PLAIN == 0
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LETTERS_ONLY = _LETTERS.astype(np.uint8)
LETTERS_AND_SIGNS = np.where(SPACE, 0, np.where(_LETTERS, 1, 2)).astype(np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_TEXT_POWERS, _SEQUENCE_POWERS, _SECOND_POWERS = Powers(_BASE), Powers(_WORD_BASE), Powers(0xA24BAED4963EE407)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``n + 1`` offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _slices(raw: np.ndarray, offsets: np.ndarray):
    """Cut a buffer at the ends of texts or, inside a long text, at white space."""
    at, end = 0, len(raw)
    while at < end:
        to = min(at + SLICE, end)
        if to < end:
            cut = offsets[np.searchsorted(offsets, to, "right") - 1]
            if cut <= at:
                spaces = np.flatnonzero(SPACE[raw[at:to]])
                cut = at + spaces[-1] + 1 if len(spaces) else at
            while cut <= at:  # one word longer than a slice: go on to its end
                limit = offsets[np.searchsorted(offsets, at, "right")]
                spaces = np.flatnonzero(SPACE[raw[to : min(to + SLICE, limit)]])
                to = min(to + SLICE, limit)
                cut = to - min(SLICE, to - at) + spaces[0] if len(spaces) else (limit if to == limit else at)
            to = cut
        yield at, int(to)
        at = int(to)


def word_spans(raw: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the buffer; no word reaches over the end of a text."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = np.zeros(len(raw) + 2, np.uint8)
    kind[1:-1] = kinds[raw]
    change = kind[1:] != kind[:-1]
    change[offsets[(offsets > 0) & (offsets < len(raw))]] = True
    inside = kind[1:-1] > 0
    return np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of a slice of text."""
    up, down = _TEXT_POWERS.get(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(column: pa.Array, lower: bool = False, kinds: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, text after text, and the ``n + 1`` offsets of the texts.

    ``lower`` folds the letters A to Z, and no others.  ``kinds`` says what
    makes a word: any run without white space, runs of letters and digits, or
    both these and runs of other signs.
    """
    raw, offsets = text_buffer(column)
    hashes, at_byte = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _slices(raw, offsets):
        piece = LOWER[raw[a:b]] if lower else raw[a:b]
        inner = offsets[np.searchsorted(offsets, a, "right") : np.searchsorted(offsets, b, "left")] - a
        starts, ends = word_spans(piece, np.concatenate([[0], inner, [b - a]]), kinds)
        hashes.append(span_hashes(piece, starts, ends))
        at_byte.append(starts + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(at_byte), offsets, "left")


def sequence_hashes(words: np.ndarray, length: int, second: bool = False) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word.

    ``second`` picks an independent base, for a 128-bit key out of two hashes.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = (_SECOND_POWERS if second else _SEQUENCE_POWERS).get(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n])


def groups(column: pa.Array, size: int = 4_000_000) -> list[tuple[int, int]]:
    """Cut a text column into runs of rows that hold about ``size`` bytes, to bound the memory of a step."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1), len(column)]
    return [(int(a), int(b)) for a, b in zip(edges, edges[1:]) if b > a]
