"""Words of whole texts as NumPy arrays, without a Python object per word.

A batch of texts is one byte buffer.  A 256-entry table maps each byte to what
it counts as (0 for a separator), word edges are found by comparing neighbours,
and every word gets a 64-bit polynomial hash from one running sum: with
``S[i] = sum(b[j] * B**j for j < i)`` a word's hash is
``(S[end] - S[start]) * B**-start`` modulo 2**64, the same wherever it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 17
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Lookup table: separators count as 0, A-Z as a-z if ``lower``, other bytes as themselves plus 1."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Runs of ASCII letters, digits and any non-ASCII character, lower-cased.
ALNUM = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Runs of anything but ASCII white space, lower-cased.
SPACED = byte_table(b" \t\n\v\f\r")
#: The same with letters as they are.
EXACT = byte_table(b" \t\n\v\f\r", lower=False)


@dataclass
class Words:
    """Words of consecutive texts: byte range and hash of each, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one entry per text and a last one: words of text i are first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        def run(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)
        _powers, _inverses = run(_BASE), run(pow(_BASE, -1, 1 << 64))
    return _powers, _inverses


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow text column and the offset of each text (nulls are empty)."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(buffer: np.ndarray, table: np.ndarray, at: int) -> int:
    """End of the segment that starts at ``at``: a place where no word is cut."""
    to = at + _SEGMENT
    while to < len(buffer):
        gaps = np.flatnonzero(table[buffer[to - _SEGMENT:to]] == 0)
        if len(gaps):
            return to - _SEGMENT + int(gaps[-1]) + 1
        to += _SEGMENT
    return len(buffer)


def find_words(buffer: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts ``buffer[offsets[i]:offsets[i + 1]]`` by a byte table."""
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(buffer):
        to = _cut(buffer, table, at)
        kinds = table[buffer[at:to]]
        inside = np.zeros(to - at + 2, bool)
        inside[1:-1] = kinds != 0
        edge = np.zeros(to - at + 1, bool)
        low, high = np.searchsorted(offsets, [at, to + 1])
        edge[offsets[low:high] - at] = True
        start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        powers, inverses = _tables(to - at + 1)
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(kinds * powers[:to - at], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * inverses[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets))


def word_texts(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words ``buffer[start:end]`` as Arrow strings, with A-Z as a-z."""
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    data = buffer[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(
        pa.string())


def runs_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``, the same wherever the run stands."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])
