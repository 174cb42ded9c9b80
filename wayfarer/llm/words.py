"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

Python strings are never made: the UTF-8 bytes of a batch are split and hashed with array
operations, about ten nanoseconds a byte. A word is a run of bytes that are not separators;
separators are ASCII, so multi-byte characters stay whole. ASCII capitals count as small letters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _table(*separators: tuple[int, int]) -> bytes:
    return bytes(not any(a <= b <= z for a, z in separators) for b in range(256))


#: By byte: whether it belongs to a word, capitals like small letters; for the two definitions of a word in use.
BETWEEN_SPACES = _table((0x20, 0x20), (0x09, 0x0D))
LETTERS_AND_DIGITS = _table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: Small letters for capitals, and one more so that no byte counts nothing; UTF-8 has no byte 255.
_CODE = bytes(min(255, (b + 32 if 65 <= b <= 90 else b) + 1) for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 15
_PLACE = np.random.default_rng(20240502).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _SPAN + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _SPAN + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Text(NamedTuple):
    """The bytes of a text column and where each text begins; the last offset is the end."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashes and byte spans of all words of a batch; text i has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_of(column: pa.Array | pa.ChunkedArray) -> Text:
    """The bytes of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return Text(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Text(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def words_of(text: Text, in_word: bytes = BETWEEN_SPACES) -> Words:
    """Split and hash the words of every text."""
    data, offsets = text
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    raw = data.tobytes()
    codes = np.frombuffer(raw.translate(_CODE), np.uint8)
    inside = np.frombuffer(raw.translate(in_word), np.bool_)
    change = np.empty(len(data) + 1, np.bool_)
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    change[0], change[-1] = inside[0], inside[-1]
    bounds = np.flatnonzero(change)
    starts, ends = bounds[0::2], bounds[1::2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    edges = np.unique(edges[inside[edges] & inside[edges - 1]])  # texts that meet within a run
    if len(edges):
        starts, ends = np.sort(np.concatenate([starts, edges])), np.sort(np.concatenate([ends, edges]))
    hashes = np.empty(len(starts), np.uint64)
    sums = np.zeros(_SPAN + 1, np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + _SPAN, side="right"))
        if to <= at:  # one word longer than a span
            hashes[at] = _long_word(codes[base:ends[at]])
            at += 1
            continue
        n = ends[to - 1] - base
        np.cumsum(codes[base:base + n] * _UP[:n], out=sums[1:n + 1])
        s, e = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def _long_word(codes: np.ndarray) -> np.uint64:
    total, shift = 0, 1
    for i in range(0, len(codes), _SPAN):
        part = codes[i:i + _SPAN]
        total += int((part * _UP[:len(part)]).sum(dtype=np.uint64)) * shift
        shift = shift * int(_UP[_SPAN]) % 2**64
    return np.uint64(total % 2**64)


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words in each text, and where each text's begin.

    A text of fewer words, but not none, has one run: all of its words.
    """
    counts = np.diff(words.first)
    h, short = words.hashes, np.flatnonzero((counts > 0) & (counts < n))
    runs = np.zeros(0, np.uint64)
    if len(h) >= n:
        runs = h[:len(h) - n + 1] * _PLACE[0]
        for i in range(1, n):
            runs += h[i:len(h) - n + 1 + i] * _PLACE[i % 64]
    keep = np.ones(len(runs), np.bool_)
    for back in range(1, n):  # runs that would reach into the next text
        at = words.first[1:] - back
        at = at[(at >= words.first[:-1]) & (at < len(runs))]
        keep[at] = False
    sizes = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(sizes)])
    runs = runs[keep]
    if len(short):
        whole = [(h[words.first[i]:words.first[i + 1]] * _PLACE[:counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i]) for i in short]
        runs = np.insert(runs, first[short] - np.arange(len(short)), whole)
    return mix(runs), first


def sets_of(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The distinct hashes of each text, sorted."""
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        h = np.sort(hashes[a:b])
        out.append(h[np.concatenate([[True], h[1:] != h[:-1]])] if b > a else h)
    return out
