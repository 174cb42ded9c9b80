"""Find stretches of a text in which the same words come again and again, and keep each once.

A run of period ``q`` repeats its first ``q`` words. Periods are searched scale by scale, each scale
twice as long as the one before. Blocks of words as long as the scale's longest period are hashed,
and of each window of blocks the least hash is kept. Within a run these minima lie a period apart,
so two neighbouring minima with equal blocks give a period and a place; from there, words are compared
in both directions until the run ends. Periods up to ``SHORT`` have runs too short for that: words are
compared with those 1, 2, ... places on. All texts of a batch lie one after another in one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import mix

#: Periods found by comparing every word with the one that far on; a power of two.
SHORT = 8
#: A run has at least this many words, and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Text that is treated at once, unless one text alone is longer.
CHUNK_BYTES = 4 << 20
_RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run's repeats taken out.

    Returns, for each row, ``doc_id, runs`` (``start``, ``length`` and smallest ``period`` in words, in
    order of start and period) and ``collapsed``. A run cannot be made longer at either end. Words lie
    between white space and count from 0; of every run, the first period stays, and the words that
    stay are joined by single spaces. Null, empty and blank texts have no runs and an empty
    ``collapsed``. Rows may repeat; other columns are ignored. Memory grows with the longest text:
    about 200 bytes a word.
    """
    runs_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole):
                words = [(t or b"").split() for t in batch["text"].to_pylist()]
                sizes = np.array([len(w) for w in words], np.int64)
                hashes = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, sizes.sum()).view(np.uint64)
                first = np.append(0, np.cumsum(sizes))
                doc, start, length, period = find_runs(hashes, first)
                stays = _outside_repeats(first[doc] + start, length, period, len(hashes))
                kept = [b" ".join(compress(w, stays[a:a + len(w)].tolist())) for w, a in zip(words, first.tolist(), strict=False)]
                structs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(runs_type.value_type))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(words) + 1)), pa.int32()), structs)
                yield pa.record_batch({"doc_id": batch["doc_id"], "runs": runs, "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {_RUN}, collapsed string")


def text_chunks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``max_bytes`` of text, or one longer text."""
    at, held = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()):
        if i > at and held + size > max_bytes:
            yield batch.slice(at, i - at)
            at, held = i, 0
        held += size
    if at < len(batch):
        yield batch.slice(at)


def _outside_repeats(start: np.ndarray, length: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` words, whether no run holds it after that run's first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) == 0


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs; text i has the word hashes ``words[first[i]:first[i + 1]]``."""
    sizes = np.diff(first)
    # A mark that occurs nowhere else ends each text, so nothing repeats across two texts.
    marks = mix(np.arange(len(sizes), dtype=np.uint64) + np.uint64(0xA5A5_5A5A_0000_0001))
    words = np.insert(words, first[1:], marks)
    place = np.arange(len(words))
    begins = first[:-1] + np.arange(len(sizes))
    found = [_short_runs(words, period) for period in range(1, SHORT + 1)]

    sizes, of_text = sizes + 1, np.repeat(np.arange(len(sizes)), sizes + 1)
    blocks, span = words, 1
    while span < 2 * SHORT:
        blocks, span = _doubled(blocks, span), 2 * span
    half = SHORT
    while True:
        long_enough = sizes > MIN_PERIODS * (half + 1)
        if not long_enough.any():
            break
        stays = long_enough[of_text]
        if not stays.all():
            words, place, of_text, blocks = words[stays], place[stays], of_text[stays], blocks[stays[:len(blocks)]]
        found.append([(place[a], n, q) for a, n, q in _long_runs(words, blocks, half)])
        blocks, half = _doubled(blocks, 2 * half), 2 * half

    start, length, period = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3).T
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch of period 3 also repeats every 6 words; the smallest period counts.
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    doc = np.searchsorted(begins, start, side="right") - 1
    return doc, start - begins[doc], length, period


def _short_runs(words: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[:len(same) - 2]
    edges = np.flatnonzero(np.diff(same))
    start, length = edges[0::2], edges[1::2] - edges[0::2] + period
    keep = length >= max(MIN_WORDS, MIN_PERIODS * period)
    return [(a, n, period) for a, n in zip(start[keep].tolist(), length[keep].tolist(), strict=True)]


def _doubled(blocks: np.ndarray, span: int) -> np.ndarray:
    """Hashes of blocks of ``2 * span`` words, given those of ``span``."""
    return mix(blocks[:-span] * np.uint64(0x9E3779B97F4A7C15) + blocks[span:]) if len(blocks) > span else blocks[:0]


def _minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where the least hash of each window stands, the first if several are equal."""
    n = len(hashes)
    if n < window:
        return np.zeros(0, np.int64)
    keys = np.full(-(-n // window) * window, np.iinfo(np.uint64).max)
    keys[:n] = hashes >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    keys = keys.reshape(-1, window)
    # A window ends one stretch of ``window`` places and begins the next.
    from_start = np.minimum.accumulate(keys, axis=1).reshape(-1)[window - 1:n]
    to_end = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].reshape(-1)[:n - window + 1]
    at = (np.minimum(from_start, to_end) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at[np.append(True, at[1:] != at[:-1])]


def _long_runs(words: np.ndarray, blocks: np.ndarray, half: int) -> list[tuple[int, int, int]]:
    """Runs with a period above ``half`` and up to twice that, given the hashes of blocks of that many words."""
    at = _minima(blocks, half)
    at = at[np.argsort(blocks[at], kind="stable")]
    lag = np.diff(at)
    seeds = np.flatnonzero((blocks[at[1:]] == blocks[at[:-1]]) & (lag > half) & (lag <= 2 * half))
    at, lag = at[seeds], lag[seeds]
    order = np.lexsort((at, lag))
    out, last, end, backwards = [], 0, 0, words[::-1]
    for i, q in zip(at[order].tolist(), lag[order].tolist(), strict=True):
        if q == last and i < end:
            continue  # in the stretch found before
        back = len(words) - i - q
        start, last, end = i - (_differ(backwards, back, q) - back), q, _differ(words, i, q)
        if end - start + q >= MIN_PERIODS * q:
            out.append((start, end - start + q, q))
    return out


def _differ(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word is not the one ``lag`` places on."""
    size = 64
    while True:
        ahead = words[at + lag:at + lag + size]
        different = ahead != words[at:at + len(ahead)]
        if different.any():
            return at + int(different.argmax())
        at += len(ahead)
        if len(ahead) < size:
            return at
        size *= 2
