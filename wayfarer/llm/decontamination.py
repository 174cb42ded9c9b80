"""Find benchmark passages in documents: a prefix-filtered set join on word shingles.

Every window of an item is the set of its shingles. A document that holds the window holds all of
them, so one necessary shingle, the window's rarest in the documents, is enough to find it: its
prefix. A document shingle that is some window's prefix fixes where that window would start; it
must fit into the document there, and then all its words are compared.

The benchmark goes to every task, which ``MAX_BENCHMARK_BYTES`` bounds; documents are read where
they lie and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import LETTERS_AND_DIGITS, mix, text_of, words_of

#: Words in a shingle; a window of fewer words is one shingle.
SHINGLE = 3
#: Text of a benchmark that may be held by every task. A larger one is to be joined part by part.
MAX_BENCHMARK_BYTES = 64 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class _Windows(NamedTuple):
    """Distinct windows of one length: their words, and the items of window i, ``items[first[i]:first[i + 1]]``."""

    words: np.ndarray
    items: np.ndarray
    first: np.ndarray


class _Prefixes(NamedTuple):
    """Sorted prefix shingles with the window each belongs to and its place there."""

    shingles: np.ndarray
    window: np.ndarray
    place: np.ndarray
    marks: np.ndarray


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                       min_item_words: int = 1) -> DataFrame:
    """Which words of each document belong to a run of ``window`` words of a benchmark item.

    Returns, for each row of ``docs``, ``doc_id``, ``n_words``, ``n_hit`` and ``items``: the ids, as
    strings in order, of the items found. An item of fewer words than ``window`` is looked for as a
    whole, if it has ``min_item_words``. Words are runs of letters and digits, ASCII capitals count
    as small letters. Null and empty texts have no words; items without words are never found; an
    item whose id is null counts towards ``n_hit`` only. Raises ValueError if the benchmark's text
    exceeds ``MAX_BENCHMARK_BYTES``.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    index = _index(docs, benchmark, item_col, item_text_col, window, min_item_words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _words(batches):
            n_hit, items = _find(words.hashes, words.first, *index.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": np.diff(words.first), "n_hit": n_hit, "items": pa.array(items, pa.list_(pa.string()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc_id {id_type}, n_words bigint, n_hit bigint, items array<string>")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 10, min_item_words: int = 5) -> DataFrame:
    """The rows of ``docs``, unchanged, in whose text ``benchmark_passages`` finds nothing.

    Items of fewer than ``min_item_words`` words are not looked for: they may be everyday phrases.
    """
    index = _index(docs.select(F.col(text_col).alias("text")), benchmark, item_col, item_text_col, window, min_item_words)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _words(batches, text_col):
            yield batch.filter(pa.array(_find(words.hashes, words.first, *index.value)[0] == 0))

    return docs.mapInArrow(keep, docs.schema)


def _index(docs: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str, window: int, min_item_words: int) -> Broadcast:
    benchmark = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text, more than {MAX_BENCHMARK_BYTES}; join it in parts")
    groups, names = _windows(benchmark.toPandas(), window, min_item_words)
    counts = _shingle_counts(docs, groups)
    return docs.sparkSession.sparkContext.broadcast(([(g, _prefixes(g, counts)) for g in groups], names))


def _words(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[tuple]:
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            yield batch, words_of(text_of(batch[text_col]), LETTERS_AND_DIGITS)


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words along the last axis, across texts too."""
    size = max(0, words.shape[-1] - n + 1)
    return mix(sum((words[..., i:i + size] * _ODD[i] for i in range(n)), np.uint64(n)))


def _windows(items: pd.DataFrame, window: int, min_item_words: int) -> tuple[list[_Windows], np.ndarray]:
    """The benchmark's windows by length, and the items' ids."""
    words = words_of(text_of(pa.array(items["text"], pa.string())), LETTERS_AND_DIGITS)
    ids, names = pd.factorize(items["item"], use_na_sentinel=True)
    by_length: dict[int, list] = {}
    for k, a, b in zip(ids.tolist(), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b > a and b - a >= min_item_words:
            n = min(window, b - a)
            by_length.setdefault(n, []).append((k, np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], n)))
    out = []
    for parts in by_length.values():
        every, of = np.unique(np.concatenate([w for _, w in parts]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([of.ravel(), np.repeat([k for k, _ in parts], [len(w) for _, w in parts])]), axis=1)
        out.append(_Windows(every, pairs[1], np.searchsorted(pairs[0], np.arange(len(every) + 1))))
    return out, np.asarray(names, object)


def _shingle_counts(docs: DataFrame, groups: list[_Windows]) -> dict[int, int]:
    """How often each shingle of the benchmark occurs in the documents."""
    wanted = {n: np.unique(np.concatenate([_runs(g.words, n).ravel() for g in groups if min(SHINGLE, g.words.shape[1]) == n]))
              for n in {min(SHINGLE, g.words.shape[1]) for g in groups}}
    held = docs.sparkSession.sparkContext.broadcast({n: (w, _marks(w)) for n, w in wanted.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {n: np.zeros(len(w), np.int64) for n, (w, _) in held.value.items()}
        for _, words in _words(batches):
            for n, (w, marks) in held.value.items():
                runs = _runs(words.hashes, n)
                runs = runs[marks[runs >> np.uint64(44)]]
                at = np.searchsorted(w, runs)
                at = at[w[np.minimum(at, len(w) - 1)] == runs]
                totals[n] += np.bincount(at, minlength=len(w))
        for n, t in totals.items():
            some = np.flatnonzero(t)
            yield pa.record_batch({"shingle": held.value[n][0][some].view(np.int64), "n": t[some]})

    found = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(found["shingle"].to_numpy(np.int64).view(np.uint64).tolist(), found["n"].tolist(), strict=True))


def _marks(shingles: np.ndarray) -> np.ndarray:
    """Which leading 20 bits occur: a quick test that most shingles of a document fail."""
    marks = np.zeros(1 << 20, np.bool_)
    marks[shingles >> np.uint64(44)] = True
    return marks


def _prefixes(group: _Windows, counts: dict[int, int]) -> _Prefixes:
    shingles = _runs(group.words, min(SHINGLE, group.words.shape[1]))
    often = np.array([counts.get(s, 0) for s in shingles.ravel().tolist()]).reshape(shingles.shape)
    place = often.argmin(axis=1)
    rarest = shingles[np.arange(len(shingles)), place]
    order = np.argsort(rarest, kind="stable")
    return _Prefixes(rarest[order], order, place[order], _marks(rarest))


def _find(words: np.ndarray, first: np.ndarray, index: list[tuple[_Windows, _Prefixes]], names: np.ndarray) -> tuple[np.ndarray, list]:
    """Words hit and items found in each text of a batch."""
    change = np.zeros(len(words) + 1, np.int64)
    pairs = []
    for group, prefix in index:
        length = group.words.shape[1]
        runs = _runs(words, min(SHINGLE, length))
        at = np.flatnonzero(prefix.marks[runs >> np.uint64(44)])
        low, high = (np.searchsorted(prefix.shingles, runs[at], side) for side in ("left", "right"))
        n = high - low
        at, entry = np.repeat(at, n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        start, window = at - prefix.place[entry], prefix.window[entry]
        doc = np.searchsorted(first, at, side="right") - 1
        fits = (start >= first[doc]) & (start + length <= first[doc + 1])
        start, window, doc = start[fits], window[fits], doc[fits]
        for i in range(length):
            same = words[start + i] == group.words[window, i]
            start, window, doc = start[same], window[same], doc[same]
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        n = group.first[window + 1] - group.first[window]
        pairs.append(np.stack([np.repeat(doc, n), group.items[np.repeat(group.first[window] - np.cumsum(n) + n, n) + np.arange(n.sum())]]))
    hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    items: list[list[str]] = [[] for _ in first[1:]]
    if pairs:
        for doc, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
            if item >= 0:
                items[doc].append(names[item])
    return hit[first[1:]] - hit[first[:-1]], [sorted(x) for x in items]
