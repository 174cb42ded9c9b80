"""Token counts of texts under a byte-pair vocabulary with word ends, without making the tokens.

Words are counted once per worker and remembered. Those not yet known are merged together: their
symbols lie one after another in one array, and each pass merges, in every word at once, all
occurrences of that word's lowest-ranked pair, until no word has a pair left. The symbols that
survive are the tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words a worker remembers; then it starts anew.
MAX_KNOWN = 1_000_000
#: Bytes from which a word is merged on its own.
LONG_WORD = 500
_NONE = np.iinfo(np.int64).max
#: White space to str.split but not to the vocabulary's pattern.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class Vocabulary(NamedTuple):
    """Merges sorted by pair (``left * size + right``), symbols of bytes within and at the end of a word, how to split texts."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    size: int
    pattern: str
    special: list[str]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; without ``path``, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.

    Raises ValueError if the file describes another kind of tokenizer.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    model, steps = spec["model"], [x["type"] for x in spec["normalizer"].get("normalizers", [])]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or steps != ["NFC", "Replace", "Lowercase"]:
        raise ValueError("not a lower-case byte-pair vocabulary with word ends")
    ids, size = model["vocab"], len(model["vocab"])
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges])
    order = np.argsort(pairs)
    letters = _byte_letters()
    return Vocabulary(pairs[order], order, np.array([ids[a + b] for a, b in merges])[order],
                      np.array([ids[c] for c in letters]), np.array([ids[c + "</w>"] for c in letters]), size,
                      spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], [t["content"] for t in spec["added_tokens"]])


def _byte_letters() -> list[str]:
    """The characters that stand for bytes: printable Latin-1 ones for themselves, the others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def count_symbols(words: list[bytes], v: Vocabulary) -> np.ndarray:
    """Tokens of each word; no word may be empty."""
    long_words = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
    if long_words:
        out = np.empty(len(words), np.int64)
        out[long_words] = [_count_long(words[i], v) for i in long_words]
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        out[short] = count_symbols([words[i] for i in short], v)
        return out
    sizes = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols = v.inner[data]
    last = np.cumsum(sizes) - 1
    symbols[last] = v.final[data[last]]
    out, at = np.ones(len(words), np.int64), np.arange(len(words))
    while len(at):
        starts = np.cumsum(sizes) - sizes
        pairs = symbols[:-1] * v.size + symbols[1:]
        found = np.minimum(np.searchsorted(v.pairs, pairs), len(v.pairs) - 1)
        ranks = np.append(np.where(v.pairs[found] == pairs, v.ranks[found], _NONE), _NONE)
        ranks[starts + sizes - 1] = _NONE  # a word's last symbol has no right neighbour
        lowest = np.minimum.reduceat(ranks, starts)
        merge = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != _NONE))
        new_run = np.append(True, np.diff(merge) != 1)[:len(merge)]  # in "aaa", the first pair wins
        offset = np.arange(len(merge)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1] if len(merge) else merge
        merge = merge[offset % 2 == 0]
        symbols[merge] = v.merged[found[merge]]
        out[at] = sizes
        keep = np.repeat(lowest != _NONE, sizes)
        keep[merge + 1] = False
        sizes = sizes - np.bincount(np.searchsorted(starts, merge, side="right") - 1, minlength=len(sizes))
        at, sizes, symbols = at[lowest != _NONE], sizes[lowest != _NONE], symbols[keep]
    return out


def _count_long(word: bytes, v: Vocabulary) -> int:
    """Tokens of one long word: places wait by the rank of the pair that begins there, and a merge touches only its neighbours.

    A merged symbol's pairs rank after the merge that made it, so every rank comes up once.
    """
    data = np.frombuffer(word, np.uint8)
    symbols, n = np.append(v.inner[data[:-1]], [v.final[data[-1]], 0]), len(data)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def pair_at(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = symbols[places] * v.size + symbols[after[places]]
        found = np.minimum(np.searchsorted(v.pairs, pairs), len(v.pairs) - 1)
        return np.where((v.pairs[found] == pairs) & (after[places] < n), v.ranks[found], _NONE), found

    def wait(places: np.ndarray) -> None:
        rank, _ = pair_at(places)
        places, rank = places[rank != _NONE], rank[rank != _NONE]
        order = np.argsort(rank, kind="stable")
        places, rank = places[order], rank[order]
        starts = np.flatnonzero(np.append(True, np.diff(rank) != 0))[:len(rank)]
        for r, at in zip(rank[starts].tolist(), np.split(places, starts[1:]), strict=False):
            if r not in waiting:
                heappush(ranks, r)
            waiting.setdefault(r, []).append(at)

    wait(np.arange(n - 1))
    tokens = n
    while ranks:
        r = heappop(ranks)
        at = np.unique(np.concatenate(waiting.pop(r)))
        at = at[after[at] > 0]
        rank, found = pair_at(at)
        at, found = at[rank == r], found[rank == r]
        if not len(at):
            continue
        new_run = np.append(True, at[1:] != after[at[:-1]])  # in "aaa", the first pair wins
        offset = np.arange(len(at)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
        at, found = at[offset % 2 == 0], found[offset % 2 == 0]
        gone = after[at]
        symbols[at], after[at] = v.merged[found], after[gone]
        before[after[at]] = at
        after[gone] = 0  # no symbol stands there any more
        tokens -= len(at)
        wait(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
    return tokens


class _Counter:
    """Counts tokens of texts; knows the runs of text between white space that it has seen."""

    def __init__(self, v: Vocabulary):
        self.v, self.known = v, {}
        self.word = regex.compile(v.pattern)
        self.special = regex.compile("|".join(map(regex.escape, v.special)) or r"(?!)")

    def runs(self, text: str) -> tuple[int, list[str]]:
        """Special tokens in the text, and the runs of all else."""
        extra = 0
        if any(s in text for s in self.v.special):
            parts = self.special.split(text)
            extra, text = len(parts) - 1, " ".join(parts)
        if any(s in text for s in _SEPARATORS):
            return extra, regex.split(r"\s+", text)
        return extra, text.split()

    def count(self, texts: list[str | None]) -> list[int]:
        split = [self.runs(t or "") for t in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        if new := list({r for _, runs in split for r in runs if r not in self.known}):
            # Letters are lowered one by one, so a sigma at a word's end is like any other.
            words = [[w.encode() for w in self.word.findall(unicodedata.normalize("NFC", r).replace("Σ", "σ").lower())] for r in new]
            sizes = np.array([len(w) for w in words])
            counts = np.append(0, np.cumsum(count_symbols([w for ws in words for w in ws], self.v)))
            ends = np.cumsum(sizes)
            self.known.update(zip(new, (counts[ends] - counts[ends - sizes]).tolist(), strict=True))
        get = self.known.__getitem__
        return [extra + sum(map(get, runs)) for extra, runs in split]


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row: the text's UTF-8 bytes and its tokens, none added.

    A special token's name within a text is that one token. Null and empty texts have none.
    Rows may repeat; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(held.value)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                       "n_tokens": pa.array(counter.count(batch["text"].to_pylist()), pa.int64())})

    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
