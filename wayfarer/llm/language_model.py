"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

The filter holds, for each n-gram, its count on a logarithmic scale: level 1, 2, ... up to the
count's own level are entered one by one. A count is read by asking for level after level until one
is missing, so an n-gram that was never counted usually costs one question. Errors can only raise a
level, and seldom by more than one.

The filter goes to every task and holds every word and pair that was counted. If it would exceed
``MAX_FILTER_BYTES``, the texts are read several times, each time with the filter of other words and
of the pairs that end in them; what each adds to a text's score is summed up. Words of a text that
were counted exactly (for the add-constant unigram score) are found among the most frequent ones,
which go to every task, or else by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import Text, mix, text_of, words_of
from wayfarer.session import fresh_work_dir

MAX_FILTER_BYTES = 256 << 20
#: Bits of the filter for each entry, questions to it for each, and bytes that are built at once.
BITS, PROBES, PART_BYTES = 10, 5, 1 << 20
_IN_PART = np.uint64(8 * PART_BYTES - 1)
#: Levels to a doubling of the count.
STEPS = 2
#: Words whose exact counts every task holds.
MAX_FREQUENT = 300_000
#: Weight of the unigram model, in occurrences of the first word of a pair.
PRIOR = 20.0
_END = np.uint64(0x5851F42D4C957F2D)
#: The first bits of a gram are those of its last word and choose the filter that holds it.
_GROUP_BITS = 12
_REST = np.uint64(64 - _GROUP_BITS)
_FLUSH = 4_000_000


def _tokens(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each with its end, and where each text begins."""
    words = words_of(text)
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The pair that each token ends; a text's first token follows an end."""
    before = np.append(_END, tokens[:-1]) if len(tokens) else tokens
    return tokens >> _REST << _REST | mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(_GROUP_BITS)


def _level(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(STEPS * np.log2(count) + 1e-9).astype(np.int64)


def _means() -> np.ndarray:
    """By level, the mean of the whole counts that share it. Where there are none, the filter has raised a level by mistake, and the one below holds."""
    out = [0.0]
    for level in range(1, 63 * STEPS):
        least, end = (math.ceil(2.0 ** (k / STEPS) - 1e-6) for k in (level - 1, level))
        out.append((least + end - 1) / 2 if end > least else out[-1])
    return np.array(out)


_MEANS = _means()


def _count_of(level: np.ndarray) -> np.ndarray:
    return _MEANS[np.minimum(level, len(_MEANS) - 1)]


def _walk(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The first bit to set or ask for and the step to the next, both to be taken within the gram's part of the filter."""
    h = mix(grams + np.uint64(level * 0xC2B2AE3D27D4EB4F % 2**64))
    return h, (h >> np.uint64(32)) | np.uint64(1)


class CountFilter:
    """Reads approximate counts. The filter's parts are chosen by a gram's hash."""

    def __init__(self, parts: np.ndarray):
        self.parts = parts  # one row of bytes for each

    def levels(self, grams: np.ndarray) -> np.ndarray:
        out, held = np.zeros(len(grams), np.int64), self.parts.reshape(-1)
        open_at, part = np.arange(len(grams)), grams % np.uint64(len(self.parts)) * np.uint64(PART_BYTES)
        level = 1
        while len(open_at):
            bit, step = _walk(grams[open_at], level)
            for _ in range(PROBES):
                at = bit & _IN_PART
                found = np.flatnonzero(held[part[open_at] + (at >> np.uint64(3))] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                open_at, step = open_at[found], step[found]
                bit = bit[found] + step
            out[open_at] = level
            level += 1
        return out


def _count_grams(docs: DataFrame) -> DataFrame:
    """``gram, n, pair``: how often each word and each pair occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], []]

        def flush() -> Iterator[pa.RecordBatch]:
            for pair, parts in enumerate(held):
                h = np.sort(np.concatenate(parts or [np.zeros(0, np.uint64)]))
                starts = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
                n = np.diff(np.append(starts, len(h)))
                for i in range(0, len(starts), 100_000):
                    s = slice(i, i + 100_000)
                    yield pa.record_batch({"gram": h[starts[s]].view(np.int64), "n": n[s], "pair": pa.array(np.full(len(n[s]), pair == 1))})
                parts.clear()

        for whole in batches:
            for at in range(0, len(whole), 500):
                tokens, first = _tokens(text_of(whole.slice(at, 500)["text"]))
                held[0].append(tokens)
                held[1].append(_pairs(tokens, first))
                if sum(map(len, held[0])) > _FLUSH:
                    yield from flush()
        yield from flush()

    return docs.select("text").mapInArrow(count, "gram bigint, n bigint, pair boolean").groupBy("pair", "gram").agg(F.sum("n").alias("n"))


def _entries() -> Column:
    """The level of a gram's count, which is also the number of its entries."""
    return F.floor(F.log2("n") * STEPS + 1e-9) + 1


def _shares(grams: DataFrame) -> list[tuple[int, int, int]]:
    """Ranges of groups whose filters stay within the greatest size, if a group alone does, and the entries of each."""
    group = F.shiftrightunsigned("gram", int(_REST)).alias("group")
    shares = [(0, 0, 0)]
    for row in grams.groupBy(group).agg(F.sum(_entries()).alias("entries")).orderBy("group").collect():
        low, _, held = shares[-1]
        if held and (held + row["entries"]) * BITS > 8 * MAX_FILTER_BYTES:
            shares[-1] = (low, row["group"], held)
            low, held = row["group"], 0
            shares.append((low, low, held))
        shares[-1] = (low, row["group"] + 1, held + row["entries"])
    return [*shares[:-1], (shares[-1][0], 1 << _GROUP_BITS, shares[-1][2])]


def _build_filter(grams: DataFrame, total: int | None = None) -> CountFilter:
    """Enter all grams; ``total`` is the number of their entries, if known."""
    if total is None:
        total = grams.agg(F.sum(_entries())).first()[0] or 0
    n_parts = 1 + total * BITS // (8 * PART_BYTES)

    def build(rows: pa.Table) -> pa.Table:
        bits = np.zeros(8 * PART_BYTES, np.bool_)
        h, level = rows["gram"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        for k in range(1, int(level.max()) + 1):
            h, level = h[level >= k], level[level >= k]
            bit, step = _walk(h, k)
            for _ in range(PROBES):
                bits[bit & _IN_PART] = True
                bit += step
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    # The remainder of an unsigned hash, of which Spark sees the signed value.
    signed = F.pmod(F.pmod("gram", F.lit(n_parts)) + F.when(F.col("gram") < 0, F.lit(2**64 % n_parts)).otherwise(0), F.lit(n_parts))
    built = grams.select(signed.alias("part"), "gram", _entries().alias("level")).groupBy("part").applyInArrow(build, "part bigint, bits binary")
    parts = np.zeros((n_parts, PART_BYTES), np.uint8)
    for row in built.toLocalIterator():
        parts[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(parts)


def _frequent(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens, sorted by hash, and their counts: all from that count on from which there are at most MAX_FREQUENT."""
    step = F.floor(8 * F.log2("n")).alias("step")
    total, least = 0, 2**62
    for row in tokens.groupBy(step).agg(F.count("*").alias("types"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        if (total := total + row["types"]) > MAX_FREQUENT:
            break
        least = row["n"]
    table = tokens.where(F.col("n") >= least).toArrow()
    names, counts = (table[c].to_numpy().astype(np.int64) for c in ("gram", "n"))
    order = np.argsort(names.view(np.uint64))
    return names.view(np.uint64)[order], counts[order]


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    Tokens are words between white space, ASCII capitals as small letters, and one end for each
    text; null and empty texts have only the end. Returns, for each row, ``doc_id, n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    single tokens, 0.1 added to each count and one unseen token allowed for) and ``score`` (log10
    probability by pairs of tokens, single ones as the prior). Without training rows, every token is
    unseen. Rows may repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    at = fresh_work_dir(spark, "language-model")
    _count_grams(docs.where(training).select(F.col(text_col).alias("text"))).write.parquet(f"{at}/grams")
    grams = spark.read.parquet(f"{at}/grams")
    tokens = grams.where("not pair").select("gram", "n")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shares, frequent = _shares(grams), _frequent(tokens)
    spread = np.log10(total + 0.1 * (distinct + 1))

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    for number, (low, high, entries) in enumerate(shares):
        own = grams if len(shares) == 1 else grams.where(F.shiftrightunsigned("gram", int(_REST)).between(low, high - 1))
        model = spark.sparkContext.broadcast((None if number else frequent, _build_filter(own, entries)))

        def score(batches: Iterator[pa.RecordBatch], model: Broadcast = model, low: int = low, high: int = high) -> Iterator[pa.RecordBatch]:
            exact, count_filter = model.value
            for whole in batches:
                for start in range(0, len(whole), 500):
                    yield _score_batch(whole.slice(start, 500), exact, count_filter, low, high, total, distinct)

        if number:
            docs.select("text").mapInArrow(score, "text_key bigint, score double").write.parquet(f"{at}/more/share={number}")
        else:
            docs.mapInArrow(score, f"doc_id {id_type}, text_key bigint, score double, n_tokens bigint, n_known bigint, logs double, "
                            "rare array<bigint>").write.parquet(f"{at}/scored")
        model.destroy()
    scored = spark.read.parquet(f"{at}/scored")
    if len(shares) > 1:  # equal texts have equal scores
        more = spark.read.parquet(f"{at}/more").dropDuplicates(["text_key", "share"]).groupBy("text_key").agg(F.sum("score").alias("more_score"))
        scored = scored.join(more, "text_key").withColumn("score", F.col("score") + F.col("more_score")).drop("more_score")
    # Tokens that are not among the frequent ones, once for each different text.
    rare = scored.where(F.size("rare") > 0).select("text_key", "rare").dropDuplicates(["text_key"]).select("text_key", F.explode("rare").alias("gram"))
    found = rare.join(tokens, "gram", "left").groupBy("text_key").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs"))
    return scored.join(found, "text_key", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(spread))).alias("base_score"), "score")


def _score_batch(batch: pa.RecordBatch, frequent: tuple[np.ndarray, np.ndarray] | None, count_filter: CountFilter, low: int, high: int,
                 total: int, distinct: int) -> pa.RecordBatch:
    """What the words of groups ``low`` to ``high`` add to each text's score and, given the frequent words, the exact counts."""
    tokens, first = _tokens(text_of(batch["text"]))
    each, of = _distinct(tokens)
    group = each >> _REST
    here = (group >= np.uint64(low)) & (group < np.uint64(high))
    single = np.zeros(len(each))
    single[here] = _count_of(count_filter.levels(each[here]))
    at = np.flatnonzero(here[of])
    pairs, of_pair = _distinct(_pairs(tokens, first)[at])
    both, single = _count_of(count_filter.levels(pairs))[of_pair], single[of[at]]
    alone = (single + 0.1) / (total + 0.1 * (distinct + 1))
    # A pair's chance is divided by the count of its first word. A text's first words are, in all, its
    # last words, as it follows an end and has one; so each pair can take the count of its last word.
    p = (np.minimum(both, single) + PRIOR * alone) / (single + PRIOR)
    logs = np.zeros(len(tokens))
    logs[at] = np.log10(np.minimum(p, 1.0))

    weights = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    key = np.add.reduceat(mix(tokens + mix(weights.astype(np.uint64))), first[:-1])
    out = {"text_key": key.view(np.int64), "score": np.add.reduceat(logs, first[:-1])}
    if frequent is None:
        return pa.record_batch(out)

    names, counts = frequent
    at = np.minimum(np.searchsorted(names, each), max(0, len(names) - 1))
    hit = names[at] == each if len(names) else np.zeros(len(each), np.bool_)
    exact = np.where(hit, counts[at] if len(names) else 0, 0)
    logs = np.where(hit, np.log10(exact + 0.1), 0.0)[of]
    rare = tokens[~hit[of]]
    sizes = np.diff(np.append(0, np.cumsum(~hit[of]))[first])
    return pa.record_batch({"doc_id": batch["doc_id"], **out} | {
        "n_tokens": np.diff(first), "n_known": np.add.reduceat(hit[of].astype(np.int64), first[:-1]), "logs": np.add.reduceat(logs, first[:-1]),
        "rare": pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), rare.view(np.int64))})


def _distinct(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and, for each of ``h``, its place among them."""
    order = np.argsort(h)
    new = np.append(True, h[order][1:] != h[order][:-1])
    of = np.empty(len(h), np.int64)
    of[order] = np.cumsum(new) - 1
    return h[order][new], of
