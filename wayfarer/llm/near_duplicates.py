"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two texts link if the shingles they share are at least ``percent`` per cent of all they have.

1. *Partition into groups.* Linked sets differ in few shingles. Deal a set's shingles into more
   bins than the largest difference allowed: then at least one bin is equal in both. Sets that
   share a bin are put into the same group, transitively, so no link crosses two groups. Of its
   bins, a set uses only as many as that argument needs, those with the rarest shingles first,
   so that passages which many documents share do not tie unlike documents together.
2. *Bound, then open.* Within a group, sets lie in a bit matrix of the group's shared shingles.
   Rows are taken in subgroups whose union is stored; a query's overlap with the union bounds its
   overlap with every member, and only subgroups that pass the bound are compared row by row.
3. Texts with the same shingles stand as one set throughout.

A group too large for one task is cut into blocks, and each task compares two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.words import mix, sets_of, shingles_of, text_of, words_of
from wayfarer.operators.components import connected_components
from wayfarer.sources.sinks import store

#: Sets of at most this size ratio share a way of dealing shingles into bins.
SIZE_STEP = 1.5
#: Shingles that take part in ordering as common ones, at most.
MAX_COMMON = 500_000
#: Sets and shingles in a block of a group.
BLOCK_SETS, BLOCK_SHINGLES = 4096, 4_000_000
_TABLE_BITS = 23
#: Bits, as a power of two, of the table that tells which texts may be in a group.
_MEMBER_BITS = 26


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group texts whose shingles of ``words`` consecutive words have a Jaccard similarity of at least ``percent`` %.

    Returns, for each row, ``doc_id`` (from ``id_col``), ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``n_links`` (rows it links to). Words
    lie between white space, ASCII capitals count as small letters, and a text with fewer words
    than a shingle is one shingle. Null, empty and blank texts have no shingles and link with
    nothing. Rows that repeat an id are rows of their own; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_sets(batches, words):
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt: set[int] = set()  # copies add nothing: a task deals each different set once
        for _, sets in _shingle_sets(batches, words):
            new = {i: s for s in sets if len(s) and (i := _set_id(s)) not in dealt}
            dealt.update(new)
            bins = [_bins(s, percent, common.value) for s in new.values()]
            yield pa.record_batch({
                "set_id": np.repeat(np.fromiter(new, np.int64, len(new)), [len(b) for b in bins]),
                "bin": np.concatenate([np.zeros(0, np.uint64), *bins]).view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = store(docs.mapInArrow(describe, f"doc_id {id_type}, set_id bigint, n_shingles bigint"), "shingle-sets")

    # One row for each different set.
    sets = store(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n")), "distinct-sets")
    # Bins are by far the most rows. They are made anew from the texts rather than stored, and shuffled once.
    in_bin = docs.select("text").mapInArrow(deal, "set_id bigint, bin bigint")
    smallest = F.first("set_id").over(Window.partitionBy("bin").orderBy("set_id"))
    groups = connected_components(in_bin.select(F.col("set_id").alias("a"), smallest.alias("b")).where("a != b"))
    links = _verified_links(docs, sets, groups, words, percent).checkpoint()
    roots = connected_components(links.select("a", "b").where("b is not null"))
    n_links = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("others"))

    sets = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    sets = sets.join(smallest, "root").join(n_links, "set_id", "left")
    out = described.select("doc_id", "set_id", "n_shingles").join(
        sets.select("set_id", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "set_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                      F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, without near duplicates: of each group, the smallest id stays.

    Rows that repeat both id and text count once. Rows with one id and different texts stay if any
    of them is to stay.
    """
    groups = near_duplicates(docs, id_col, text_col, words, percent)
    stays = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    special = store(groups.groupBy("doc_id").agg(stays.alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1"), "special-ids")
    # Each row as a whole, so that its columns may have any names.
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    marked = whole.join(special, whole["id"].eqNullSafe(special["doc_id"]), "left")
    repeated = marked.where("stays and rows > 1").dropDuplicates(["id", "text"])
    return marked.where("rows is null").unionByName(repeated).select("row.*")


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            yield batch, sets_of(*shingles_of(words_of(text_of(batch["text"])), words))


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """A table, by a shingle's leading bits, that marks shingles found in many documents.

    Each task reports the shingles that repeat among its own documents. It only orders the bins:
    a shingle that is missing or marked in error costs time, never a link.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            h = np.sort(np.concatenate(held or [np.zeros(0, np.uint64)]))
            held.clear()
            starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
            counts = np.diff(np.append(starts, len(h)))
            many = counts > 1
            return pa.record_batch({"shingle": h[starts[many]].view(np.int64), "n": counts[many]})

        for _, sets in _shingle_sets(batches, words):
            held += sets
            if sum(map(len, held)) > BLOCK_SHINGLES:
                yield flush()
        yield flush()

    found = docs.select("text").mapInArrow(repeated, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = found.where("n >= 8").orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).select("shingle").toPandas()
    table = np.zeros(1 << _TABLE_BITS, np.bool_)
    table[top["shingle"].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - _TABLE_BITS)] = True
    return table


@lru_cache(4096)
def _size_classes(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(class, bins that may differ, bins) for every class in which a set of this size may find a partner.

    A class holds pairs by the size of their smaller set.
    """
    k = int(np.floor(np.log(size) / np.log(SIZE_STEP) + 1e-9))
    out = []
    while k >= 0 and 100 * (top := int(np.ceil(SIZE_STEP ** (k + 1) - 1e-9)) - 1 + (k == 0)) >= percent * size:
        if differ := (100 - percent) * top // percent:
            out.append((k, differ, differ + 1 + differ // 2))
        k -= 1
    return out


def _bins(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of the bins by which this set is to meet its partners."""
    out = [np.zeros(0, np.uint64)]
    for k, differ, n in _size_classes(len(shingles), percent) if len(shingles) else ():
        at = (shingles % np.uint64(n)).astype(np.int64)
        rare = np.bincount(at, weights=~common[shingles >> np.uint64(64 - _TABLE_BITS)], minlength=n)
        quality = 4 * rare + np.bincount(at, minlength=n)
        content = np.zeros(n, np.uint64)
        np.add.at(content, at, shingles)
        content = mix(content + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k * 1_000_003))
        out.append(content[np.lexsort((content, quality))[-differ - 1:]])
    return np.concatenate(out)


def _verified_links(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows ``a, b, n_links``: links that hold the linked sets of each task together, and counts of all links of set ``a``."""
    members = sets.join(groups, sets["set_id"] == groups["node"]).select("set_id", "first_id", "copies", "n", "root").checkpoint()
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    members = store(members, "groups")
    n_members = members.count()
    docs = _likely_members(docs, members)
    found = docs.join(members, docs["doc_id"].eqNullSafe(members["first_id"]))
    # Every two blocks of a group meet in one task; groups of one block share tasks.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = found.withColumn("other", other).withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(1 + n_members // 1000))).otherwise(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = sets_of(*shingles_of(words_of(text_of(pa.array(rows["text"], pa.string()))), words))
        right = [i for i, (s, k) in enumerate(zip(shingles, rows["set_id"], strict=True)) if len(s) and _set_id(s) == k]
        rows = rows.assign(at=range(len(rows))).iloc[right].drop_duplicates(["root", "set_id"])
        out = [_compare_group([shingles[i] for i in g["at"]], g, percent) for _, g in rows.groupby("root", sort=False) if len(g) > 1]
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "n_links": []})

    return found.select("task", "root", "set_id", "copies", "block", "text").groupBy("task").applyInPandas(compare, "a bigint, b bigint, n_links bigint")


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id in ``members``, and few others, so that a join moves no more texts than it needs.

    Ids are looked up by hash in a bit table, which has one size however many members there are.
    """
    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << _MEMBER_BITS))

    cells = members.select(slot("first_id").alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas()
    table = np.zeros(1 << _MEMBER_BITS - 6, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    held = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((held.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return docs.where(marked(slot("doc_id")))


def _compare_group(shingles: list[np.ndarray], rows: pd.DataFrame, percent: int, subgroup: int = 32) -> pd.DataFrame:
    ids, copies, block = (rows[c].to_numpy(np.int64) for c in ("set_id", "copies", "block"))
    two = block.min() != block.max()  # then only pairs across the blocks are this task's
    size = np.array([len(s) for s in shingles])
    order = np.lexsort((ids, size))  # sets of like size make tight subgroups
    ids, copies, block, size, shingles = ids[order], copies[order], block[order], size[order], [shingles[i] for i in order]
    every, column, seen = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1
    width = int(shared[-1]) // 64 + 1
    row = np.repeat(np.arange(len(size)), size)
    keep = seen[column] > 1
    matrix = np.zeros((len(size), width), np.uint64)
    bit = shared[column[keep]]
    np.bitwise_or.at(matrix, (row[keep], bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))

    root = np.arange(len(size))
    n_links = np.zeros(len(size), np.int64)
    for at in range(0, len(size), subgroup):
        union = np.bitwise_or.reduce(matrix[at:at + subgroup], axis=0)
        # Shared shingles are at least percent % of the larger set, of all subgroup members the smallest too.
        need = percent * np.maximum(size, size[at])
        near = np.flatnonzero((percent * size <= 100 * size[min(at + subgroup, len(size)) - 1]) & (percent * size[at] <= 100 * size))
        near = near[100 * np.bitwise_count(matrix[near] & union).sum(axis=1, dtype=np.int64) >= need[near]]
        for i in range(at, min(at + subgroup, len(size))):
            q = near[near > i]
            if two:
                q = q[block[q] != block[i]]
            if not len(q):
                continue
            both = np.bitwise_count(matrix[q] & matrix[i]).sum(axis=1, dtype=np.int64)
            q = q[100 * both >= percent * (size[q] + size[i] - both)]
            if len(q):
                n_links[i] += copies[q].sum()
                n_links[q] += copies[i]
                tops = np.unique(np.append(root[q], root[i]))
                if len(tops) > 1:
                    root[np.isin(root, tops)] = tops[0]
    linked = np.flatnonzero(n_links)
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n_links": n_links[linked]})
