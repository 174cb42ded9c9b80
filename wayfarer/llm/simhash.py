"""Group texts whose SimHash fingerprints differ in a few bits, by search in BK-trees.

Fingerprints that differ in two bits agree in at least two of their four blocks of 16 bits, so each is
put into six shards, one for each two blocks. A shard is a BK-tree: the children of a
fingerprint are keyed by how many bits they differ from it, and a search follows only the edges that
the triangle inequality leaves open. Equal texts have one fingerprint, which is searched for once. A
shard of more than ``TREE_SIZE`` fingerprints is cut into several trees, and each of them is sent to
all who search the shard; so no task holds more than two such parts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.repetition import text_chunks
from wayfarer.operators.components import connected_components
from wayfarer.session import fresh_work_dir

#: Bits in which linked fingerprints differ at most; fewer than there are blocks.
RADIUS, BLOCKS = 2, 4
SEED = 42
#: Fingerprints in one tree, rows that share a task, and distances computed at once, at most.
TREE_SIZE, TASK_ROWS, AT_ONCE = 16_384, 100_000, 2_000_000


def fingerprint(text: bytes, words: int = 3) -> int:
    """Bits set in more than half the hashes of a text's shingles, repeats included; 0 without words."""
    every = text.lower().split()
    if len(every) < words:
        return xxhash.xxh64_intdigest(b" ".join(every), SEED) if every else 0
    shingles = map(b" ".join, zip(*(every[i:] for i in range(words)), strict=False))
    n = len(every) - words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Group texts by links between fingerprints that differ in at most ``RADIUS`` bits.

    Returns, for each row, ``doc_id, fingerprint`` (bigint) and ``component_id``, the smallest id
    reachable over links, its own included. Words lie between white space, ASCII capitals count as
    small letters, and a text with fewer words than a shingle is one shingle. Null, empty and blank
    texts have fingerprint 0 and link like others. Rows may repeat; other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole):
                found = np.array([fingerprint(t or b"", words) for t in batch["text"].to_pylist()], np.uint64)
                yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    spark, at = docs.sparkSession, fresh_work_dir(docs.sparkSession, "simhash")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    docs.mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint").write.parquet(f"{at}/documents")
    described = spark.read.parquet(f"{at}/documents")
    described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{at}/distinct")
    distinct = spark.read.parquet(f"{at}/distinct")

    roots = connected_components(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named.join(smallest, "root").select("fingerprint", "component_id").write.parquet(f"{at}/components")
    return described.join(spark.read.parquet(f"{at}/components"), "fingerprint").select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges ``a, b`` that hold together all of the different ``fingerprint`` values within ``RADIUS`` bits of each other."""
    spark, at = distinct.sparkSession, fresh_work_dir(distinct.sparkSession, "simhash-shards")
    width = 64 // BLOCKS
    masks = [sum(((1 << width) - 1) << (width * b) for b in kept) for kept in combinations(range(BLOCKS), BLOCKS - RADIUS)]
    shards = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)))
    members = distinct.select("fingerprint", F.explode(shards).alias("shard"))
    sizes = members.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    trees = F.ceil(F.col("size") / TREE_SIZE).cast("int")
    members = members.join(sizes, "shard").withColumn("trees", trees).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "trees").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    members.select("fingerprint", F.xxhash64("shard", low, high).alias("search"), (F.col("own") == low).alias("in_tree"),
                   (F.col("own") == high).alias("asks")).write.parquet(at)
    members = spark.read.parquet(at)
    task = F.pmod("search", F.lit(1 + members.count() // TASK_ROWS))

    def link(rows: pa.Table) -> pa.Table:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        _, tree = np.unique(rows["search"].to_numpy(), return_inverse=True)
        root = link_members(values, tree, rows["in_tree"].to_numpy(), rows["asks"].to_numpy())
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return members.withColumn("task", task).groupBy("task").applyInArrow(link, "a bigint, b bigint")


class Trees:
    """BK-trees over rows of ``values``, one for each number in ``tree``."""

    def __init__(self, values: np.ndarray, tree: np.ndarray, rows: np.ndarray):
        self.values, self.root = values, np.full(int(tree.max(initial=-1)) + 1, -1)
        edges, children = [], []
        edge = tree[rows]  # at first the tree's number, then the parent and the distance from it
        while len(rows):
            order = np.argsort(edge, kind="stable")
            rows, edge = rows[order], edge[order]
            first = np.append(True, edge[1:] != edge[:-1])
            if edges:
                edges.append(edge[first])
                children.append(rows[first])
            else:
                self.root[edge[first]] = rows[first]
                edges.append(edge[:0])
            parent = rows[first][np.cumsum(first) - 1][~first]
            rows = rows[~first]
            edge = parent * 65 + np.bitwise_count(values[rows] ^ values[parent])
        edge, child = np.concatenate([np.zeros(0, np.int64), *edges]), np.concatenate([np.zeros(0, np.int64), *children])
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def near(self, rows: np.ndarray, tree: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of ``rows`` and a member of its tree within ``radius`` bits."""
        node = self.root[tree[rows]]
        rows, node = rows[node >= 0], node[node >= 0]
        found = []
        while len(rows):
            distance = np.bitwise_count(self.values[rows] ^ self.values[node]).astype(np.int64)
            hit = distance <= radius
            found.append((rows[hit], node[hit]))
            low = np.searchsorted(self.edge, node * 65 + np.maximum(0, distance - radius))
            n = np.searchsorted(self.edge, node * 65 + np.minimum(64, distance + radius), side="right") - low
            rows = np.repeat(rows, n)
            node = self.child[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(rows))]
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (rows, rows)


def link_members(values: np.ndarray, tree: np.ndarray, in_tree: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """For each row the first row it is linked with, directly or over others."""
    trees, root = Trees(values, tree, np.flatnonzero(in_tree)), np.arange(len(values))
    size = np.bincount(tree, weights=in_tree)
    asking = np.flatnonzero(asks)
    share = np.cumsum(size[tree[asking]]) // AT_ONCE
    for rows in np.split(asking, np.flatnonzero(np.diff(share)) + 1):
        a, b = trees.near(rows, tree)
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(root, a, b)
            while (root[root] != root).any():
                root = root[root]
    return root
