import random
import re

import numpy as np
import xxhash

from wayfarer.llm import simhash
from wayfarer.llm.simhash import link_members, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """The smallest row reachable over pairs within two bits, all pairs compared."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def made_up_texts(seed):
    r = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 3 else f"W{k}" for k in range(300)]
    texts = []
    for i in range(250):
        words = texts[r.randrange(i)].split() if i > 10 and r.random() < 0.7 else r.choices(vocabulary, k=r.choice([1, 2, 3, 4, 40, 300]))
        for _ in range(r.choice([0, 1, 1, 2])):
            if words:
                words[r.randrange(len(words))] = r.choice(vocabulary)
        texts.append(" ".join(words))
    return texts + [None, "", " \n", "one", "ONE ", "one two"]


def test_equals_comparing_all_pairs(spark):
    texts = made_up_texts(2)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(rows, id_col="id").collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == dict(enumerate(zip(prints, components(prints))))
    assert 20 < len({c for _, c in got.values()}) < 230


def crowded_fingerprints(n, seed=4):
    """Chains and clusters of different values, most of which share their upper half."""
    r = random.Random(seed)
    values = {0, 2**64 - 1}
    while len(values) < n:
        v = r.choice(sorted(values)) if r.random() < 0.9 else r.getrandbits(64)
        for _ in range(r.choice([1, 2, 3])):
            v ^= 1 << r.randrange(32)
        values.add(v)
    return sorted(values)


def test_shard_cut_into_several_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 40)
    monkeypatch.setattr(simhash, "AT_ONCE", 500)
    values = crowded_fingerprints(300)
    rows = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    edges = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_fingerprints(rows).collect()]
    root = {v: v for v in values}
    for _ in values:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    want = [values[i] for i in components(values)]
    assert [root[v] for v in values] == want
    assert all((a ^ b).bit_count() > 0 for a, b in edges)


def test_trees_find_every_link():
    values = np.array(crowded_fingerprints(400, seed=5), np.uint64)
    every = np.ones(len(values), bool)
    assert link_members(values, np.zeros(len(values), np.int64), every, every).tolist() == components(values.tolist())


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(7, "a b c d", 1), (7, "a b c d", 2), (None, "a b c d", 3), (3, None, 4)], "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash_groups(rows).collect())
    assert got == [(0, 7), (3, 3), (7, 7), (7, 7)]
    assert simhash_groups(rows.limit(0)).count() == 0
