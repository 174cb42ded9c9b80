import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import mixing


def plain_targets(sizes):
    """Share by weight, cap, share the rest again until nothing is above its cap."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sources)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sources if s not in capped]
        share = (total - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if share * weight[s] > 3 * sizes[s]]
        if not over:
            return capped | {s: share * weight[s] for s in free}
        capped |= {s: 3 * sizes[s] for s in over}


@pytest.mark.parametrize("block", [20_000, 50])
def test_sources_meet_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    r = random.Random(3)
    rows = [(i, " ".join("ab" for _ in range(r.choice([1, 5, 20, 80, 300]))), r.choices(["a", "b", "é", None, "zz", "tiny", "Z"], [40, 9, 9, 9, 9, 1, 20])[0]) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "none"), (None, " x y\tz ", "b"), (3, "a b", "b")]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for x in got:
        sizes[x.source] += x.size
        taken[x.source] += x.size * x.copies
        assert 0 <= x.copies <= 3 and (x.size or not x.copies)
    assert len(got) == len(rows) and {x.doc_id: x.size for x in got}[None] == 2
    targets = plain_targets(sizes)
    for x in got:
        assert x.target == pytest.approx(targets[x.source]) and x.source_size == sizes[x.source]
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 150, (s, taken[s], targets[s])
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_balance_keeps_both_totals():
    r = random.Random(1)
    size = [r.choice([1, 2, 50, 50, 700]) for _ in range(5000)]
    chance = [0.3] * len(size)
    left = mixing.balance(chance, size, r)
    assert len(left) <= 2 and all(c in (0, 1) for k, c in enumerate(chance) if k not in left)
    assert sum(chance) == pytest.approx(1500, abs=1e-3)
    assert sum(c * s for c, s in zip(chance, size, strict=True)) == pytest.approx(0.3 * sum(size), rel=1e-5)


@pytest.mark.parametrize("bits", [26, 6])
def test_mix_moves_few_texts_and_takes_each_as_often_as_chosen(spark, monkeypatch, bits):
    monkeypatch.setattr(mixing, "_PLACE_BITS", bits)
    docs = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("a b").alias("text"),
                                    F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("source"))
    docs = docs.union(docs.where("doc_id < 5"))
    chosen = {}
    for x in mixing.mix_sources(docs).collect():
        chosen[x.doc_id] = max(x.copies, chosen.get(x.doc_id, 0))
    taken = spark.createDataFrame(list(chosen.items()), "doc_id long, copies int")
    told, joined = (x.select("row.doc_id", "copies").collect() for x in mixing._told_copies(docs, "doc_id", taken))
    told = [x for x in told if x.copies >= 0]
    assert len(told) + len(joined) == 3004 and all(chosen[i] == n for i, n in told + joined)
    assert len(joined) < 10 if bits == 26 else len(told) < 300
    got = Counter(x.doc_id for x in mixing.mixed(docs).collect())
    assert got == Counter({i: n * (2 if i in (1, 2, 3, 4) else 1) for i, n in chosen.items() if n})
