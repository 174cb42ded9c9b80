import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import language_model as lm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up_texts():
    """Words that follow each other by a rule, in two thirds of the cases, and odd rows."""
    r, out = random.Random(8), []
    for i in range(600):
        w, k = [], r.randrange(60)
        for _ in range(r.choice([1, 10, 60])):
            k = (7 * k + 3) % 60 if r.random() < 0.66 else r.randrange(60)
            w.append(f"W{k}" if r.random() < 0.5 else f"w{k}")
        out.append((i, " ".join(w) + (f" rare{i}" if i % 5 == 0 else "")))
    return out + [(600, None), (601, ""), (602, " \n"), (11, out[3][1]), (None, out[3][1])]


@pytest.mark.parametrize("frequent", [1_000_000, 5])
def test_base_score_is_exact_and_pairs_help(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "MAX_FREQUENT", frequent)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, score int")
    got = lm.score_texts(docs, F.coalesce(F.col("doc_id") % 10, F.lit(1)) != 0).collect()
    counts = Counter(t for i, x in rows if (1 if i is None else i) % 10 for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), len(tokens(x)), sum(t in counts for t in tokens(x)), n, sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(x))) for i, x in rows)
    for a, b in zip(sorted((str(x.doc_id), x.n_tokens, x.n_known, x.train_tokens, x.base_score) for x in got), want, strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    held_out = [x for x in got if x.doc_id is not None and x.doc_id % 10 == 0]
    assert sum(x.score for x in held_out) > 0.9 * sum(x.base_score for x in held_out)  # both are negative
    assert all(x.score <= 0 for x in got)


def test_filter_reads_counts_on_its_scale(spark):
    r = np.random.default_rng(1)
    grams, n = r.integers(-2**63, 2**63, 20_000), r.geometric(0.05, 20_000)
    frame = spark.createDataFrame([(int(g), int(c), False) for g, c in zip(grams, n, strict=True)], "gram long, n long, pair boolean")
    f = lm._build_filter(frame)
    level = f.levels(grams.view(np.uint64))
    assert (level >= lm._level(n)).all() and (level > lm._level(n)).mean() < 0.05
    assert (f.levels(r.integers(0, 2**63, 20_000).astype(np.uint64)) > 0).mean() < 0.05


def test_pairs_seen_once_count_whatever_the_filter_may_hold(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string")
    train = F.coalesce(F.col("doc_id") % 10, F.lit(1)) != 0
    grams = lm._count_grams(docs.where(train)).cache()
    once = np.array([r.gram for r in grams.where("pair and n = 1").collect()], np.int64).view(np.uint64)
    assert len(once) > 100 and (lm._build_filter(grams).levels(once) > 0).all()

    whole = lm.score_texts(docs, train).collect()
    monkeypatch.setattr(lm, "MAX_FILTER_BYTES", 2000)
    assert len(lm._shares(grams)) > 2
    assert sum(e for _, _, e in lm._shares(grams)) == grams.agg(F.sum(lm._entries())).first()[0]
    parts = lm.score_texts(docs, train).collect()
    for a, b in zip(*(sorted(x, key=lambda r: (str(r.doc_id), r.base_score)) for x in (whole, parts)), strict=True):
        assert a[:4] == b[:4] and a.score == pytest.approx(b.score, rel=0.02)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(docs.limit(0), F.lit(True)).collect() == []
    unseen = lm.score_texts(docs, F.lit(False)).first()
    assert (unseen.n_tokens, unseen.n_known, unseen.train_tokens, unseen.base_score) == (3, 0, 0, 0.0)


def test_counts_are_read_without_bias():
    """Those of 1 to 3 exactly; over all counts of a level, too much and too little make up for each other."""
    counts = np.arange(1, 1 << 12)
    read = lm._count_of(lm._level(counts))
    assert read[:3].tolist() == [1, 2, 3] and lm._count_of(np.array([0, 2])).tolist() == [0, 1]
    assert read.sum() == pytest.approx(counts.sum()) and np.abs(read / counts - 1).max() < 0.25
