import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from wayfarer.llm.fingerprints import ROWS_TOGETHER, _part, fingerprint_edits, likeness, sample_words


def test_edits_follow_id_order(spark):
    r = random.Random(6)
    rows = {i: " ".join(r.choices(["é", "a", "bb", "😀c", "dd\n"], k=r.choice([0, 1, 7, 90]))) for i in r.sample(range(-3000, 6000), 120)}
    rows[6001] = None
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows.items()], "doc_id long, text string, part string").repartition(4)
    got = {x.doc_id: x for x in fingerprint_edits(docs).collect()}
    ids = sorted(rows)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = rows[i] or "", rows[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and (text != following or got[i].near_next == 1)
    prints = {}
    assert all(prints.setdefault(rows[i] or "", x.fingerprint) == x.fingerprint for i, x in got.items())
    assert fingerprint_edits(docs.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [x.near_next for x in fingerprint_edits(odd).collect()] == [1.0] * 3


def estimated_and_true(spark, pairs):
    """For each pair of texts, given as words with their occurrences, the likeness of the fingerprints and the similarity."""
    rows = [(k, side, w) for k, pair in enumerate(pairs) for side, t in enumerate(pair) for w, n in t.items() for _ in range(n)]
    prints = sample_words(spark.createDataFrame(rows, "k int, side int, w string").select("k", "side", F.xxhash64("w").alias("word")), ["k", "side"])
    a, b = (prints.where(f"side = {s}").select("k", F.col("fingerprint").alias(n)) for s, n in ((0, "a"), (1, "b")))
    near = {x.k: x.near for x in a.join(b, "k").select("k", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    for k, pair in enumerate(pairs):
        u, v = ({w: 1 + math.log(n) for w, n in t.items()} for t in pair)
        every = u.keys() | v.keys()
        yield near[k], sum(min(u.get(w, 0), v.get(w, 0)) for w in every) / sum(max(u.get(w, 0), v.get(w, 0)) for w in every)


def test_likeness_estimates_generalised_jaccard(spark):
    r, pairs = random.Random(9), []
    for k in range(100):
        base = [f"w{k}_{j}" for j in range(300)]
        one = {w: r.choice([1, 1, 2, 9]) for w in base[:200]}
        pairs.append((one, {w: r.choice([n, 1, 5]) for w, n in list(one.items())[2 * k:]} | dict.fromkeys(base[200:200 + k], 1)))
    errors = [near - true for near, true in estimated_and_true(spark, pairs)]
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.35, errors
    assert sum(e * e for e in errors) / len(errors) == pytest.approx(0, abs=0.01)


def test_a_few_frequent_words_weigh_as_much_as_they_should(spark):
    """Texts that share three frequent words and have ten rare ones each, of which they share none."""
    pairs = [tuple({f"common{k}_{i}": 60 for i in range(3)} | {f"rare{k}_{side}_{i}": 1 for i in range(10)} for side in (0, 1)) for k in range(400)]
    near, true = zip(*estimated_and_true(spark, pairs))
    assert sum(near) / 400 == pytest.approx(true[0], abs=0.03) and 0.4 < true[0] < 0.5


def test_parts_follow_rows_not_ids(spark):
    ids = [i * i * 10**9 for i in range(9000)] + [7] * 50
    docs = spark.createDataFrame([(i, "a") for i in ids], "doc_id long, text string")
    sizes = [x["count"] for x in docs.select(_part(docs).alias("p")).groupBy("p").count().collect()]
    assert len(sizes) == 19 and max(sizes) < 2 * ROWS_TOGETHER
