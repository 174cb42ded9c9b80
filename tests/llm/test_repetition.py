import random

import numpy as np

from wayfarer.llm.repetition import repeated_runs


def plain(words):
    """Every period tried on its own, stretches that a smaller period explains left out."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def collapse(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    """Words of small and large vocabularies with runs of all periods, some nested, some cut short."""
    r = random.Random(seed)
    texts = []
    for i in range(400):
        vocabulary = [f"w{k}é" if k % 3 else f"W{k}" for k in range(r.choice([1, 2, 3, 50, 5000]))]
        words = r.choices(vocabulary, k=r.choice([0, 1, 5, 6, 30, 200]))
        for _ in range(r.choice([0, 1, 2, 3])):
            block = r.choices(vocabulary, k=r.choice([1, 2, 3, 4, 7, 8, 9, 15, 16, 17, 31, 33, 64, 65, 100]))
            if r.random() < 0.3:
                block = block * r.choice([2, 5]) + r.choices(vocabulary, k=2)
            words += (block * 6)[:int(len(block) * r.choice([2.5, 3.9, 4, 4.1, 5.7]))] + r.choices(vocabulary, k=r.choice([0, 1, 20]))
        texts.append(r.choice([" ", "\n", " \t "]).join(words))
    return texts + [None, "", " \n", "a " * 5, "a " * 6, "a b " * 4, "a b " * 6, "x " * 3000]


def test_equals_trying_every_period(spark):
    texts = made_up_texts(5)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(rows, id_col="id").collect()}
    for i, t in enumerate(texts):
        words = [w.decode() for w in (t or "").encode().split()]
        runs = plain(words)
        assert got[i] == (runs, collapse(words, runs)), (i, t)
    assert sum(len(runs) for runs, _ in got.values()) > 300


def test_long_text_with_a_long_period(spark):
    """A million words, a period of 60,000: found without comparing every distance."""
    r = np.random.default_rng(3)
    block = [f"w{k}" for k in r.integers(0, 10**6, 60_000)]
    text = " ".join(["start", *block * 5, "end"] + [f"v{k}" for k in range(700_000)])
    row = repeated_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(x) for x in row.runs] == [(1, 300_000, 60_000)]


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b " * 5, "x"), (1, "a b " * 5, "y"), (None, None, None)], "doc_id long, text string, runs string")
    got = repeated_runs(rows).collect()
    assert [(r.doc_id, len(r.runs), r.collapsed) for r in got] == [(1, 1, "a b"), (1, 1, "a b"), (None, 0, "")]
    assert repeated_runs(rows.limit(0)).count() == 0
