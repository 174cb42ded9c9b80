import random
import re

import pytest

from wayfarer.llm import decontamination
from wayfarer.llm.decontamination import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window, least=1):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for k, item in items:
            v = words(item)
            n = min(window, len(v))
            runs = {tuple(v[j:j + n]) for j in range(len(v) - n + 1)} if n and len(v) >= least else set()
            at = [j for j in range(len(w) - n + 1) if tuple(w[j:j + n]) in runs]
            hit |= {j + d for j in at for d in range(n)}
            if at and k is not None:
                found.add(str(k))
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,least", [(10, 1), (4, 3), (2, 1)])
def test_equals_search_for_every_window(spark, window, least):
    r = random.Random(window)
    vocabulary = ["the", "The", "of", "é", "x1", "ÀB"] + [f"w{i}" for i in range(40)]
    items = [(i, r.choice([" ", ", ", "\n"]).join(r.choices(vocabulary, k=r.choice([1, 2, 3, 7, 10, 11, 30])))) for i in range(60)]
    items += [(60, None), (61, ""), (62, "!?"), (None, items[6][1]), (3, items[7][1]), (63, items[8][1])]
    docs = []
    for i in range(300):
        text = " ".join(r.choices(vocabulary, k=r.choice([0, 1, 5, 50, 300])))
        for _ in range(r.choice([0, 0, 1, 3])):
            passage = (r.choice(items)[1] or "").split()
            text += " " + " ".join(passage[r.randrange(3):][:r.choice([9, 10, 40])])
        docs.append((i, text.upper() if i % 9 == 0 else text))
    docs += [(300, None), (301, ""), (None, items[0][1]), (5, docs[6][1])]
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
                             window=window, min_item_words=least)
    assert sorted((tuple(x) for x in got.collect()), key=str) == plain(docs, items, window, least)


def test_empty_tables_and_size_limit(spark, monkeypatch):
    docs, none = spark.createDataFrame([(1, "a b", 2)], "doc_id long, text string, items int"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(x) for x in benchmark_passages(docs, none).collect()] == [(1, 2, 0, [])]
    assert benchmark_passages(docs.limit(0), none).collect() == []
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 3)
    with pytest.raises(ValueError, match="in parts"):
        benchmark_passages(docs, spark.createDataFrame([(1, "long text")], "item_id long, text string"))
