import random
import re

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import near_duplicates as nd
from wayfarer.llm.mixing import mixed
from wayfarer.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, words, percent):
    """Every pair compared, links followed from each text."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    links = {i: {j for j in sets if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(sets[i]), min(seen), len(links[i]))
    return out


def made_up_texts(seed):
    """Random words with copies, edited copies of copies, shared passages and odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(900)]
    passage = " ".join(r.choices(vocabulary, k=30))
    texts = {}
    for i in range(400):
        kind = r.random()
        if i > 20 and kind < 0.6:
            w = (texts[r.randrange(max(0, i - 60), i)] or "").split()
            for _ in range(r.choice([0, 1, 1, 2, 3, 6])):
                if w:
                    w[r.randrange(len(w))] = r.choice(vocabulary)
            texts[i] = " ".join(w)
        else:
            texts[i] = " ".join(r.choices(vocabulary, k=r.choice([1, 2, 3, 5, 9, 11, 20, 60, 150, 400])))
            if kind > 0.8:
                texts[i] += "\n" + passage
    return texts | {500: None, 501: "", 502: " \n\t", 503: "", 504: "one", 505: "ONE ", 506: "one two", 507: "\x00"}


@pytest.mark.parametrize("words,percent,seed", [(3, 90, 1), (5, 80, 2), (2, 70, 3)])
def test_equals_comparing_all_pairs(spark, words, percent, seed):
    texts = made_up_texts(seed)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in nd.near_duplicates(rows, words=words, percent=percent).collect()}
    assert got == plain(texts, words, percent)


def test_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 40)
    texts = made_up_texts(4)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in nd.near_duplicates(rows).collect()}
    assert got == plain(texts, 5, 80)


def test_empty_table_clashing_names_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(none).collect() == []
    text = " ".join(f"a{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text, 5), (1, "other words", 5), (None, text, 6), (7, text, 6)], "doc_id long, text string, set_id int")
    got = sorted((r.doc_id or 0, r.component_id, r.n_links) for r in nd.near_duplicates(rows).collect())
    assert got == [(0, 1, 2), (1, 1, 0), (1, 1, 2), (7, 1, 2)]


def test_columns_of_any_name_survive(spark):
    rows = [(1, "a b c d e f", "x", 1, True, 7), (2, "a b c d e f", "y", 2, False, 8), (3, "g", "z", 3, True, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, rows int, stays boolean, id int")
    assert sorted(map(tuple, nd.one_of_each(docs).collect())) == [rows[0], rows[2]]
    assert {tuple(r)[:6] for r in mixed(docs, source_col="_id").collect()} <= set(rows)


def test_bins_are_shuffled_once_and_joined_with_nothing(spark, monkeypatch):
    plans = []

    def noted(edges):
        plans.append(edges._jdf.queryExecution().sparkPlan().toString())
        return connected_components(edges)

    monkeypatch.setattr(nd, "connected_components", noted)
    rows = spark.createDataFrame(list(made_up_texts(5).items()), "doc_id long, text string")
    nd.near_duplicates(rows)
    assert plans[0].count("Window [") == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]


def test_only_texts_of_groups_are_moved(spark):
    docs = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("text").alias("text"))
    members = spark.createDataFrame([(None,), (63,), (64,), (2999,)], "first_id long")
    got = {r.doc_id for r in nd._likely_members(docs, members).collect()}
    assert got >= {None, 63, 64, 2999} and len(got) < 10
