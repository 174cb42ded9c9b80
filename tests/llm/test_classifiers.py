import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm.languages import fit_languages, predict_languages
from wayfarer.llm.near_duplicates import one_of_each
from wayfarer.llm.toxicity import KINDS, ToxicityModel, fit_toxicity, score_toxicity, without_toxic

# Made-up languages: syllables that each prefers.
SYLLABLES = {"en": ["the", "ing", "and", "er"], "de": ["sch", "ung", "ein", "er"], "fr": ["eau", "oi", "ent", "er"], "es": ["cion", "ado", "ll", "er"]}


def made_up_rows(n):
    """Texts in made-up languages; every sixth has two of three made-up insults and is labelled toxic."""
    r, rows = random.Random(4), []
    for i in range(n):
        lang = r.choice(list(SYLLABLES))
        words = ["".join(r.choices(SYLLABLES[lang], k=r.choice([1, 2, 3]))) for _ in range(40)]
        if i % 6 == 0:
            for _ in range(2):
                words.insert(r.randrange(40), r.choice(["blorgface", "Snarkwit", "zubhead"]))
        rows.append((i, " ".join(words), lang, int(i % 6 == 0)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.createDataFrame(made_up_rows(900), "doc_id long, text string, lang string, toxic int").cache()
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !?"), (None, "é")], "doc_id long, text string")
    learn, held_out = F.col("doc_id") % 3 != 1, docs.where("doc_id % 3 = 1")

    model = fit_languages(docs, learn)
    found = predict_languages(held_out, model).join(docs, "doc_id")
    assert found.where("lang = lang_pred and score >= 0.5").count() > 0.97 * held_out.count()
    assert {r.doc_id: r.lang_pred == "und" for r in predict_languages(odd, model).collect()} == {-1: True, -2: True, -3: True, None: False}

    model = fit_toxicity(docs, docs.select("doc_id", "toxic"), learn)
    found = score_toxicity(held_out, model).join(docs, "doc_id")
    assert found.where("(score >= 0.3) = (toxic = 1)").count() > 0.95 * held_out.count()
    assert all(r.score < 0.3 for r in score_toxicity(odd, model).collect())
    assert without_toxic(held_out, model, 0.3).columns == docs.columns
    assert fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0), learn).insults == {}
    assert predict_languages(odd, fit_languages(docs.limit(0), learn)).where("lang_pred != 'und'").count() == 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"a{i}" for i in range(60))
    rows = [(1, text, 7), (2, text + " more", 7), (2, "another text", 7), (3, None, 7), (4, "", 7), (5, "alone", 7), (5, "alone", 7)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(1, text), (2, text + " more"), (2, "another text"), (5, "alone")]
    assert {r.doc_id for r in kept if not r.text} == {3, 4}


@pytest.mark.parametrize("text,kind", [  # made-up sentences with a made-up insult
    ("je vais te tuer", "threat"), ("te voy a matar", "threat"), ("ich töte dich", "threat"), ("he is killing her", "threat"),
    ("he is not killing her", None), ("he said they kill him", None), ("the frost kills", None), ("a skilled painter told you", None),
    ("such a blorfo", "insult"), ("you blorfo", "targeted insult"), ("you are not a blorfo", "denied insult"), ("she said you are a blorfo", "reported insult"),
])
def test_each_kind_of_clause(spark, text, kind):
    model = ToxicityModel({"blorfo": 3.0}, np.ones(len(KINDS) + 1), -3.0)
    docs = spark.createDataFrame([(1, f"Good morning. {text}, and so on.")], "doc_id long, text string")
    assert [c["kind"] for c in score_toxicity(docs, model).first()["clauses"]] == ([kind] if kind else [])
