"""Score texts for toxicity with a weighted grammar of clauses.

Small transducers each read a clause's words as symbols - insult, threat, target, negation,
reporting, other - and remember what matters to them: an insult or a threat was made, somebody was
its target, it was denied, it was somebody else's. Composed, they are one machine whose last state
says what kind of clause it was. A clause without insult or threat matches nothing.

The insults are learned from labels: words and stems that toxic texts have and others do not, each
with a weight that allows for chance. A text's score is a logistic function of the weights of its
matched clauses by kind, fitted to the same labels, so that denied or reported insults count for
what they have proved to mean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class to learn from, at most; the sample's only bound.
SAMPLE = 5000
#: Letters in a stem; the least weight of an insult.
STEMS = (4, 5, 6)
LEAST_WEIGHT = 2.0

#: Words of the grammar other than insults, in English, German, French and Spanish. A threat is the
#: beginning of a verb's forms.
WORDS = {
    "threat": "kill murder hurt destroy attack töt ermord umbring verletz vernicht tuer détrui frapp matar destru golpea",
    "target": "you your he she they him her them du dich dir ihr euch er sie ihn ihm ihnen tu te toi vous il elle ils elles lui leur tú ti usted ustedes os él ella ellos ellas",
    "negation": "not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás",
    "reporting": "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = ("other", "insult", "threat", "target", "negation", "reporting")
#: For each transducer its first state and its moves; a symbol without a move leaves the state as it is.
TRANSDUCERS = {
    "insult": ("calm", {("calm", "insult"): "insult"}),
    "threat": ("calm", {("calm", "threat"): "threat"}),
    "target": ("nobody", {("nobody", "target"): "somebody"}),
    "negation": ("open", {("open", "negation"): "denied", ("denied", "insult"): "denied insult", ("open", "insult"): "meant"}),
    "reporting": ("own", {("own", "reporting"): "reported"}),
}
KINDS = ("insult", "targeted insult", "denied insult", "reported insult", "threat")

_CLAUSE_END = re.compile(r"[.,;:!?\n()\"“”]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compose(transducers: dict) -> tuple[list[list[int]], list[int | None]]:
    """The product machine: the next state by state and symbol, and the kind of clause by last state."""
    states = [sorted({first, *(s for s, _ in moves), *moves.values()}, key=lambda s, first=first: (s != first, s)) for first, moves in transducers.values()]
    every = list(product(*states))
    number = {s: i for i, s in enumerate(every)}
    table = [[number[tuple(moves.get((s, x), s) for s, (_, moves) in zip(state, transducers.values(), strict=True))] for x in SYMBOLS] for state in every]

    def kind(insult: str, threat: str, target: str, negation: str, reporting: str) -> int | None:
        if insult == "insult":
            return 3 if reporting == "reported" else 2 if negation == "denied insult" else 1 if target == "somebody" else 0
        return 4 if threat == "threat" and target == "somebody" and negation == "open" and reporting == "own" else None

    return table, [kind(*s) for s in every]


class ToxicityModel(NamedTuple):
    """Weights of insults (a stem ends in ``*``), and the logistic function of a text's clauses."""

    insults: dict[str, float]
    weights: np.ndarray
    intercept: float

    def score(self, clauses: list[tuple[int, int, int, float]]) -> float:
        """The chance that a text with these matched clauses is toxic."""
        z = self.intercept + (float(features(clauses) @ self.weights) if clauses else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def features(clauses: list[tuple[int, int, int, float]]) -> np.ndarray:
    """The weight of a text's clauses by kind and in all, on a logarithmic scale."""
    x = np.zeros(len(KINDS))
    for _, _, kind, weight in clauses:
        x[kind] += weight
    return np.log1p(np.append(x, x.sum()))


class _Reader:
    """Finds the clauses of a text that match the grammar."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.threats = tuple(WORDS["threat"].split())
        self.symbol = {w: SYMBOLS.index(k) for k, words in WORDS.items() if k != "threat" for w in words.split()}
        self.table, self.kind = compose(TRANSDUCERS)
        self.starts = ahocorasick.Automaton()
        for w in {*(i.rstrip("*") for i in insults), *self.threats}:
            self.starts.add_word(w, len(w))
        if len(self.starts):
            self.starts.make_automaton()

    def weight(self, word: str) -> float:
        get = self.insults.get
        return max(get(word, 0.0), *(get(word[:n] + "*", 0.0) for n in STEMS))

    def symbol_of(self, word: str) -> int:
        return SYMBOLS.index("threat") if word.startswith(self.threats) else self.symbol.get(word, 0)

    def clauses(self, text: str) -> Iterator[tuple[int, int, int, float]]:
        """Start, end, kind and weight of each matched clause."""
        if not len(self.starts):
            return
        text, done = text.lower(), 0
        for last, n in self.starts.iter(text):
            at = last + 1 - n
            if at < done or at and text[at - 1].isalpha():
                continue
            end = _CLAUSE_END.search(text, at)
            end = end.start() if end else len(text)
            start = at
            while start > done and not _CLAUSE_END.match(text, start - 1):
                start -= 1
            state = total = 0
            for m in _WORD.finditer(text, start, end):
                w = self.weight(m[0])
                total += w
                state = self.table[state][1 if w else self.symbol_of(m[0])]
            if (kind := self.kind[state]) is not None:
                yield start, end, kind, total or LEAST_WEIGHT
            done = end


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` toxic and as many other labelled texts for which ``training`` (of the id) holds.

    They are drawn by a hash of their id, and also bound how many insults are learned. Labels other than 0 and 1 teach nothing; without texts of
    both classes, the model finds threats only and scores every text below 0.3.
    """
    known = labels.where(training).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "id").select("text", "toxic").persist()
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        rows.unpersist()
        return ToxicityModel({}, np.zeros(len(KINDS) + 1), -3.0)
    words = rows.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))).alias("word")).where("length(word) > 2")
    stems = [F.when(F.length("word") >= k, F.concat(F.substring("word", 1, k), F.lit("*"))) for k in STEMS]
    found = words.select("toxic", F.explode(F.array("word", *stems)).alias("entry")).where("entry is not null").groupBy("entry").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / n[1]) - F.log(good / n[0]) - 2 * F.sqrt(1 / bad + 1 / good)
    entries = found.withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT).collect()
    insults = {r["entry"]: float(r["weight"]) for r in entries}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(insults)
        for batch in batches:
            yield pa.record_batch({"toxic": batch["toxic"], "x": pa.array([features(list(reader.clauses(t or ""))) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))})

    table = rows.select("text", "toxic").mapInArrow(describe, "toxic int, x array<double>").toPandas()
    rows.unpersist()
    shares = labels.where(training).agg(F.avg(F.when(F.col(label_col).isin(0, 1), F.col(label_col)))).first()[0]
    y = table["toxic"].to_numpy(float)
    return ToxicityModel(insults, *_logistic(np.stack(table["x"]), y, np.where(y == 1, shares / n[1], (1 - shares) / n[0]) * len(y)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Penalised logistic regression by Newton's method; weights are those of the whole population."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (y - p)) - ridge * w)
        w += np.clip(step, -5, 5)
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, clauses`` of every row: the chance that the text is toxic, and its matched clauses.

    A clause has ``start``, ``end`` (in the lower-cased text), ``kind`` and ``weight``. Null and empty
    texts score as texts without matches. Rows may repeat; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    clause = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "weight": pa.float64()}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(held.value.insults)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                found = [list(reader.clauses(t or "")) for t in batch["text"].to_pylist()]
                clauses = [[{"start": a, "end": z, "kind": KINDS[k], "weight": w} for a, z, k, w in f] for f in found]
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array([held.value.score(f) for f in found], pa.float64()), "clauses": pa.array(clauses, clause)})

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, clauses array<struct<start:bigint,end:bigint,kind:string,weight:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``threshold``."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(held.value.insults)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                yield batch.filter(pa.array([held.value.score(list(reader.clauses(t or ""))) < threshold for t in batch[text_col].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
