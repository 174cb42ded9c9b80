"""Identify languages in two steps: first the family, then the language within it.

Texts are described by how often each hashed run of three bytes occurs in them. Linear support
vector machines tell families apart, one against the rest, and closely related languages one against
one. They are fitted on a bounded sample, each machine in a task of its own; a fitted machine is a
table of weights, so scoring a text is looking up and averaging the weights of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import Text, text_of

#: Language families by ISO 639-1 code; a language in none is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"], "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"], "uralic": ["et", "fi", "hu"], "baltic": ["lt", "lv"],
    "turkic": ["az", "kk", "tr", "uz"], "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
#: Texts of each language to learn from, about; the sample's only bound.
SAMPLE = 1000
UNKNOWN = "und"
_BINS = 1024
_CODE = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 65 or 90 < b < 97 or 122 < b < 128 else b for b in range(256)], np.uint32)


class Machine(NamedTuple):
    """Separates ``yes`` (a positive margin) from ``no``."""

    yes: str
    no: str
    weights: np.ndarray  # by bin, the last for none
    intercept: float


class LanguageModel(NamedTuple):
    """Members of each family, machines that choose the family, machines within families."""

    members: dict[str, list[str]]
    families: list[Machine]
    languages: dict[str, list[Machine]]


def _runs(text: Text) -> np.ndarray:
    """The bin of the run of three that begins at each byte; _BINS where it would leave the text."""
    c = _CODE[text.data]
    out = np.full(len(c), _BINS, np.int64)
    if len(c) > 2:
        out[:-2] = ((c[:-2] * np.uint32(0x9E3779B1) + c[1:-1]) * np.uint32(0x85EBCA77) + c[2:]) * np.uint32(0xC2B2AE3D) >> np.uint32(22)
    for back in (1, 2):
        at = text.offsets[1:] - back
        out[at[at >= text.offsets[:-1]]] = _BINS
    return out


def _totals(values: np.ndarray, text: Text) -> np.ndarray:
    sums = np.append(0, np.cumsum(values, dtype=np.float64))
    return sums[text.offsets[1:]] - sums[text.offsets[:-1]]


def fit_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` texts of each language among the rows where ``training`` holds.

    Rows are drawn by a hash of their id, so the same table gives the same model. Rows without a
    text or language teach nothing.
    """
    rows = docs.where(training).where(F.col(lang_col).isNotNull() & (F.length(text_col) > 2)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)).alias("draw"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, [], {})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1_000_000, 1 + 1_000_000 * sample // n))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                text = text_of(batch["text"])
                bins, sizes = _runs(text), np.diff(text.offsets)
                both = np.repeat(np.arange(len(sizes)), sizes) * (_BINS + 1) + bins
                table = np.bincount(both, minlength=len(sizes) * (_BINS + 1)).reshape(-1, _BINS + 1)[:, :_BINS] / sizes[:, None]
                yield pa.record_batch({"lang": batch["lang"], "draw": batch["draw"], "runs": pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * _BINS, table.ravel())})

    family = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    members: dict[str, list[str]] = {}
    for lang in sorted(counts):
        members.setdefault(family.get(lang, lang), []).append(lang)
    names = sorted(members)

    # Each text teaches its own family's machine, and is among "the rest" for one other family.
    lessons = []
    for at, name in enumerate(names):
        for lang in members[name]:
            own = [(a, b) for a, b in combinations(members[name], 2) if lang in (a, b)]
            if len(names) == 2:
                turns = [[(names[0], "")]]
            else:
                turns = [[(name, ""), (names[(at + k) % len(names)], "")] for k in range(1, len(names))] or [[]]
            lessons += [(lang, turn, len(turns), yes, no) for turn, more in enumerate(turns) for yes, no in own + more]
    if not lessons:
        return LanguageModel(members, [], {names[0]: []})
    lessons = docs.sparkSession.createDataFrame(lessons, "lang string, turn int, turns int, yes string, no string")

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        yes, no = texts["yes"].iloc[0], texts["no"].iloc[0]
        right = texts["lang"].isin([yes] if no else members[yes]).to_numpy()
        weights, intercept = _fit_machine(np.stack(texts["runs"]), right)
        return pd.DataFrame({"yes": [yes], "no": [no], "weights": [weights], "intercept": [intercept]})

    drawn = rows.where(F.col("draw") < F.element_at(share, F.col("lang"))).select("lang", "draw", "text").mapInArrow(describe, "lang string, draw bigint, runs array<double>")
    fitted = drawn.join(F.broadcast(lessons), "lang").where(F.col("draw") % F.col("turns") == F.col("turn")).groupBy("yes", "no").applyInPandas(
        fit, "yes string, no string, weights array<double>, intercept double")
    machines = {(r["yes"], r["no"]): Machine(r["yes"], r["no"], np.append(r["weights"], 0.0), r["intercept"]) for r in fitted.collect()}
    return LanguageModel(members, [machines[f, ""] for f in names if (f, "") in machines],
                         {f: [machines[p] for p in combinations(members[f], 2)] for f in names})


def _fit_machine(x: np.ndarray, right: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights that part the rows with the squared hinge loss, by Newton's method on the rows within the margin."""
    scale, y = 1 / (x.std(axis=0) + 1e-4), np.where(right, 1.0, -1.0)
    z = np.column_stack([x * scale, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1], penalty * len(x)), 1e-6 * len(x))
    w, inside = np.zeros(z.shape[1]), np.ones(len(z), np.bool_)
    for _ in range(12):
        near = z[inside]
        w = np.linalg.solve(near.T @ near + np.diag(ridge), near.T @ y[inside])
        before, inside = inside, y * (z @ w) < 1
        if not inside.any() or (before == inside).all():
            break
    return w[:-1] * scale, float(w[-1])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its text alone.

    ``score`` is how sure the least sure of the decisions is, from 0.5 to 1. A text that is null or
    has no letter is ``und`` with score 0, as is every text if the model knows no language. Rows
    may repeat; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                lang, sure = _predict(text_of(batch["text"]), held.value)
                yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": sure})

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _predict(text: Text, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    bins, n = _runs(text), np.maximum(1, np.diff(text.offsets))

    def margin(m: Machine) -> np.ndarray:
        return _totals(m.weights[bins], text) / n + m.intercept

    names = sorted(model.members)
    size = len(n)
    if not names:
        return np.full(size, UNKNOWN, object), np.zeros(size)
    if len(names) > 2:
        margins = np.stack([margin(m) for m in model.families])
        family, sure = margins.argmax(axis=0), margins.max(axis=0)
    elif len(names) == 2:
        sure = margin(model.families[0])
        family, sure = (sure <= 0).astype(int), np.abs(sure)
    else:
        family, sure = np.zeros(size, int), np.full(size, 20.0)
    lang = np.empty(size, object)
    for k, name in enumerate(names):
        here, langs = family == k, model.members[name]
        votes, least = np.zeros((len(langs), size)), np.full(size, np.inf)
        for m in model.languages[name]:
            x = margin(m)
            votes[langs.index(m.yes)] += (x > 0) + 1e-6 * x
            votes[langs.index(m.no)] += (x <= 0) - 1e-6 * x
            least = np.minimum(least, np.abs(x))
        lang[here] = np.array(langs, object)[votes.argmax(axis=0)][here]
        sure = np.where(here, np.minimum(sure, least), sure)
    sure = 1 / (1 + np.exp(-np.clip(sure, 0, 20)))
    letters = _totals((text.data | 32) - np.uint8(97) < 26, text) > 0
    for i in np.flatnonzero(~letters):  # perhaps letters beyond ASCII
        if not any(map(str.isalpha, text.data[text.offsets[i]:text.offsets[i + 1]].tobytes().decode(errors="replace"))):
            lang[i], sure[i] = UNKNOWN, 0.0
    return lang, sure
