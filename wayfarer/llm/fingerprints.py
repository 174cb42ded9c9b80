"""Fingerprints of texts by consistent weighted sampling, with Spark's own functions only.

A text is a set of words, each weighted by 1 plus the logarithm of its occurrences. Each of ``SAMPLES`` samples
draws one word of the text: with ``r`` and ``c`` from a gamma distribution and ``b`` from a uniform one,
all fixed by the word and the sample, a word of weight ``w`` stands at level ``t = floor(ln w / r + b)``
and the least ``ln c - r (t - b + 1)`` wins. Two texts draw the same word at the same level as often as
their weights agree: the share of equal samples estimates the generalised Jaccard similarity, the sum of
the lesser weights over the sum of the greater.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root

#: Samples, and hexadecimal digits that each takes of a fingerprint. That of a text without words is all dots.
SAMPLES, DIGITS = 32, 4
#: Rows that are in order within one group, about.
ROWS_TOGETHER = 500
#: Parts whose first ids, 16 bytes each, may be sent to every task.
MAX_SENT_PARTS = 1_000_000
_LOW = (1 << 32) - 1


def _gamma(h: Column) -> Column:
    """A draw from the gamma distribution of shape 2 and scale 1, fixed by a hash: two uniform numbers, one from each half of it."""
    high, low = F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(_LOW))
    return -F.log((high + 0.5) * (low + 0.5) * 2.0**-64)


def sample_words(words: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """A fingerprint for each group ``keys`` of a table with one row (``word``, a hash) for each occurrence."""
    terms = words.groupBy(*keys, "word").agg(F.count("*").alias("n")).withColumn("ln_w", F.log(1 + F.log("n")))

    def drawn(k: int) -> Column:
        r, c = (_gamma(F.xxhash64("word", F.lit(2 * k + i))) for i in (0, 1))
        b = F.pmod(F.xxhash64("word", F.lit(-1 - k)), F.lit(1 << 32)) * 2.0**-32
        t = F.floor(F.col("ln_w") / r + b)
        # The order of the draw in the upper bits, what was drawn in the lower: their least is the winner.
        order = F.greatest(F.lit(0), F.least(F.lit((1 << 46) - 1), F.floor((F.log(c) - r * (t - b + 1) + 128) * float(1 << 38))))
        return F.shiftleft(order, 16).bitwiseOR(F.xxhash64("word", t).bitwiseAND(F.lit((1 << 16) - 1)))

    least = terms.groupBy(*keys).agg(*(F.min(drawn(k)).alias(f"_{k}") for k in range(samples)))
    hexes = (F.lower(F.lpad(F.hex(F.col(f"_{k}").bitwiseAND(F.lit((1 << 16) - 1))), DIGITS, "0")) for k in range(samples))
    return least.select(*keys, F.concat(*hexes).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Estimated similarity of two fingerprints: the share of equal samples; 1 for two texts without words."""
    def part(x: Column, i: Column) -> Column:
        return F.substring(x, (i * DIGITS + 1).cast("int"), F.lit(DIGITS))

    return F.size(F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: part(a, i) == part(b, i))) / F.lit(samples)


def _part(docs: DataFrame) -> Column:
    """The number of a row's part: parts are stretches of ids with about ``ROWS_TOGETHER`` rows each, wherever the ids lie."""
    n = docs.count() // ROWS_TOGETHER
    if not n:
        return F.lit(0)
    wanted = [i / (n + 1) for i in range(1, n + 1)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", wanted, max(10_000, 20 * n))).first()[0] or []))
    # How many bounds an id exceeds is its place among them: first among every so many, then among those
    # between two of these. Without a lambda function, Spark sees that both readers of the parts want the same.
    step = int(len(bounds) ** 0.5) + 1

    def exceeded(some: Column) -> Column:
        return F.array_position(F.sort_array(F.array_append(some, F.col("doc_id"))), F.col("doc_id")).cast("int") - 1

    def listed(some: list[int]) -> Column:
        return F.split(F.lit(" ".join(map(str, some))), " ").cast("array<bigint>")

    skipped = F.greatest(F.lit(0), exceeded(listed(bounds[::step])) - 1) * step
    part = F.when(F.col("doc_id").isNotNull(), skipped + exceeded(F.slice(listed(bounds), skipped + 1, F.lit(step))))
    return F.coalesce(part, F.lit(-1))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited form, and compare it with that and with the next text.

    Rows are in order of their integer id (null first; rows that share an id by text), and after the
    last comes the first. The edited form has the last half of the characters, rounded down, replaced
    by as many of the next text's first, or all of them. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. A null text is empty; texts
    without words have the same empty fingerprint. Words are split at single spaces and line breaks.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("part", _part(docs))
    # The first row of each part also stands, as a guest, at the end of the part before it.
    first = F.coalesce("doc_id", F.lit(-(1 << 63)))
    checkpoint_root(docs.sparkSession)
    firsts = docs.groupBy("part").agg(F.min(first).alias("first_id")).checkpoint()
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy()), F.lit(0))
    hosts = firsts.select("first_id", before.alias("host")).checkpoint()
    parts = firsts.count()
    if parts <= MAX_SENT_PARTS:  # Spark then moves the texts once for both of their readers
        hosts = F.broadcast(hosts)
    guests = docs.join(hosts, first == F.col("first_id")).select("doc_id", "text", F.col("host").alias("part"), F.lit(True).alias("guest"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests).repartition(max(1, parts), "part")

    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").asc_nulls_first(), "text")
    rows = rows.select("part", F.row_number().over(order).alias("at"), "doc_id", "guest", "text", F.coalesce(F.lead("text").over(order), F.lit("")).alias("next"))
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next"), F.lit(1), half)))

    # All that follows stays within the parts: no row moves again.
    both = rows.select("part", "at", F.explode(F.array(F.struct(F.lit(0).alias("form"), F.col("text")), F.struct(F.lit(1).alias("form"), F.col("edited").alias("text")))).alias("x"))
    words = both.select("part", "at", "x.form", F.explode(F.split("x.text", "[ \n]")).alias("word")).where("word != ''").withColumn("word", F.xxhash64("word"))
    prints = sample_words(words, ["part", "at", "form"]).groupBy("part", "at").agg(
        F.max(F.when(F.col("form") == 0, F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("form") == 1, F.col("fingerprint"))).alias("other"))
    none = F.lit("." * DIGITS * SAMPLES)
    out = rows.select("part", "at", "doc_id", "guest", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")).join(prints, ["part", "at"], "left")
    out = out.withColumn("fingerprint", F.coalesce("own", none)).withColumn("edited_fingerprint", F.coalesce("other", none))
    out = out.withColumn("next", F.lead("fingerprint").over(Window.partitionBy("part").orderBy("at"))).where("not guest")
    return out.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                      likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
