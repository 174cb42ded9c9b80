"""Jobs over whole tables: each applies one operator with production parameters and returns a row for each input row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import benchmark_passages
from wayfarer.llm.fingerprints import fingerprint_edits
from wayfarer.llm.language_model import score_texts
from wayfarer.llm.languages import fit_languages, predict_languages
from wayfarer.llm.mixing import mix_sources
from wayfarer.llm.near_duplicates import near_duplicates
from wayfarer.llm.repetition import repeated_runs
from wayfarer.llm.secrets import find_secrets
from wayfarer.llm.simhash import simhash_groups
from wayfarer.llm.token_counts import read_vocabulary, token_counts
from wayfarer.llm.toxicity import fit_toxicity, score_toxicity
from wayfarer.llm.warc import read_archives, write_archives
from wayfarer.llm.whitening import whiten
from wayfarer.session import fresh_work_dir
from wayfarer.sources.tables import table_path

#: The date of archive records, which the pages do not have.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
#: Score from which a text counts as toxic; tokens that fit into a training sequence.
TOXIC_FROM, TOKEN_LIMIT = 0.3, 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(n: int) -> Column:
    """Which of ``n`` parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda x: F.when(x == kind, 1)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by fixed form, a digest of those spans, and all spans."""
    found, spans = find_secrets(_table(spark, data_dir, "documents")), F.col("spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _is(k)))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    fixed = F.filter(spans, lambda s: s["kind"] != "novel")
    return found.select("doc_id", *counts, F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    folder = fresh_work_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder, ARCHIVE_DATE)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    scored = score_texts(_table(spark, data_dir, "documents"), fold(10) != 0)
    return scored.withColumn("held_out", fold(10) == 0).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark in each document."""
    found = benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training sequence."""
    return token_counts(_table(spark, data_dir, "documents"), read_vocabulary()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    found = predict_languages(docs, fit_languages(docs, fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    found = score_toxicity(docs, fit_toxicity(docs, _table(spark, data_dir, "labels"), fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of each document so that sources come near their targets."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and its edited form, and their likeness."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def document_repeats(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the longest, and digests of all runs and of the text without repeats."""
    found, runs = repeated_runs(docs), F.col("runs")
    longest = F.col("longest")
    order = F.transform(runs, lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    found = found.withColumn("longest", F.array_max(order))
    length, period = longest["length"], -longest["period"]
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(length * 1000 / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    found = simhash_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened coordinates of each embedding."""
    return whiten(_table(spark, data_dir, "embeddings"))
