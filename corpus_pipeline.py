"""Make a training corpus of the table ``documents``: clean it, then mix its sources.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and
read again for the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import without_benchmark
from wayfarer.llm.jobs import TOXIC_FROM
from wayfarer.llm.mixing import mixed
from wayfarer.llm.near_duplicates import one_of_each
from wayfarer.llm.secrets import MASK, without_secrets
from wayfarer.llm.toxicity import fit_toxicity, without_toxic
from wayfarer.session import fresh_work_dir
from wayfarer.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, by a model of all labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return without_toxic(docs, fit_toxicity(docs, labels, F.lit(True)), TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    changed = F.col("text").contains(MASK)
    return without_secrets(docs).withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks; ``copy`` numbers the repeats."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the corpus."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
