"""Corpus pipeline: toxicity filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import jobs
from kerbline.llm.exact_copies import drop_exact_duplicates
from kerbline.llm.frames import word_count
from kerbline.llm.mixing import mix_sources, prose_quality
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.toxicity import drop_toxic
from kerbline.storage import files
from kerbline.storage.scratch import scratch_folder, short_lived_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs, jobs.fit_toxicity_model(docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity (threshold 0.8) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears at most three times."""
    return mix_sources(docs, jobs.RECIPE, word_count("text"), prose_quality("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with token ids, plus digests of the ids and the decoded text."""
    return jobs.with_token_digests(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared scratch storage."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_path:
            files.remove_owned(spark, previous_path)
        docs = spark.read.parquet(output_path)
        previous_path = output_path
    return docs
