"""From raw documents to token sequences for training, in five stages.

Each stage takes the documents that the one before kept, and its result is written as
Parquet in the cluster's shared folder before the next one reads it, so a stage that has
finished is never computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, line_dedup, ngram_join, quality_rules, subwords
from marketlens.sources.store import output_root, write_version


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each group of similar lines only where it occurs first; drop documents without a word left."""
    left = line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    groups = ngram_join.similar_groups(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id = group").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample segmentations of every text into pieces of the vocabulary, each with the text it decodes to."""
    return subwords.round_trip(docs, subwords.Vocabulary.read())


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_items),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that all stages kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_version(stage(spark, docs, sf_dir), output_root(spark, "corpus", name.replace(" ", "_"))))
    return docs
