"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds `documents.parquet`,
`pages.parquet`, `benchmark.parquet` and `embeddings.parquet`, and returns the operator's whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import text as T
from marketlens.llm import collocations, decontamination, ngram_join, page_text, passage_dedup, personal_data, quality_rules, secret_scan, sharding, subwords, vector_dedup


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(_read(spark, folder, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select(
        "doc_id",
        *measures,
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STRICT).alias("kept"),
        "failed_rules",
    )


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """The count of each base kind, the digest of the base spans, and all spans."""
    counts = [F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(_joined(_of_kinds(spans, *kinds)), 256)
    return [*counts, digest.alias("base_sha256"), _joined(F.col(spans)).alias("spans")]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = secret_scan.find_secrets(_read(spark, folder, "documents"))
    return found.select("doc_id", *_span_columns("secrets", ("assign", "access", "hex")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by at most one."""
    text = T.or_empty(F.col("text"))
    rows = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, 8)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group, copies and number of links of every document among near-duplicates."""
    return ngram_join.similar_groups(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    found = passage_dedup.remove_repeated_passages(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern matches, and all spans."""
    kinds = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    order = F.array(*[F.lit(kind) for kind in kinds])
    keyed = F.transform(F.concat("seeds", "learned"), lambda s: F.struct(F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    counts = [F.size(_of_kinds("seeds", kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("seeds")), 256).alias("base_sha256"), _joined(F.array_sort(keyed)).alias("spans"), F.size("learned").alias("n_learned"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = page_text.extract_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct segmentations of every document into subword pieces, each with the text it decodes to."""
    return subwords.round_trip(_read(spark, folder, "documents"), subwords.Vocabulary.read())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most clearly."""
    return collocations.collocations(_read(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among nearly parallel vectors of its label."""
    return vector_dedup.similar_vectors(_read(spark, folder, "embeddings"))
