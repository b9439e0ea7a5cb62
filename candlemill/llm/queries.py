"""Queries that run the text operators on a data directory's tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_duplicates,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
)
from candlemill.llm.corpus import read_table, get_tokenizer_path
from candlemill.sources.scratch import scratch_path

END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096

# Ordinal grades derived from a document's toxicity and quality labels.
TOXIC, POOR, GOOD = GRADES = range(3)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Simple-8b token files, then read back and summarise each document."""
    path = scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    written = token_files.read_token_files(spark, path)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and count the characters removed per document."""
    docs = read_table(spark, data_dir, "documents")
    with_length = docs.select("doc_id", "text", F.length("text"))
    deduplicated = line_dedup.remove_duplicate_lines(with_length)
    return deduplicated.toDF("doc_id", "text", "chars_before").select(
        "doc_id",
        "text",
        (F.col("chars_before") - F.length("text")).alias("removed_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source limits."""
    results = quality_rules.evaluate_documents(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "failed_rules")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then score all documents and flag the likely good ones."""
    docs = read_table(spark, data_dir, "documents")
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = (
        F.when(toxic == 1, TOXIC)
        .when(quality == 0, POOR)
        .when(quality + toxic == 1, GOOD)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    model = quality_classifier.fit_classifier(docs, ratings, len(GRADES))
    return quality_classifier.grade_documents(docs, model, min_grade=GOOD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark questions in each document, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    clusters = near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "is_duplicate")


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, context overflow flag and how many characters fit."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.prefix_counts(
        docs, get_tokenizer_path("piece_bpe_32k.model")
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_path)
    return bpe.decode(encoded, tokenizer_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
