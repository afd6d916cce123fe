"""Predefined queries that run the corpus operators on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    personal_data,
    secret_scan,
    simhash,
    token_files,
)
from watchtally.llm.corpus import in_fold, read_table
from watchtally.llm.personal_candidates import RULE_BASED_KINDS
from watchtally.llm.personal_examples import generate_synthetic_examples
from watchtally.llm.spans import span_digest
from watchtally.sources.scratch import new_run_folder

TOKENIZER_NAME = "byte_bpe_50k.json"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity 0.95, its component and its keep flag."""
    return embedding_dedup.find_embedding_components(
        read_table(spark, data_dir, "embeddings")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials and their verdicts, treating each source as an owner."""
    findings = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    digest = span_digest([rule.kind for rule in secret_scan.BASE_RULES])
    return findings.select(
        "doc_id", *digest, F.array_join("spans.verdict", ",").alias("verdicts")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).drop("row_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing one edit per ten characters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    identifier = language_id.fit_identifier(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, identifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's location and checksum."""
    return encode_and_index(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a tenth of them from training."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), in_fold(0, 10)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id at Hamming distance 2."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return components.select("doc_id", hex_fingerprint, "component_id")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII matches and any additional spans the model detects."""
    docs = read_table(spark, data_dir, "documents")
    findings = personal_data.redact(
        docs, personal_data.fit_redactor(generate_synthetic_examples(docs))
    )
    return findings.select("doc_id", *span_digest(RULE_BASED_KINDS))


def encode_and_index(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and index token files in a new ``folder``, by default in shared scratch storage."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    folder = folder or new_run_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_path)
    return token_files.token_index(docs.sparkSession, folder)
