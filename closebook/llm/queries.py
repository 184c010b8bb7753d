"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.corpus import select_id_and_text, read_table, materialize_lookup
from closebook.llm.decontamination import find_contamination
from closebook.llm.html_text import extract_text
from closebook.llm.jaccard_join import jaccard_join
from closebook.llm.licenses import scan_licenses
from closebook.llm.line_dedup import remove_duplicate_chunks
from closebook.llm.packing import tokenize_and_split, pack_pieces
from closebook.llm.personal_data import PII_PATTERNS, find_personal_data
from closebook.llm.quality_classifier import QualityModel, fit_quality_model
from closebook.llm.quality_rules import apply_quality_rules

__all__ = [
    "benchmark_leaks",
    "deduplicated_lines",
    "license_notices",
    "packed_documents",
    "page_texts",
    "personal_data_spans",
    "quality_scores",
    "quality_verdicts",
    "similar_documents",
]

QUALITY_THRESHOLD = 0.5


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 4,096-token sequence."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without duplicate line chunks, and the number of characters removed."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    deduplicated = remove_duplicate_chunks(
        docs.withColumn("before", F.length("text").cast("long"))
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "before - length(text) AS removed_chars"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, formatted as lines."""
    return extract_text(read_table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as comma-separated `kind:start:end` entries.

    The per-kind counts and `base_sha256` cover only regex-matched spans. `n_learned` counts the
    spans found by bootstrapping.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_regex_spans(kind: str) -> Column:
        return F.size(F.filter(regex_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    spans = F.col("spans")
    regex_spans = F.filter(spans, lambda span: span.by_format)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_regex_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(regex_spans)).cast("long").alias("n_learned"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_training_split(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score(docs).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, using the positively labeled documents as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    results = apply_quality_rules(
        docs, docs.join(materialize_lookup(trusted_ids), "doc_id", "left_semi")
    )
    return results.select(*results.drop("log_ratio").columns, "log_ratio")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license notice in the documents, with its span and template coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents paired with the benchmark items they contain."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC32 checksum."""
    pieces = tokenize_and_split(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def fit_on_training_split(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on two thirds of the labels, holding out the rest for evaluation.

    `n_chars` is the only metadata feature, since scores must not favor a language or source.
    """
    return fit_quality_model(docs, labels.filter(~_is_held_out()), metadata=["n_chars"])


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
