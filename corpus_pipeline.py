"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the full output of the previous stage, and the directory containing
`labels` and `benchmark`. All stages but the last preserve the input columns. Empty input produces
empty output, and columns that a stage does not use are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.corpus import read_table
from closebook.llm.decontamination import drop_contaminated
from closebook.llm.jaccard_join import drop_near_duplicates
from closebook.llm.line_dedup import remove_duplicate_chunks
from closebook.llm.queries import QUALITY_THRESHOLD, fit_on_training_split, packing_plan
from closebook.session import materialize

# This many consecutive words from a benchmark item count as contamination, regardless of its length.
CONTAMINATION_NGRAM_SIZE = 13


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop rows that score below 0.5.

    Scores depend on `text` and `n_chars`, so duplicate rows are kept or dropped together. Null text
    is scored as an empty string. If there are no labels, all rows are kept.
    """
    model = fit_on_training_split(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(docs) >= QUALITY_THRESHOLD)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen chunks of lines and drop documents that become blank as a result.

    `n_chars` is recomputed for modified text. Other rows, including those with null or empty text,
    are unchanged.
    """
    cleaned = remove_duplicate_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("before"))
    )
    text = F.col("text")
    original_row = F.col("before")
    is_unchanged = text.eqNullSafe(original_row["text"])
    n_chars = F.when(is_unchanged, original_row["n_chars"]).otherwise(F.length(text))
    updated_row = original_row.withField("text", text).withField("n_chars", n_chars)
    return (
        cleaned.filter(is_unchanged | text.rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact and near duplicates.

    Repeated rows count as duplicates, and all null and blank texts are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item or share a long n-gram with one.

    N-gram matches count because line deduplication can remove the middle of an item and leave its
    start and end. Null and empty texts never match.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, run_words=CONTAMINATION_NGRAM_SIZE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Null or empty text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
