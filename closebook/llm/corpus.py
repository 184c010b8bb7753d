"""Helpers for reading corpus tables, building document keys and joining results to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from closebook.session import materialize

KEY_TYPE = "struct<doc_id: bigint, digest: binary>"

BROADCAST_BYTES_SETTING = "spark.closebook.broadcastBytes"
_BROADCAST_BYTES = 64 << 20
_HASH_TABLE_BYTES_PER_ROW = 48

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and lower the session's Arrow batch size unless it is already set.

    Each batch is copied several times off-heap, in the executor and in its Python worker, and
    long texts would otherwise fill every batch to Spark's default limit of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a grouping or join key."""
    return F.substring(F.unhex(F.sha2(text_or_empty(text), 256)), 1, 16)


def document_key(docs: DataFrame) -> Column:
    """Build a composite document key. Unlike `doc_id`, it is never null and identifies one text."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_digest(docs["text"]).alias("digest"),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_or_empty(docs["text"]).alias("text"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key(docs).alias("key"), text_or_empty(docs["text"]).alias("text")
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a hint for joining it to the corpus.

    The table is broadcast if its estimated size fits `spark.closebook.broadcastBytes`. Larger tables
    use a shuffled hash join, so document texts are shuffled once and never sorted.
    """
    lookup = materialize(df)
    row_bytes = _HASH_TABLE_BYTES_PER_ROW + _estimate_bytes(
        F.struct("*"), lookup.schema
    )
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    return lookup.hint("broadcast" if total_bytes <= threshold else "shuffle_hash")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against the `key` column of `excluded_keys`, preserving all columns."""
    keys = materialize_lookup(excluded_keys.select("key").distinct())
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType):
        size = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
        return slot_bytes + F.zeroifnull(size)
    if isinstance(dtype, (StringType, BinaryType)):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    return slot_bytes
