"""Detect benchmark contamination in documents using only Spark built-in functions.

A short item contained in a long document has near-zero Jaccard similarity with it, so no single
signature length works for all sizes. As in LSH Ensemble (Zhu et al., VLDB 2016), sets are
partitioned by size, and the signature length for each pair of partitions is derived from their
bounds. Signatures are bottom-k MinHash sketches: the k lowest hashes of a set's shingles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.evaluation import evaluate_once
from closebook.joins import skew_join
from closebook.llm.corpus import (
    select_key_and_text,
    text_or_empty,
    materialize_lookup,
    text_digest,
    exclude_documents,
)
from closebook.session import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Shingles that occur in more items than this are boilerplate, such as a shared question prompt.
_COMMON_SHINGLE_ITEMS = 8


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for deciding whether a document contains a benchmark item.

    `threshold` is the minimum fraction of the item's distinct shingles that must occur in the
    document. A shingle is `shingle_words` consecutive lowercase alphanumeric tokens. `miss_rate`
    bounds the false negative probability of signature-based candidate generation.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-9


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    Output columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and the exact ratio of
    the two counts, `containment`. Null texts and texts shorter than one shingle never match.
    Duplicate rows in either input are reported once, and null ids are preserved.
    """
    items = benchmark.select(
        "item_id", text_digest(benchmark["text"]).alias("item")
    ).distinct()
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    matches = skew_join(
        _find_verified_matches(docs, benchmark, rule).distinct(), items, ["item"]
    )
    return matches.select(
        "key.doc_id", "item_id", "shared_shingles", "item_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    run_words: int | None = None,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns.

    If `run_words` is set, also drop documents that share an n-gram of that many words with any
    item, regardless of how little of the item it covers.
    """
    flagged = _find_verified_matches(docs, benchmark, rule).select("key")
    if run_words is not None:
        flagged = flagged.union(
            _find_ngram_overlaps(select_key_and_text(docs), benchmark, run_words)
        )
    return exclude_documents(docs, flagged)


def _find_ngram_overlaps(
    keyed_docs: DataFrame, benchmark: DataFrame, run_words: int
) -> DataFrame:
    """Return a document's `key` for each n-gram of `run_words` words it shares with the benchmark.

    Documents are split into non-overlapping blocks of half the n-gram length. Every n-gram covers a
    full block, so prefiltering on block hashes has no false negatives. Candidates are then verified
    by exact n-gram comparison.
    """
    if run_words < 1:
        raise ValueError(f"a run needs at least one word, not {run_words}")
    block_words = (run_words + 1) // 2
    items = _with_words(
        benchmark.select(text_or_empty(benchmark["text"]).alias("text")).distinct()
    )

    def find_matching_keys(
        df: DataFrame, doc_ngrams: Column, item_ngrams: Column
    ) -> DataFrame:
        lookup = materialize_lookup(
            items.select(F.explode(item_ngrams).alias("piece")).distinct()
        )
        exploded = _with_words(df).select("key", F.explode(doc_ngrams).alias("piece"))
        return exploded.join(lookup, "piece", "left_semi").select("key")

    block_hashes = F.transform(
        F.array_repeat(F.lit(True), F.floor(F.size("words") / block_words).cast("int")),
        lambda _, i: F.xxhash64(F.slice("words", i * block_words + 1, block_words)),
    )
    item_hashes = _shingles(ContainmentRule(shingle_words=block_words), F.xxhash64)
    candidates = materialize_lookup(
        find_matching_keys(keyed_docs, block_hashes, item_hashes).distinct()
    )
    ngrams = _shingles(ContainmentRule(shingle_words=run_words), _join_words)
    return find_matching_keys(keyed_docs.join(candidates, "key"), ngrams, ngrams)


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Verify candidate pairs by exact shingle overlap, re-tokenizing only candidate documents."""
    keyed_docs = select_key_and_text(docs)
    items = _distinct_items(benchmark, rule)
    candidates = materialize_lookup(
        _candidates(keyed_docs, _item_signatures(items), rule)
    )
    shared_count = F.size(F.array_intersect("shingles", "wanted")).cast("long")
    return (
        _with_words(keyed_docs.join(candidates, "key"))
        .withColumn("shingles", evaluate_once(_shingles(rule, _join_words)))
        .select("key", "shingles", F.explode("items").alias("item"))
        .join(materialize_lookup(items.withColumnRenamed("shingles", "wanted")), "item")
        .withColumns(
            {
                "shared_shingles": shared_count,
                "item_shingles": F.size("wanted").cast("long"),
            }
        )
        .filter("shared_shingles >= needed")
        .select("key", "item", "shared_shingles", "item_shingles")
    )


def _with_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    return df.withColumn("words", evaluate_once(words)).drop("text")


def _shingles(rule: ContainmentRule, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct shingles of `words`, applying `encode` to each shingle's word array."""
    shingle_count = F.greatest(F.size("words") - rule.shingle_words + 1, F.lit(0))
    return F.array_distinct(
        F.transform(
            F.array_repeat(F.lit(True), shingle_count),
            lambda _, i: encode(F.slice("words", i + 1, rule.shingle_words)),
        )
    )


def _join_words(words: Column) -> Column:
    return F.concat_ws(" ", words)


def _distinct_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return the digest (`item`), `shingles` and minimum overlap (`needed`) per distinct text."""
    texts = benchmark.select(text_or_empty(benchmark["text"]).alias("text")).distinct()
    items = _with_words(texts.withColumn("item", text_digest(F.col("text"))))
    items = items.select("item", _shingles(rule, _join_words).alias("shingles"))
    min_overlap = F.ceil(
        F.size("shingles") * F.lit(rule.threshold).cast("decimal(10, 9)")
    )
    return materialize(
        items.withColumn("needed", F.greatest(min_overlap.cast("int"), F.lit(1)))
    )


def _item_signatures(items: DataFrame) -> DataFrame:
    """Return one row per `item` and signature `hash`, with the lower bound of its size partition.

    Uses prefix filtering: a signature has one more shingle than a matching document may be missing,
    so it always includes their first shared shingle. Boilerplate shingles sort last; otherwise any
    document containing one would be a candidate for every item that has it. An item's size is the
    minimum number of non-boilerplate shingles that a match must share.
    """
    hashed = items.select("item", "needed", F.explode("shingles").alias("shingle"))
    hashed = hashed.select(
        "item", "needed", F.xxhash64(F.split("shingle", " ")).alias("hash")
    )
    boilerplate_flags = hashed.groupBy("hash").agg(
        (F.count("*") > _COMMON_SHINGLE_ITEMS).alias("stock")
    )
    sorted_hashes = (
        skew_join(hashed, boilerplate_flags, ["hash"])
        .groupBy("item", "needed")
        .agg(
            F.array_sort(F.collect_list(F.struct("stock", "hash")))["hash"].alias(
                "hashes"
            ),
            F.count_if("stock").alias("stock"),
        )
    )
    item_size = F.greatest(F.col("needed") - F.col("stock"), F.lit(1))
    signature = F.slice("hashes", 1, F.size("hashes") - F.col("needed") + 1)
    return sorted_hashes.select(
        "item",
        F.pow(2, F.floor(F.log2(item_size))).alias("least_shared"),
        F.explode(signature).alias("hash"),
    )


def _candidates(
    keyed_docs: DataFrame, signatures: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return, per document `key`, the candidate `items` whose signatures overlap the document's."""

    def signature_length(min_overlap: Column) -> Column:
        # The probability that the k lowest of n hashes miss all s shared ones is <= (1 - k / n) ** s.
        fraction = 1 - F.pow(rule.miss_rate, 1 / min_overlap)
        return F.ceil(F.col("most_shingles") * fraction).cast("int")

    index = materialize_lookup(signatures)
    global_min_overlap = index.agg(F.min("least_shared")).first()[0] or 1.0
    hashes = F.sort_array(_shingles(rule, F.xxhash64))
    upper_bound = F.pow(2, F.ceil(F.log2(F.size("hashes"))))
    signature = F.slice("hashes", 1, signature_length(F.lit(global_min_overlap)))
    return (
        _with_words(keyed_docs)
        .select("key", evaluate_once(hashes).alias("hashes"))
        .withColumn("most_shingles", upper_bound)
        .select("key", "most_shingles", F.posexplode(signature).alias("rank", "hash"))
        .join(index, "hash")
        .filter(F.col("rank") < signature_length(F.col("least_shared")))
        .groupBy("key")
        .agg(F.collect_set("item").alias("items"))
    )
