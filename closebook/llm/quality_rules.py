"""Quality filtering without a classifier, using count heuristics and similarity to trusted text.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams (Xie et
al., NeurIPS 2023): one estimated from trusted documents, the other from the full raw corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    ByteSpans,
    TextBuffer,
    SlidingWindows,
    byte_lookup_table,
    is_space,
    dictionary_encode_lists,
    counts_to_offsets,
    counts_to_parent_indices,
    split_batches,
    top_bits,
)
from closebook.llm.corpus import select_id_and_text

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

BUCKET_BITS = 18
_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, log_ratio double"
)


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    threshold: float = -0.25,
    smoothing: float = 20.0,
) -> DataFrame:
    """Compute quality metrics and filter flags per row of `docs`, using `trusted` as the reference.

    Words are delimited by ASCII whitespace (space, and tab through carriage return).

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    - `log_ratio`: mean of log(P_trusted / P_raw) over the text's n-grams, or 0 if it has none;
    - `base_failed`: the text has fewer than 10 words, or `n_repeat_words` exceeds 20% of them;
    - `kept`: `base_failed` is false and `log_ratio` is at least `threshold`.

    Null and empty texts have zero counts and fail. Duplicate rows each count toward the raw corpus
    and each produce an output row; `doc_id` is passed through. If `trusted` has no words, every
    log ratio is 0.
    """
    log_ratios = compute_log_ratios(
        count_ngrams(trusted), count_ngrams(docs), smoothing
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = _basic_text_counts(batch["text"])
            log_ratio = _mean_per_ngram(batch["text"], broadcast_ratios.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **counts, "log_ratio": log_ratio}
            )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    flags = {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    return (
        select_id_and_text(docs)
        .mapInArrow(compute_metrics, _METRICS_SCHEMA)
        .withColumns(flags)
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the corpus's unigrams and bigrams in a fixed number of hash buckets."""
    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(_count_partition_ngrams, "bucket long, uses long")
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def compute_log_ratios(
    trusted_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return log(P_trusted / P_raw) for each bucket.

    The raw counts are scaled to the trusted total before `smoothing` is added to both, so
    low-count buckets stay neutral regardless of the difference in corpus size.
    """
    expected = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + smoothing) / (expected + smoothing))


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hash buckets, n-gram count per text) for unigrams, then for bigrams."""
    tokens = _tokenize(TextBuffer(texts))
    hashes = tokens.hashes()
    yield top_bits(hashes, BUCKET_BITS), tokens.counts
    bigrams = SlidingWindows(hashes, tokens.counts, 2)
    yield top_bits(bigrams.hashes(), BUCKET_BITS), bigrams.counts


def _tokenize(texts: TextBuffer) -> ByteSpans:
    """Split into words and punctuation runs, so symbols count independently of adjacent words."""
    is_punctuation = _PUNCTUATION.take(texts.data)
    token_runs = texts.runs(is_punctuation), texts.runs(
        ~is_punctuation & ~is_space(texts.data)
    )
    starts = np.sort(
        np.concatenate([runs.starts for runs in token_runs]), kind="stable"
    )
    ends = np.sort(np.concatenate([runs.ends for runs in token_runs]), kind="stable")
    return ByteSpans(texts, starts, ends)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in split_batches(batches):
        for buckets, _ in _ngram_buckets(batch["text"]):
            np.add.at(counts, buckets, 1)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "uses": counts[nonzero_buckets]})


def _mean_per_ngram(texts: pa.Array, bucket_values: np.ndarray) -> np.ndarray:
    total, n_ngrams = np.zeros((2, len(texts)))
    for buckets, counts in _ngram_buckets(texts):
        total += np.bincount(
            counts_to_parent_indices(counts), bucket_values[buckets], len(texts)
        )
        n_ngrams += counts
    return total / np.maximum(n_ngrams, 1)


def _basic_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBuffer(column)
    word_ids, n_words, _ = dictionary_encode_lists(pc.ascii_split_whitespace(column))
    return {
        "n_words": n_words,
        "word_chars": pc.utf8_length(column).to_numpy()
        - texts.count(is_space(texts.data)),
        "n_symbols": texts.count(_SYMBOLS.take(texts.data)),
        "n_dup_lines": _count_duplicate_lines(column),
        "n_repeat_words": _count_repeated_words(word_ids, n_words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_ids, counts, distinct_lines = dictionary_encode_lists(
        pc.split_pattern(texts, "\n")
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[line_ids]
    text_line_keys = np.sort(
        counts_to_parent_indices(counts)[has_word] << 32 | line_ids[has_word]
    )
    return np.bincount(
        text_line_keys[1:][np.diff(text_line_keys) == 0] >> 32, minlength=len(texts)
    )


def _count_repeated_words(word_ids: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    windows = SlidingWindows(word_ids, n_words, REPEAT_WINDOW)
    ngram_ids = windows.numbers(across_texts=False)
    repeat_starts = windows.starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), counts_to_offsets(n_words)))
