"""Document quality classifier: a factorization machine over words, text structure and metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import factorization
from closebook.llm.arrays import (
    ByteSpans,
    TextBuffer,
    byte_lookup_table,
    counts_to_offsets,
    counts_to_parent_indices,
    split_batches,
    iter_text_slices,
    top_bits,
)
from closebook.llm.corpus import text_or_empty, materialize_lookup
from closebook.llm.factorization import SparseRows, TrainingConfig

# Feature indices span three ranges: hashed words, hashed metadata, then structural features.
_WORD_BITS = 16
_METADATA_FEATURES = 1 << 12
_FIRST_STRUCTURE_FEATURE = (1 << _WORD_BITS) + _METADATA_FEATURES
_LEVELS = 8
_FEATURES = _FIRST_STRUCTURE_FEATURE + (1 << 8)

# Byte classes whose relative frequencies are used as structural features.
_BYTE_CLASSES = np.array(
    [
        byte_lookup_table(string.ascii_uppercase.encode()),
        byte_lookup_table(string.digits.encode()),
        byte_lookup_table(b".,;:'\"()-"),
        byte_lookup_table(b"!?"),
        byte_lookup_table(b"#$%&*+/<=>@[\\]^_`{|}~"),
        byte_lookup_table(b"\n"),
        byte_lookup_table(range(128, 256)),
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters (a few MB regardless of corpus size) and the metadata columns they use."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, docs: DataFrame) -> Column:
        """Return each row's probability of being high quality, for `select` or `where` on `docs`.

        The score depends only on the row's full text and metadata. Null text is scored as empty
        text, and null metadata is treated as a regular value.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)

        def predict_quality(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for rows in iter_text_slices(texts):
                vectors = extract_features(texts[rows], metadata_hashes[rows])
                scores[rows] = factorization.predict_probabilities(
                    broadcast_params.value, vectors
                )
            return pa.array(scores)

        return F.arrow_udf(predict_quality, "double")(
            text_or_empty(docs["text"]), _hash_metadata(docs, self.metadata)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on the documents labeled 0 or 1 in `labels` (`doc_id`, `quality`).

    At most `max_examples` documents are sampled by id hash, and they are collected only as
    feature vectors. Null ids and null labels are ignored. Duplicate ids use the mean label and
    the lexicographically smallest text. With no training examples, every score is 0.5.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    content = F.struct(
        text_or_empty(docs["text"]).alias("text"),
        _hash_metadata(docs, metadata).alias("tags"),
    )
    doc_contents = docs.select(doc_id, content.alias("content"))
    sample = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy(doc_id)
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(doc_contents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        doc_contents.join(materialize_lookup(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("content").alias("content"))
        .select("doc_id", "label", "content.*")
        .mapInArrow(
            _vectorize_batches,
            "doc_id long, label double, features array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    vectors = SparseRows(
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        features.value_lengths().to_numpy(),
    )
    parameters = factorization.fit(
        vectors, examples["label"].to_numpy(), _FEATURES, training
    )
    return QualityModel(parameters, tuple(metadata))


def extract_features(texts: pa.Array, metadata_hashes: pa.ListArray) -> SparseRows:
    """Build sparse feature vectors from texts and their hashed metadata.

    Word features have unit L2 norm, so long and short texts carry equal weight. Each structural
    statistic is linearly interpolated between the two nearest of several evenly spaced levels,
    which lets the model learn a nonlinear response. The last feature is a constant bias term.
    """
    words = TextBuffer(texts).words()
    hashes = words.hashes()
    text_word_keys = counts_to_parent_indices(words.counts) << _WORD_BITS | top_bits(
        hashes, _WORD_BITS
    )
    text_word_keys, term_counts = np.unique(text_word_keys, return_counts=True)
    text_indices = text_word_keys >> _WORD_BITS
    term_freqs = term_counts / words.counts[text_indices]

    position = (
        np.sqrt(
            _structure_statistics(words, hashes, text_indices, term_freqs).clip(0, 1)
        )
        * _LEVELS
    )
    level = np.minimum(position.astype(np.int64), _LEVELS - 1)
    lower_features = (
        _FIRST_STRUCTURE_FEATURE + (_LEVELS + 1) * np.arange(level.shape[1]) + level
    )
    metadata_features = (
        1 << _WORD_BITS
    ) + metadata_hashes.flatten().to_numpy().reshape(len(texts), -1)
    indicators = np.column_stack(
        [metadata_features, np.full(len(texts), _FEATURES - 1)]
    )
    features = np.hstack([lower_features, lower_features + 1, indicators])
    values = (
        np.hstack([level + 1 - position, position - level, np.ones(indicators.shape)])
        / 2
    )

    n_word_features = np.bincount(text_indices, minlength=len(texts))
    insert_positions = np.repeat(np.cumsum(n_word_features), features.shape[1])
    return SparseRows(
        np.insert(
            text_word_keys & ((1 << _WORD_BITS) - 1), insert_positions, features.ravel()
        ),
        np.insert(np.sqrt(term_freqs), insert_positions, values.ravel()).astype(
            np.float32
        ),
        n_word_features + features.shape[1],
    )


def _structure_statistics(
    words: ByteSpans,
    hashes: np.ndarray,
    text_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Compute one row of structural statistics per text, given its relative term frequencies."""
    n_texts = len(words.counts)
    byte_lengths = np.diff(words.texts.bounds)
    text_byte_keys = (
        np.repeat(256 * np.arange(n_texts), byte_lengths) + words.texts.data
    )
    histograms = np.bincount(text_byte_keys, minlength=256 * n_texts).reshape(
        n_texts, 256
    )
    n_words = np.maximum(words.counts, 1)
    word_to_text = counts_to_parent_indices(words.counts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_text, values, n_texts) / n_words

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (np.diff(word_to_text) == 0)
    return np.column_stack(
        [
            histograms @ _BYTE_CLASSES.T / np.maximum(byte_lengths, 1)[:, None],
            (np.log1p(words.counts) / 12) ** 2,
            mean_per_word(words.lengths) / 20,
            mean_per_word(words.lengths == 1),
            mean_per_word(repeats_previous),
            np.bincount(text_indices, minlength=n_texts) / n_words,
            np.bincount(text_indices, term_freqs**2, n_texts) - 1 / n_words,
        ]
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column to one feature, bucketing numbers by order of magnitude."""
    hashes = []
    for name in metadata:
        value = docs[name]
        if docs.schema[name].dataType.typeName() in (
            "integer",
            "long",
            "float",
            "double",
        ):
            value = F.rint(F.asinh(value))
        hashes.append(F.pmod(F.hash(F.lit(name), value), F.lit(_METADATA_FEATURES)))
    return F.array(*hashes).cast("array<int>")


def _vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        vectors = extract_features(batch["text"], batch["tags"])
        offsets = counts_to_offsets(vectors.counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": pa.ListArray.from_arrays(
                    offsets, vectors.features.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, vectors.values),
            }
        )
