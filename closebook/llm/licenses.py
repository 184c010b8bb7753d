"""Detect licence notices: find candidates by winnowing, then verify them by banded alignment.

Winnowing follows Schleimer et al. (SIGMOD 2003); the alignment follows Smith and Waterman (1981).
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.arrays import (
    ByteSpans,
    TextBuffer,
    SlidingWindows,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    split_batches,
    is_utf8_start_byte,
    top_bits,
)
from closebook.llm.corpus import select_id_and_text
from closebook.llm.license_templates import standard_templates

# Limit on the total word count of all templates, because the index is serialized to every task.
MAX_TEMPLATE_WORDS = 1_000_000

# Any match of three consecutive words (the shortest notice) is guaranteed to share a fingerprint.
_NGRAM_WORDS = 2
_WINNOW_WINDOW = 2
_FILTER_BITS = 20
# Align a candidate only if this fraction of a template's fingerprints lies near one diagonal.
_MIN_FINGERPRINT_SHARE = 0.25
# The band is narrower than its template, so one notice's band never covers an adjacent notice.
_MIN_BAND, _MAX_BAND = 2, 64
# Each alignment cell packs three fields, from high to low bits: score, match count, start column.
_FIELD_BITS = 20
_SCORE_UNIT = 1 << 2 * _FIELD_BITS
_MATCH_INCREMENT = 2 * _SCORE_UNIT + (1 << _FIELD_BITS)

_NOTICE_SCHEMA = "doc_id long, license string, start long, end long, matched_words long, coverage double"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    *,
    min_coverage: float = 0.9,
) -> DataFrame:
    """Return `doc_id`, `license`, `start`, `end`, `matched_words` and `coverage` for each notice.

    `templates` are (licence id, text) pairs of at least three words, and default to
    `standard_templates()`. Case, punctuation and whitespace are ignored. Coverage is the fraction
    of template words matched by the alignment and must reach `min_coverage`, so the shortest
    templates must match in full. Spans are in code points, end exclusive. When notices overlap, the
    highest-scoring alignment is kept, and ties go to the earlier template.

    Rows without a notice, including null and empty texts, produce no output. Duplicate rows each
    produce their own notices, and ids are passed through unchanged. The scan needs no shuffle.
    """
    index = TemplateIndex(
        list(standard_templates() if templates is None else templates)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            notices = index.notices(batch["text"], min_coverage)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(notices.pop("row")), **notices}
            )

    return select_id_and_text(docs).mapInArrow(scan_batches, _NOTICE_SCHEMA)


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprint to template and position."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self._licenses = pa.array(
            [license_id for license_id, _ in templates], pa.string()
        )
        words = _words(pa.array([text for _, text in templates], pa.string()))
        self._sizes, hashes = words.counts, words.hashes()
        if (self._sizes < _NGRAM_WORDS + _WINNOW_WINDOW - 1).any():
            raise ValueError("a template needs at least three words")
        if len(hashes) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
        self._wordings = np.split(hashes, np.cumsum(self._sizes))
        self._bands = np.clip(self._sizes // 4, _MIN_BAND, _MAX_BAND)

        fingerprints, positions = winnow(hashes, self._sizes)
        order = np.argsort(fingerprints, kind="stable")
        self._prints = fingerprints[order]
        self._templates = counts_to_parent_indices(self._sizes)[positions[order]]
        self._positions = concat_ranges(0, self._sizes)[positions[order]]
        self._votes_needed = np.ceil(
            _MIN_FINGERPRINT_SHARE * np.bincount(self._templates)
        )
        self._maybe_indexed = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_indexed[top_bits(fingerprints, _FILTER_BITS)] = True

    def notices(
        self, texts: pa.Array, min_coverage: float
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the notices in `texts` as columns, where `row` is the index of the source text."""
        words = _words(texts)
        hashes = words.hashes()
        bounds = counts_to_offsets(words.counts)
        template_ids, rows, diagonals = self._candidates(hashes, words.counts)

        matches = [np.empty((6, 0), np.int64)]
        for template_id in np.unique(template_ids):
            mask = template_ids == template_id
            limits = bounds[rows[mask]], bounds[rows[mask] + 1]
            template_words = self._wordings[template_id]
            band = self._bands[template_id]
            alignments = align(template_words, hashes, diagonals[mask], band, *limits)
            matches.append(np.array([template_ids[mask], rows[mask], *alignments]))
        matches = np.hstack(matches)
        matches = matches[:, matches[3] / self._sizes[matches[0]] >= min_coverage]
        template_ids, rows, _, n_matched, first, last = matches[
            :, _select_non_overlapping_spans(*matches[[2, 4, 5]])
        ]

        continuation_offsets = np.flatnonzero(~is_utf8_start_byte(words.texts.data))
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                words.texts.bounds[rows],
                words.starts[first],
                words.ends[last],
            )
        )
        return {
            "row": rows,
            "license": self._licenses.take(template_ids),
            "start": start - text_start,
            "end": end - text_start,
            "matched_words": n_matched,
            "coverage": n_matched / self._sizes[template_ids],
        }

    def _candidates(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the template id, row and diagonal (implied template start) of each candidate."""
        fingerprints, positions = winnow(hashes, counts)
        maybe_indexed = self._maybe_indexed[top_bits(fingerprints, _FILTER_BITS)]
        fingerprints, positions = fingerprints[maybe_indexed], positions[maybe_indexed]
        start, end = (
            np.searchsorted(self._prints, fingerprints, side)
            for side in ("left", "right")
        )
        postings = concat_ranges(start, end - start)
        positions = np.repeat(positions, end - start)

        template_ids = self._templates[postings]
        diagonals = positions - self._positions[postings]
        keys = (template_ids << 40) + diagonals
        sorted_keys = np.sort(keys)
        bands = self._bands[template_ids]
        votes = sorted_keys.searchsorted(keys + bands + 1) - sorted_keys.searchsorted(
            keys - bands
        )
        rows = np.searchsorted(np.cumsum(counts), positions, "right")
        candidates = np.array([template_ids, rows, diagonals])[
            :, votes >= self._votes_needed[template_ids]
        ]
        return np.unique(candidates, axis=1)


def winnow(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash of each sliding window and the index of its first word."""
    ngrams = SlidingWindows(hashes, counts, _NGRAM_WORDS)
    values = ngrams.hashes()
    min_indices = starts = SlidingWindows(values, ngrams.counts, _WINNOW_WINDOW).starts
    for step in range(1, _WINNOW_WINDOW):
        min_indices = np.where(
            values[starts + step] <= values[min_indices], starts + step, min_indices
        )
    selected = min_indices[np.diff(min_indices, prepend=-1) > 0]
    return values[selected], ngrams.starts[selected]


def align(
    template_words: np.ndarray,
    words: np.ndarray,
    diagonals: np.ndarray,
    band: int,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the best local alignment of `template_words` within `band` words of each diagonal.

    Vectorized over diagonals. Each alignment is restricted to `words` from its lower bound to its
    upper bound (exclusive). A match scores 2; a substitution, deletion or insertion costs 1.
    Returns the scores, the match counts, and the indices of the first and last matched words.
    """
    band_offsets = np.arange(2 * band + 1)
    origins = diagonals - band
    cells = np.zeros((len(diagonals), len(band_offsets)), np.int64)
    best, last = np.zeros((2, len(diagonals)), np.int64)
    for step, word in enumerate(template_words):
        positions = origins[:, None] + step + band_offsets
        in_bounds = (lower_bounds[:, None] <= positions) & (
            positions < upper_bounds[:, None]
        )
        is_match = in_bounds & (words.take(positions, mode="clip") == word)
        previous = np.where(cells >= _SCORE_UNIT, cells, step + band_offsets)
        current = previous + np.where(is_match, _MATCH_INCREMENT, -_SCORE_UNIT)
        current[:, :-1] = np.maximum(current[:, :-1], cells[:, 1:] - _SCORE_UNIT)
        cells = (
            np.maximum.accumulate(current + band_offsets * _SCORE_UNIT, axis=1)
            - band_offsets * _SCORE_UNIT
        )

        row_max = cells.max(axis=1)
        last = np.where(row_max > best, step + cells.argmax(axis=1), last)
        best = np.maximum(best, row_max)
    mask = (1 << _FIELD_BITS) - 1
    return (
        best // _SCORE_UNIT,
        best >> _FIELD_BITS & mask,
        origins + (best & mask),
        origins + last,
    )


def _select_non_overlapping_spans(
    scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Greedily select non-overlapping spans by descending score.

    `ends` are inclusive. Returns the indices of the selected spans in text order.
    """
    selected: list[int] = []
    for span in np.argsort(-scores, kind="stable"):
        insert_at = bisect(selected, ends[span], key=starts.item)
        if not insert_at or ends[selected[insert_at - 1]] < starts[span]:
            selected.insert(insert_at, span)
    return np.array(selected, np.int64)


def _words(column: pa.Array) -> ByteSpans:
    """Tokenize into lowercase alphanumeric words. Lowercasing preserves code point offsets."""
    texts = TextBuffer(pc.utf8_lower(column))
    data = texts.data
    is_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Exclude Latin-1 signs and typographic punctuation and symbols by their UTF-8 lead bytes.
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        is_word[
            np.flatnonzero(data[: len(data) - size + 1] == lead)[:, None] + range(size)
        ] = False
    return texts.runs(is_word)
