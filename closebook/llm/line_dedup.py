"""Deduplicate repeated runs of lines across a corpus using content-defined chunking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.llm.arrays import (
    ByteSpans,
    TextBuffer,
    SlidingWindows,
    counts_to_parent_indices,
    concat_ranges,
    split_batches,
)
from closebook.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_key_and_text,
    materialize_lookup,
)
from closebook.session import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking settings. Lines end at a line feed, and blank lines are ignored.

    A rolling hash covers the hashes of the last `window` lines. A chunk ends where that hash is a
    local minimum within `radius` lines on both sides. Boundaries therefore depend only on nearby
    lines and are shift-resistant, and chunks average `2 * radius + 1` lines. Segments with no local
    minimum, such as a run of identical lines, are split every `max_lines` lines.

    A duplicate chunk cannot span a pair of consecutive lines that is unique in the corpus. The hash
    resets at such pairs, so the edges of a passage do not share a chunk with the surrounding text.
    A line with more than `paragraph_words` words is treated as an unwrapped paragraph and is also
    emitted as its own chunk.
    """

    window: int = 4
    radius: int = 1
    max_lines: int = 16
    paragraph_words: int = 50

    def landmarks(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Return the source `row`, byte offset (`place`) and `hash` of each landmark.

        A landmark is a pair of consecutive lines, located at its first line feed, or a paragraph,
        located at its first byte.
        """
        texts = TextBuffer(column)
        lines, n_words = _non_blank_lines(texts)
        hashes = lines.hashes()
        rows = counts_to_parent_indices(lines.counts)
        line_pairs = SlidingWindows(hashes, lines.counts, 2)
        is_paragraph = n_words > self.paragraph_words
        row = np.concatenate([rows[line_pairs.starts], rows[is_paragraph]])
        offsets = np.concatenate(
            [lines.ends[line_pairs.starts], lines.starts[is_paragraph]]
        )
        return {
            "row": row,
            "place": offsets - texts.bounds[row],
            "hash": np.concatenate([line_pairs.hashes(), hashes[is_paragraph]]).view(
                np.int64
            ),
        }

    def chunks(
        self, column: pa.Array, duplicate_offsets: pa.ListArray | None = None
    ) -> dict[str, np.ndarray]:
        """Return the source `row`, `start` and `end` byte of each multi-line chunk and paragraph.

        `duplicate_offsets` lists, per text, the byte offsets of landmarks that occur more than
        once. By default, all landmarks are treated as duplicates.
        """
        texts = TextBuffer(column)
        lines, n_words = _non_blank_lines(texts)
        is_duplicate = np.full(len(texts.data) + 1, duplicate_offsets is None)
        if duplicate_offsets is not None:
            text_indices = counts_to_parent_indices(
                duplicate_offsets.value_lengths().to_numpy()
            )
            is_duplicate[
                texts.bounds[text_indices] + duplicate_offsets.flatten().to_numpy()
            ] = True

        is_reset = (concat_ranges(0, lines.counts) == 0) | ~np.roll(
            is_duplicate[lines.ends], 1
        )
        starts, sizes = _line_segments(self._openings(lines.hashes(), is_reset))
        paragraphs = np.flatnonzero(
            (n_words > self.paragraph_words) & is_duplicate[lines.starts]
        )
        first = np.concatenate([starts[sizes > 1], paragraphs])
        last = np.concatenate([(starts + sizes - 1)[sizes > 1], paragraphs])
        row = counts_to_parent_indices(lines.counts)[first]
        origin = texts.bounds[row]
        return {
            "row": row,
            "start": lines.starts[first] - origin,
            "end": lines.ends[last] - origin,
        }

    def _openings(self, hashes: np.ndarray, is_reset: np.ndarray) -> np.ndarray:
        """Return a mask of the lines that start a chunk, given where the rolling hash resets."""
        _, sizes = _line_segments(is_reset)
        n_before = concat_ranges(0, sizes)
        n_after = np.repeat(sizes, sizes) - n_before - 1
        is_start = is_reset | np.roll(self._minima(hashes, n_before, n_after), 1)
        line_offsets = concat_ranges(0, _line_segments(is_start)[1])
        return is_start | (line_offsets % self.max_lines == 0) & ~np.roll(is_start, -1)

    def _minima(
        self, hashes: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
    ) -> np.ndarray:
        # Shift each older line by one more byte so the hash resynchronizes soon after an edit.
        rolling = np.zeros(len(hashes), np.uint64)
        for lag in range(self.window):
            rolling += (np.roll(hashes, lag) >> np.uint64(1 + 8 * lag)) * (
                n_before >= lag
            )
        is_min = (n_before >= self.radius) & (n_after > self.radius)
        for distance in range(1, self.radius + 1):
            is_min &= rolling < np.minimum(
                np.roll(rolling, distance), np.roll(rolling, -distance)
            )
        return is_min


def remove_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from `text`, preserving all rows and columns of `docs`.

    Among byte-identical chunks, within or across documents, the first is kept, ordered by `doc_id`
    (nulls first), text digest and position. Each duplicate is removed along with its line break.
    An isolated short duplicate line is kept, and the edges of a passage may be kept if the
    surrounding text is also duplicated. Texts with nothing to remove, including null and empty
    ones, are unchanged, and empty input gives empty output. Rows with the same id and text do not
    count as duplicates of each other and have the same chunks removed.
    """
    spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    removals = materialize_lookup(
        _drop_nested_chunks(find_duplicate_chunks(docs, chunking))
        .groupBy("key")
        .agg(spans)
    )
    joined = docs.join(removals, document_key(docs) == removals["key"], "left")
    deduplicated_text = F.coalesce(
        _remove_spans(docs["text"], removals["spans"]), docs["text"]
    )
    row = F.struct(docs["*"]).withField("text", deduplicated_text)
    return joined.select(row.alias("row")).select("row.*")


def find_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the document `key`, `start` and `end` byte of chunks that duplicate an earlier one.

    Only hashes are shuffled for the whole corpus. Chunks are extracted where hashes repeat and are
    then compared by their bytes alone. Map-side aggregation reduces very frequent chunks first.
    """

    def extract_landmarks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = chunking.landmarks(batch["text"])
            yield pa.record_batch(
                {"key": batch["key"].take(columns.pop("row")), **columns}
            )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = chunking.chunks(batch["text"], batch["places"])
            columns["bytes"] = _quoted(batch["text"], **columns)
            yield pa.record_batch(
                {"key": batch["key"].take(columns.pop("row")), **columns}
            )

    keyed = select_key_and_text(docs)
    landmarks = materialize(
        keyed.mapInArrow(extract_landmarks, f"key {KEY_TYPE}, place long, hash long")
    )
    duplicate_hashes = (
        landmarks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = (
        landmarks.join(materialize_lookup(duplicate_hashes), "hash")
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
    )
    schema = f"key {KEY_TYPE}, start long, end long, bytes binary"
    chunks = materialize(
        keyed.join(materialize_lookup(candidates), "key").mapInArrow(
            extract_chunks, schema
        )
    )

    position = F.struct("key", "start")
    first_occurrences = chunks.groupBy("bytes").agg(F.min(position).alias("first"))
    duplicates = skew_join(chunks, first_occurrences, ["bytes"]).filter(
        position != F.col("first")
    )
    return duplicates.select("key", "start", "end")


def _non_blank_lines(texts: TextBuffer) -> tuple[ByteSpans, np.ndarray]:
    """Return the non-blank lines and their word counts."""
    lines = texts.runs(texts.data != ord("\n"))
    word_starts = texts.words().starts
    n_words = np.searchsorted(word_starts, lines.ends) - np.searchsorted(
        word_starts, lines.starts
    )
    has_words = n_words > 0
    return (
        ByteSpans(texts, lines.starts[has_words], lines.ends[has_words]),
        n_words[has_words],
    )


def _line_segments(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's first line index and line count, given a mask of segment starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def _quoted(
    column: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    texts = column.cast(pa.binary()).to_pylist()
    spans = zip(row.tolist(), start.tolist(), end.tolist())
    return pa.array([texts[index][lo:hi] for index, lo, hi in spans], pa.binary())


def _drop_nested_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate each document's chunk spans and drop paragraphs nested in another chunk."""
    window = Window.partitionBy("key").orderBy("start", F.desc("end"))
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.withColumn("reached", F.zeroifnull(max_previous_end)).filter(
        "end > reached"
    )


def _extract_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Return the bytes of `text` for each span, or null where the end precedes the start."""

    def slice_spans(data: Column) -> Column:
        def slice_span(start: Column, end: Column) -> Column:
            position = (start + 1).cast("int")
            length = (end - start).cast("int")
            return F.when(length >= 0, F.substring(data, position, length))

        return F.zip_with(starts, ends, slice_span)

    # Bind the bytes to a lambda variable to evaluate them once; a column would be copied per span.
    return F.transform(F.array(text.cast("binary")), slice_spans)[0]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the lines of `text` outside the sorted byte spans, or null if `spans` is null."""
    starts = F.array_prepend(
        F.transform(spans["end"], lambda end: end + 1), F.lit(0).cast("long")
    )
    ends = F.array_append(
        F.transform(spans["start"], lambda start: start - 1),
        F.octet_length(text).cast("long"),
    )
    return F.array_join(_extract_spans(text, starts, ends).cast("array<string>"), "\n")
