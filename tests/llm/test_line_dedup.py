import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa

from closebook.llm.corpus import BROADCAST_BYTES_SETTING
from closebook.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted


def get_chunk_spans(text, anchor_offsets=None):
    repeated_offsets = (
        None
        if anchor_offsets is None
        else pa.array([anchor_offsets], pa.list_(pa.int64()))
    )
    chunks = ChunkingConfig().chunks(pa.array([text]), repeated_offsets)
    return list(zip(chunks["start"].tolist(), chunks["end"].tolist()))


def reference_anchors(text):
    lines = [line for line in re.finditer(rb".+", text.encode()) if line[0].split()]
    pair_anchors = [
        (left.end(), (left[0], right[0])) for left, right in pairwise(lines)
    ]
    return pair_anchors + [
        (line.start(), line[0]) for line in lines if len(line[0].split()) > 50
    ]


def deduplicate_sequentially(texts):
    anchor_counts = Counter(
        content for text in texts for _, content in reference_anchors(text)
    )
    seen = set()
    for text in texts:
        data, dropped_lines = text.encode(), set()
        offsets = [
            offset
            for offset, content in reference_anchors(text)
            if anchor_counts[content] > 1
        ]
        for start, end in get_chunk_spans(text, offsets):
            if data[start:end] in seen:
                dropped_lines.update(
                    range(data.count(b"\n", 0, start), data.count(b"\n", 0, end) + 1)
                )
            seen.add(data[start:end])
        yield "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in dropped_lines
        )


def test_chunk_boundaries_are_shift_resistant():
    generator = TextGenerator()
    passage = generator.lines(300)
    texts = ["\n".join(generator.lines(shift) + passage) for shift in (0, 1, 7)]
    baseline, *shifted = (
        {text.encode()[start:end] for start, end in get_chunk_spans(text)}
        for text in texts
    )
    assert all(chunk.count(b"\n") >= 1 for chunk in baseline)
    assert sum(chunk.count(b"\n") + 1 for chunk in baseline) == 300
    assert all(len(baseline - chunks) <= 2 for chunks in shifted)


def test_splits_identical_lines_into_multiple_chunks():
    assert len(get_chunk_spans("the same line\n" * 160)) >= 10


def test_matches_sequential_deduplication(spark, setting):
    generator = TextGenerator(1)
    passages = [generator.lines(count) for count in (1, 2, 12, 30)]
    texts = [
        "\n".join(
            [
                *generator.lines(n % 5),
                *passages[n % 4],
                "",
                *generator.lines(2),
                *passages[n % 3],
            ]
        )
        for n in range(60)
    ]
    texts += [texts[7], "\n".join(generator.lines(20))]
    expected = list(enumerate(deduplicate_sequentially(texts)))
    assert (expected[0][1], expected[60][1], expected[61][1]) == (
        texts[0],
        "",
        texts[61],
    )
    assert not any(line in expected[11][1] for line in passages[3])

    docs = make_documents(spark, enumerate(texts))
    assert collect_sorted(remove_duplicate_chunks(docs), "doc_id", "text") == expected
    setting(BROADCAST_BYTES_SETTING, 0)
    assert collect_sorted(remove_duplicate_chunks(docs), "doc_id", "text") == expected


def test_removes_entire_duplicate_passage_and_preserves_surrounding_lines(spark):
    generator = TextGenerator(2)
    passages = [
        *(generator.lines(count) for count in (2, 3, 4, 7, 40)),
        [generator.text(51)],
    ]
    passages.append([generator.text(60), generator.text(3), generator.text(70)])
    short_single_lines = [generator.lines(1), [generator.text(50)]]
    texts, expected = [], []
    for passage in passages + short_single_lines:
        for copy_index in range(4):
            prefix = generator.lines(copy_index)
            suffix = generator.lines(3 - copy_index)
            retained_lines = [] if copy_index and passage in passages else passage
            texts.append("\n".join(prefix + passage + suffix))
            expected.append("\n".join(prefix + retained_lines + suffix))
    deduplicated = remove_duplicate_chunks(make_documents(spark, enumerate(texts)))
    assert collect_sorted(deduplicated, "doc_id", "text") == list(enumerate(expected))


def test_removes_duplicate_paragraph_first_seen_in_larger_chunk(spark):
    paragraph = TextGenerator(3).text(80)
    page = f"a title\n{paragraph}\na footer"
    docs = make_documents(
        spark, [(1, page), (2, page), (3, f"above\n{paragraph}\nbelow")]
    )
    expected = [(1, page), (2, ""), (3, "above\nbelow")]
    assert collect_sorted(remove_duplicate_chunks(docs), "doc_id", "text") == expected


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    class ConstantHashConfig(ChunkingConfig):
        def landmarks(self, column):
            anchors = super().landmarks(column)
            return anchors | {"hash": np.zeros_like(anchors["hash"])}

    docs = make_documents(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    deduplicated = remove_duplicate_chunks(docs, ConstantHashConfig())
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (1, "a\nb"),
        (2, "a\nB"),
        (3, ""),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n} of a long text" for n in range(200_000))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, "\n \n\n"),
        (5, "one line"),
        (6, "one line"),
    ]
    unchanged_rows += [(7, "é\n😀"), (7, "é\n😀"), (None, "x\ny"), (8, long_text)]
    docs = make_documents(
        spark,
        [*unchanged_rows, (9, "é\n😀"), (9, "é\n😀"), (9, "x\ny"), (10, long_text)],
    )
    deduplicated = remove_duplicate_chunks(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [*unchanged_rows, (9, ""), (9, ""), (9, ""), (10, "")]
    actual = collect_sorted(deduplicated, "doc_id", "text", "spans")
    assert actual == sort_rows((*row, "my spans") for row in expected)


def test_handles_empty_corpus(spark):
    assert (
        collect_sorted(
            remove_duplicate_chunks(make_documents(spark, [])), "doc_id", "text"
        )
        == []
    )
