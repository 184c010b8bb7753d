import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
    pack_by_sum_of_squares,
)
from closebook.llm.queries import packing_plan
from closebook.llm.tokens import Encoder, read_vocabulary, vocabulary_path
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted

FRAGMENTS = [*"aZéÉßÿİΣ東😀 \n\t\x1c\x85\xa0́̌ .,!?;:'-<|0", "'s", "'LL", "J", "word"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer_ids(tokenizer, encoder, texts):
    assert encoder.by_words
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    vocabulary = read_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    text = "Two  spaces,\nA line"
    ids, _ = Encoder(vocabulary).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(vocabulary).encode(text).ids


def test_each_bin_assignment_minimizes_sum_of_squares():
    capacity = 20
    lengths = random.Random(1).choices(range(1, 21), k=300)

    def sum_of_squares(loads):
        return sum(
            n * n for load, n in Counter(loads.values()).items() if load < capacity
        )

    loads = {}
    for length, bin_id, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths), capacity)
    ):
        candidates = {**loads, "new": 0}.items()
        min_cost = min(
            sum_of_squares(loads | {b: n + length})
            for b, n in candidates
            if n + length <= capacity
        )
        assert offset == loads.get(bin_id, 0)
        loads[bin_id] = offset + length
        assert loads[bin_id] <= capacity and sum_of_squares(loads) == min_cost


def check_sequence_lengths(packed):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_pieces_match_tokenizer_on_edge_case_rows(spark, tokenizer):
    generator = TextGenerator()
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 4095),
        (4, "a " * 4096),
        (5, generator.text(150_000)),
    ]
    rows += [(None, "no id"), (6, "twice"), (6, "twice")]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    plan = packing_plan(make_documents(spark, rows))
    assert collect_sorted(
        plan, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert max(check_sequence_lengths(plan)) == 4096


def test_sharded_packing_uses_near_optimal_sequence_count(spark):
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 9000).clip(1, 4096).astype(int)
    pieces = spark.createDataFrame(
        pa.table([lengths] * 3, ["length", "offset", "serial"])
    )
    sequence_lengths = check_sequence_lengths(
        pack_pieces(pieces, pieces_per_shard=3000)
    )
    assert sum(sequence_lengths) == lengths.sum() and max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= 1.005 * lengths.sum() / 4096


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces = spark.createDataFrame(pa.table({"length": [None, 0, 9, 8]}))
    assert collect_sorted(pack_pieces(pieces, capacity=8), "length", "offset") == [
        (None, None),
        (0, None),
        (8, 0),
        (9, None),
    ]


def test_document_tokens_round_trip_through_packing(spark, tokenizer):
    texts = [TextGenerator(n).text(n) for n in range(10)]
    pieces = tokenize_and_split(make_documents(spark, enumerate(texts)), capacity=64)
    tokens_by_doc = {}
    for sequence in assemble_sequences(pack_pieces(pieces, capacity=64)).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        tokens_by_doc |= {
            doc_id: part.tolist() for doc_id, part in zip(sequence.doc_ids, parts)
        }
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in enumerate(texts)
    }


def test_handles_empty_corpus(spark):
    assert (
        collect_sorted(packing_plan(make_documents(spark, [])), "doc_id", "sequence_id")
        == []
    )
