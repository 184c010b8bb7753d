import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.arrays import TextBuffer, SlidingWindows, iter_text_slices
from closebook.llm.corpus import BROADCAST_BYTES_SETTING, materialize_lookup
from tests.support.comparison import physical_plan

TEXTS = st.lists(
    st.none() | st.text("ab é\n\t\x0b\x00\x1c\xa0😀", max_size=30), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TextBuffer(pa.array(["before", *texts], pa.string())[1:]).words()
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_sliding_windows_do_not_cross_text_boundaries():
    values = np.array([1, 2, 3, 1, 2, 9], np.uint64)
    counts = np.array([3, 0, 2, 1])
    windows = SlidingWindows(values, counts, 2)
    assert windows.counts.tolist() == [2, 0, 1, 0]
    assert windows.numbers(across_texts=True).tolist() == [0, 1, 0]
    assert windows.numbers(across_texts=False).tolist() == [0, 1, 2]
    assert SlidingWindows(values, counts, 2, pad=True).counts.tolist() == [2, 1, 1, 1]


def test_slices_cover_each_text_once_regardless_of_length():
    texts = pa.array(["a" * 5000, None, "", "b" * 900, "c"])
    slices = list(iter_text_slices(texts, 1000))
    assert len(slices) > 1
    assert (
        sum((texts[row_slice].to_pylist() for row_slice in slices), [])
        == texts.to_pylist()
    )
    assert list(iter_text_slices(texts[:0])) == []


def test_lookup_is_broadcast_only_within_size_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_BYTES_SETTING, "10000")
    narrow = spark.range(10)
    wide = narrow.selectExpr("id", "array_repeat(repeat('x', 100), 100) AS words")
    assert "Broadcast" in physical_plan(
        spark.range(99).join(materialize_lookup(narrow), "id")
    )
    assert "Broadcast" not in physical_plan(
        spark.range(99).join(materialize_lookup(wide), "id")
    )
