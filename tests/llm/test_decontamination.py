import re

import pytest

from closebook.llm.corpus import BROADCAST_BYTES_SETTING
from closebook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force(rows, items):
    matches = []
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        for item_id, item in set(items):
            item_shingles = shingles(item)
            if item_shingles and 5 * (
                overlap := len(doc_shingles & item_shingles)
            ) >= 4 * len(item_shingles):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return sort_rows(matches)


def make_benchmark(spark, items):
    return make_documents(spark, items, names=("item_id", "text"))


def test_finds_contamination_across_item_and_document_sizes(spark, setting):
    generator = TextGenerator(1)
    prompt = generator.text(30)
    items = [generator.text(size) for size in (5, 9, 14, 24, 40, 80, 300)]
    items += [f"{prompt} {generator.text(size)}" for size in range(1, 25, 2)]
    texts = [prompt, generator.text(500)]
    for item in items:
        truncated = " ".join(item.split()[: 4 + len(shingles(item)) * 4 // 5])
        passages = {0: item, 20: truncated, 300: generator.edited(item, 1), 5000: item}
        for size, passage in passages.items():
            texts.append(
                f"{generator.text(size)} «{passage.upper()}», {generator.text(size)}"
            )
    rows = list(enumerate(texts))
    items = list(enumerate(items))
    expected = brute_force(rows, items)
    assert any(row[-1] == 0.8 for row in expected)

    docs = make_documents(spark, rows)
    assert (
        collect_sorted(find_contamination(docs, make_benchmark(spark, items)))
        == expected
    )
    setting(BROADCAST_BYTES_SETTING, 0)
    long_items = items[5:7]
    matches = find_contamination(docs, make_benchmark(spark, long_items))
    assert collect_sorted(matches) == brute_force(rows, long_items)


@pytest.mark.parametrize("run_words", [13, 8])
def test_drops_ngram_matches_at_any_offset_and_keeps_shorter_overlaps(spark, run_words):
    words = [f"w{n}" for n in range(60)]

    def make_texts(length):
        passages = [
            " ".join(words[start : start + length]) for start in (0, 11, 60 - length)
        ]
        return [
            "pad " * n + passage.upper()
            for n in range(run_words)
            for passage in passages
        ]

    clean_rows = list(enumerate([*make_texts(run_words - 1), None, ""]))
    contaminated_rows = [
        *enumerate(make_texts(run_words)),
        (None, "echo, " * run_words),
    ]
    items = [
        (1, " ".join(words)),
        (2, "echo " * run_words + TextGenerator().text(40)),
        (3, None),
    ]
    docs = make_documents(spark, clean_rows + contaminated_rows)
    result = drop_contaminated(docs, make_benchmark(spark, items), run_words=run_words)
    assert result.dtypes == docs.dtypes and collect_sorted(
        result, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(2)
    item = generator.text(12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (5, "the same id"),
        (None, "x"),
        (None, "x"),
    ]
    rows = [
        *clean_rows,
        (4, f"{generator.text(200_000)} {item}"),
        (5, item),
        (5, item),
        (None, item),
    ]
    docs = make_documents(spark, rows)
    benchmark = make_benchmark(spark, items)
    assert collect_sorted(find_contamination(docs, benchmark)) == brute_force(
        rows, items
    )
    result = drop_contaminated(docs, benchmark)
    assert result.dtypes == docs.dtypes and collect_sorted(
        result, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, TextGenerator().text(9))]
    assert (
        collect_sorted(
            find_contamination(make_documents(spark, []), make_benchmark(spark, rows))
        )
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, rows), make_benchmark(spark, [])
        ).count()
        == 1
    )
