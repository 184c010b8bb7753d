from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.corpus import BROADCAST_BYTES_SETTING
from closebook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from closebook.llm.lsh_forest import LSHForest
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if 5 * overlap >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap):
            degrees[i] += 1
            degrees[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), component_ids, degrees))


def make_near_duplicate_corpus():
    """Build loose and dense clusters, a transitive chain, exact duplicates and unrelated texts."""
    generator = TextGenerator(1)
    loose_base = generator.text(150)
    dense_base = generator.text(400)
    chain = [generator.text(200)]
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 3))
    texts = (
        [generator.edited(loose_base, 1 + n % 4) for n in range(70)]
        + chain
        + [loose_base] * 30
    )
    texts += [generator.edited(dense_base, 1 + n % 2) for n in range(60)]
    texts += [generator.edited(dense_base, num_edits) for num_edits in range(4, 12)]
    texts += [generator.text(60) for _ in range(40)]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("block_texts", "broadcast_bytes"), [(512, 1 << 20), (16, 0)])
def test_degrees_and_components_match_brute_force(
    spark, setting, block_texts, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rows = make_near_duplicate_corpus()
    joined = jaccard_join(make_documents(spark, rows), block_texts=block_texts)
    assert collect_sorted(joined) == brute_force(rows)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_search(tile, forest):
        raise AssertionError(f"{len(tile)} texts were compared")

    monkeypatch.setattr("closebook.llm.jaccard_join._search_tile", fail_on_search)
    generator = TextGenerator(3)
    text = generator.text(120)
    docs = make_documents(spark, [(n, generator.edited(text, 1)) for n in range(3000)])
    assert collect_sorted(jaccard_join(docs)) == [(n, 0, 2999) for n in range(3000)]


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(2)
    long_text = generator.text(200_000)
    text = generator.text(100)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two"),
    ]
    rows += [
        (7, long_text),
        (8, generator.edited(long_text, 500)),
        (None, text),
        (9, generator.edited(text, 1)),
    ]
    rows += [(10, "again"), (10, "again"), (10, "the same id"), (None, "no id")]
    assert collect_sorted(jaccard_join(make_documents(spark, rows))) == brute_force(
        rows
    )

    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id", "text", "key") == sort_rows(
        (*rows[n], "my key") for n in (0, 3, 5, 6, 9, 10, 12, 13)
    )


def test_handles_empty_corpus(spark):
    assert (
        collect_sorted(
            jaccard_join(make_documents(spark, [])), "doc_id", "class_id", "n_links"
        )
        == []
    )


def test_matches_pairs_at_threshold_but_not_below():
    texts = []
    for pair_id in range(200):
        words = [f"w{pair_id}x{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    forest, texts = LSHForest(), pa.array(texts)
    subtrees = forest.subtrees(texts)
    assert (subtrees[0::3] == subtrees[1::3]).any(axis=1).all()
    similarities = forest.links(texts, np.ones((600, 600), bool))
    assert np.argwhere(np.triu(similarities)).tolist() == [
        [n, n + 1] for n in range(0, 600, 3)
    ]
    assert set(similarities.ravel()) == {0, 0.8}


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError):
        LSHForest(trees=2)
