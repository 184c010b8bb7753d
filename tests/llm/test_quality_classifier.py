import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.corpus import read_table
from closebook.llm.factorization import (
    SparseRows,
    TrainingConfig,
    fit,
    predict_probabilities,
)
from closebook.llm.quality_classifier import fit_quality_model
from closebook.llm.queries import fit_on_training_split, quality_scores
from tests.llm.corpora import TextGenerator, make_documents, collect_sorted

LABELS = "doc_id long, quality int"


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.3, (5, 9))
    values = rng.normal(size=6)
    feature_ids = np.array([0, 2, 3, 5, 7, 8])
    weights = parameters[0, feature_ids]
    factors = parameters[1:, feature_ids].T
    logit = weights @ values + sum(
        factors[a] @ factors[b] * values[a] * values[b]
        for a, b in combinations(range(6), 2)
    )
    actual = predict_probabilities(
        parameters, SparseRows(feature_ids, values, np.array([0, 6]))
    )
    assert actual == pytest.approx([0.5, 1 / (1 + np.exp(-logit))])


def test_factorization_machine_learns_xor():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    labels = np.array([1, 0, 0, 1])
    assert predict_probabilities(
        fit(rows, labels, 4, TrainingConfig()), rows
    ) == pytest.approx(labels, abs=0.05)


def test_held_out_accuracy(spark, market_dir):
    labels = read_table(spark, market_dir, "labels")
    rows = quality_scores(spark, market_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = make_documents(spark, enumerate(TextGenerator().lines(30))).withColumn(
        "n_chars", F.length("text")
    )
    held_out = [(n, 0) for n in range(30) if zlib.crc32(b"%d" % n) % 3 == 1]
    model = fit_on_training_split(docs, spark.createDataFrame(held_out, LABELS))
    assert set(collect_sorted(docs.select(model.score(docs)))) == {(0.5,)}


def test_uses_metadata_features_and_respects_max_examples(spark):
    docs = make_documents(spark, [(n, f"word{n}") for n in range(60)])
    docs = docs.withColumn("site", F.expr("if(doc_id % 2 = 1, 'good.example', NULL)"))
    labels = spark.createDataFrame([(n, n % 2) for n in range(600)], LABELS)
    model = fit_quality_model(docs, labels, metadata=["site"], max_examples=20)
    assert np.count_nonzero(model.parameters[0, : 1 << 16]) == 20
    assert collect_sorted(docs.filter(model.score(docs) > 0.5), "doc_id") == [
        (n,) for n in range(1, 60, 2)
    ]


def test_handles_edge_case_rows(spark):
    generator = TextGenerator()
    rows = [(n, generator.text(40) if n % 2 else generator.junk(40)) for n in range(80)]
    text_with_junk_suffix = (
        generator.text(3000) + " " + " | ".join(generator.words(200_000))
    )
    rows += [
        (80, None),
        (81, ""),
        (82, text_with_junk_suffix),
        (None, rows[1][1]),
        rows[1],
    ]
    labels = [(n, n % 2) for n in range(80)] + [(80, None), (None, 1), (81, 0), (81, 1)]
    docs = make_documents(spark, rows)
    labels = spark.createDataFrame(labels, LABELS)
    scored = collect_sorted(
        docs.select("doc_id", fit_quality_model(docs, labels).score(docs))
    )
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[80] == scores[81] and scores[None] == scores[1] > 0.5 > scores[82]

    empty_docs = docs.limit(0)
    assert (
        empty_docs.select(
            fit_quality_model(empty_docs, labels).score(empty_docs)
        ).collect()
        == []
    )
