import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook.llm.corpus import read_table
from closebook.llm.quality_rules import apply_quality_rules
from closebook.llm.queries import quality_verdicts
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def test_counts_match_python_reference_on_edge_case_rows(spark):
    rng, generator = random.Random(1), TextGenerator()
    fragments = [
        "a ",
        "a ",
        "b ",
        "é😀",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "#",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    text_at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [None, " \n \n", "a a a a a a", text_at_threshold, generator.text(200_000)]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs = make_documents(spark, rows)
    result = apply_quality_rules(docs, docs.limit(0))
    expected = ((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert collect_sorted(result.drop("log_ratio", "kept")) == sort_rows(expected)
    assert result.filter("log_ratio != 0 OR kept = base_failed").isEmpty()


def test_log_ratio_matches_unhashed_reference(spark):
    texts = ["a b, a c", "a b", "d!! d!!d a,"]
    tokens_by_doc = [re.findall(r"\w+|[,!]+", text) for text in texts]
    ngrams_by_doc = [[*tokens, *zip(tokens, tokens[1:])] for tokens in tokens_by_doc]
    trusted_counts = Counter(ngrams_by_doc[0])
    raw_counts = Counter(sum(ngrams_by_doc, []))
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((trusted_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in ngrams_by_doc
    ]
    docs = make_documents(spark, enumerate(texts))
    result = apply_quality_rules(docs, docs.filter("doc_id = 0"), smoothing=2)
    actual = collect_sorted(result, "doc_id", "log_ratio")
    assert [ratio for _, ratio in actual] == pytest.approx(expected)


def test_keeps_prose_outside_trusted_set_and_rejects_junk(spark):
    generator = TextGenerator()
    texts = [generator.text(200) if n % 5 else generator.junk(200) for n in range(600)]
    docs = make_documents(spark, enumerate(texts))
    result = apply_quality_rules(docs, docs.filter("doc_id % 5 IN (1, 2)"))
    assert collect_sorted(result, "doc_id", "kept") == [
        (n, n % 5 > 0) for n in range(600)
    ]


def test_keeps_high_quality_documents_in_sample_corpus(spark, market_dir):
    result = quality_verdicts(spark, market_dir).filter("NOT base_failed")
    labelled = result.join(read_table(spark, market_dir, "labels"), "doc_id")
    retention_rates = dict(
        labelled.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.2


def test_handles_empty_corpus(spark):
    docs = make_documents(spark, [])
    assert collect_sorted(apply_quality_rules(docs, docs), "doc_id", "kept") == []
