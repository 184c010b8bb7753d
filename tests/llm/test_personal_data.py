"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from closebook.llm.personal_data import find_personal_data
from closebook.llm.queries import personal_data_spans
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_model_entities(texts, detections):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in detections.collect()
        for span in row.spans
        if not span.by_format
    }


def test_counts_and_digests_match_regex_reference(spark, tmp_path):
    fragments = [*" .-+@_(😀\n", "a@b.c", "1.2.3.4", "256", "007"]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "0" * 30 + "1.2.3.4",
        "+4111111111111111",
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (0, texts[0]), (0, "1.1.1.1")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in rows:
        spans = reference_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    detections = personal_data_spans(spark, str(tmp_path))
    assert collect_sorted(detections.drop("spans", "n_learned")) == sort_rows(expected)


def test_scans_long_texts_in_linear_time_without_stack_overflow(spark):
    prefixes = ["a" * 300_000, "1 " * 100_000, "9" * 100_000, "+1" + "(" * 100_000]
    texts = [f"{prefix} x a@b.c" for prefix in prefixes] + [
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * 20_000,
    ]
    detections = find_personal_data(make_documents(spark, enumerate(texts)))
    span_stats = detections.selectExpr(
        "doc_id", "size(spans)", "element_at(spans, -1).end"
    )
    assert collect_sorted(span_stats) == [
        (n, 20_000 if n == 5 else 1, len(text.rstrip())) for n, text in enumerate(texts)
    ]


def test_pattern_bootstrapping_finds_unseen_identifiers(spark):
    generator = TextGenerator()
    texts = [
        f"{generator.text(3)} ring me +1 555 010 {n:04} {generator.text(3)}"
        for n in range(200)
    ]
    local_numbers = [f"010-{n:04}" for n in range(7000, 7040)]
    texts += [
        f"ring me {number} {generator.text(2)}. desk line {number}"
        for number in local_numbers
    ]
    texts += [
        "é😀 desk line x7731-b",
        "order 123456789 of 2024-01-05",
        generator.text(50),
    ]
    detections = find_personal_data(make_documents(spark, enumerate(texts)))
    assert collect_model_entities(texts, detections) == {
        ("phone", number) for number in [*local_numbers, "x7731-b"]
    }


def test_learns_from_seeds_but_not_duplicates_or_ambiguous_patterns(spark):
    texts = ["write to a@example.com"] * 50 + ["write to room-1234"]
    texts += [
        f"see also {address}"
        for n in range(20)
        for address in (f"10.0.0.{n}", f"u{n}@a.example")
    ]
    texts += ["see also rfc-9110"] + [f"staff badge E-{n:05}" for n in range(12)]
    seed_rows = [("badge", f"E-{n:05}") for n in range(10)] + [
        (None, "rfc-9110"),
        ("badge", None),
    ]
    seeds = spark.createDataFrame(seed_rows, "kind string, value string")
    detections = find_personal_data(make_documents(spark, enumerate(texts)), seeds)
    assert collect_model_entities(texts, detections) == {
        ("badge", f"E-{n:05}") for n in range(12)
    }


def test_handles_empty_corpus(spark):
    assert (
        collect_sorted(find_personal_data(make_documents(spark, [])), "doc_id", "spans")
        == []
    )
