"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key digest row spans start end count root score hash length words item before".split()

_SYLLABLES = "ka lo mi nu ra se ti vo ber dan fel gor hin jus pé ñu".split()


class TextGenerator:
    """Seeded random text generator with a Zipf-like word frequency distribution."""

    def __init__(self, seed: int = 0) -> None:
        vocab_rng = random.Random(0)
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(vocab_rng.choices(_SYLLABLES, k=1 + (n > 10) + (n > 100)))
            for n in range(1500)
        ]
        self._weights = [1 / (n + 5) for n in range(len(self.vocabulary))]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def lines(self, count: int) -> list[str]:
        return [self.text(8) for _ in range(count)]

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"x{self.random.getrandbits(30)}"
        return " ".join(words)

    def junk(self, count: int) -> str:
        words = self.words(count)
        return self.random.choice(
            [
                " | ".join(words),
                " ".join(f"{word.upper()}!!" for word in words),
                " ".join(f"{word}###" for word in words),
            ]
        )


def make_documents(spark, rows, num_partitions: int = 3, names=("doc_id", "text")):
    """Build a DataFrame from `(id, text)` rows, adding `CONFLICTING_COLUMNS` as extra columns."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], list(names)
    )
    extra_columns = {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
