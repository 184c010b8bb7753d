"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator, for use in a top-level `select` or `withColumn`.

    Spark inlines a regular column's expression into every filter on it, so a date string would be
    parsed up to four times. A generator's output is never inlined.
    """
    return F.explode(F.array(value))
