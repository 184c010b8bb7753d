"""PII detection using only built-in Spark functions.

Regex matches for email addresses, IP addresses, card numbers and phone numbers provide the seeds.
Their context words are then used to find more PII in similar contexts (see `bootstrapping`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.bootstrapping import BootstrapConfig, label_instances
from closebook.llm.corpus import select_key_and_text
from closebook.session import materialize

# One regex per PII kind, in output order. The patterns avoid backtracking into repetitions, so
# matching takes linear time and constant stack depth on any input.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidate identifiers: grouped digits, or a token containing a digit or an @.
_IDENTIFIER_PATTERN = (
    r"(?<![\w.@+-])(?=[A-Za-z_.+-]*+[0-9@]|\([0-9])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])*+|\w)\w*+(?:[.@+-]\w++)*+"
)
_IDENTIFIER_LENGTHS = (6, 254)
_UNKNOWN = "unknown"
# Prefilter: text without a kind's marker character cannot match, so its regex is skipped.
_KIND_MARKERS = {"email": "@", "phone": "+"}
_CONTEXT_CHARACTERS = 60


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `doc_id` and an array of PII `spans` (possibly empty) for each row of `docs`.

    A span has `kind`, `start` and `end` (in code points, end exclusive), `confidence`, and
    `by_format`, which is true for a leftmost match of the kind's regex that passes validation:
    octets up to 255 for IP addresses, 13 to 19 digits and a Luhn check for cards, and 9 to 15
    digits for phones. Regex spans may overlap across kinds; learned spans never overlap any span.
    Spans are sorted by kind (in `PII_PATTERNS` order, then by name) and then by start.

    `seeds` (`kind`, `value`) adds known identifiers of any kind; rows with a null are ignored.
    Null and empty texts have no spans. Duplicate texts add no evidence and get the same spans.
    """
    keyed_docs = select_key_and_text(docs)
    mentions = materialize(_extract_mentions(keyed_docs))
    is_pii_match = F.col("kind") != _UNKNOWN

    seed_labels = mentions.filter(is_pii_match).select("instance", "kind")
    if seeds is not None:
        seed_labels = seed_labels.union(seeds.select(F.lower("value"), "kind").dropna())
    graph = mentions.select("instance", F.explode("patterns").alias("pattern"))
    labels = label_instances(graph, seed_labels, bootstrap)

    span_cols = ["key", "kind", "start", "end"]
    regex_spans = mentions.filter(is_pii_match).selectExpr(
        *span_cols, "1D AS confidence", "true AS by_format"
    )
    learned_spans = mentions.filter(~is_pii_match).drop("kind").join(labels, "instance")
    spans = regex_spans.union(
        learned_spans.selectExpr(*span_cols, "confidence", "false")
    )

    kind_order = F.array_position(
        F.array(*map(F.lit, PII_PATTERNS), F.col("kind")), F.col("kind")
    )
    span = F.struct("kind", "start", "end", "confidence", "by_format").alias("span")
    sorted_spans = F.array_sort(F.collect_list(F.struct(kind_order, span)))["span"]
    spans_by_key = spans.groupBy("key").agg(sorted_spans.alias("spans"))
    return keyed_docs.join(spans_by_key, "key", "left").select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Return validated PII regex matches, plus candidate identifiers that do not overlap them."""
    window_asc = Window.partitionBy("key").orderBy("start")
    window_desc = Window.partitionBy("key").orderBy(F.desc("start"))
    is_pii_match = F.col("kind") != _UNKNOWN
    overlaps_match = (
        F.max(F.when(is_pii_match, F.col("end"))).over(window_asc) > F.col("start")
    ) | (F.min(F.when(is_pii_match, F.col("start"))).over(window_desc) < F.col("end"))
    return (
        _locate_matches(keyed_docs)
        .filter(_is_valid(F.col("kind"), F.col("value")))
        .withColumn("touches", F.coalesce(overlaps_match, F.lit(False)))
        .filter(is_pii_match | ~F.col("touches"))
        .withColumns({"instance": F.lower("value"), "patterns": _context_patterns()})
        .select("key", "kind", "start", "end", "instance", "patterns")
    )


def _locate_matches(keyed_docs: DataFrame) -> DataFrame:
    """Return each match with its offsets and context. Offsets are cumulative sums of lengths."""
    text = F.col("text")

    def extract_matches(kind: str, pattern: str) -> Column:
        result = F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
            F.split(text, pattern).alias("gaps"),
        )
        return F.when(text.contains(_KIND_MARKERS.get(kind, "")), result)

    matches_by_kind = F.array(
        *(
            extract_matches(*item)
            for item in {**PII_PATTERNS, _UNKNOWN: _IDENTIFIER_PATTERN}.items()
        )
    )
    before = F.get("gaps", F.col("number"))
    after = F.get("gaps", F.col("number") + 1)
    matches = (
        keyed_docs.filter(text.rlike("[0-9@]"))
        .select("key", F.inline(matches_by_kind))
        .select("key", "kind", "gaps", F.posexplode("values").alias("number", "value"))
        .withColumns(
            {
                "advance": F.length(before) + F.length("value"),
                "before": F.right(before, F.lit(_CONTEXT_CHARACTERS)),
                "after": F.left(after, F.lit(_CONTEXT_CHARACTERS)),
            }
        )
        .drop("gaps")
        .distinct()
        .repartition("key")
    )
    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("number"))
    return matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda n: n.try_cast("int") <= 255),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == _UNKNOWN, F.length(value).between(*_IDENTIFIER_LENGTHS))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: every second digit from the right is doubled and digit-summed."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(index % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .try_cast("int"),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _context_patterns() -> Column:
    """Build a mention's patterns, e.g. `call me _`, `me _ after`, `_ after six`, `me <999-9999>`.

    `^` and `$` are placeholders for missing words on the left and right, respectively.
    """
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    left1, left2 = (
        F.coalesce(F.try_element_at(left, F.lit(-n)), F.lit("^")) for n in (1, 2)
    )
    right1, right2 = (
        F.coalesce(F.try_element_at(right, F.lit(n)), F.lit("$")) for n in (1, 2)
    )
    shape = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]", "9")
    has_left = F.size(left) > 0
    has_right = F.size(right) > 0
    return F.array_compact(
        F.array(
            F.when(has_left, F.format_string("%s %s _", left2, left1)),
            F.when(has_left | has_right, F.format_string("%s _ %s", left1, right1)),
            F.when(has_right, F.format_string("_ %s %s", right1, right2)),
            F.format_string("%s <%s>", left1, shape),
        )
    )
