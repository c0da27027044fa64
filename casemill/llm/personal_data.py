"""PII detection by bootstrapped contextual pattern extraction, using only DataFrame functions.

Strict formats match the seeds: email addresses, IP addresses, card numbers and phone numbers. A loose
format matches all other identifier-like strings. The tokens around each mention form its context
patterns, giving a bipartite graph of patterns and instances over the whole corpus. Confidence is then
propagated iteratively: a pattern's confidence for a kind is the average over its distinct instances,
and an instance inherits from its highest-scoring accepted pattern. For example, once "call me at" has
preceded enough valid phone numbers, it detects numbers in other notations, which in turn support
further patterns. Seeds are always reported.

Offsets are zero-based code points with an exclusive end. Null text is treated as empty and has no spans.
Texts are scanned in full, in linear time. Every input row gets a result regardless of its id, and
duplicate rows or mentions add no weight to a pattern. Ties between kinds are broken by name. Empty
input produces empty output. Other columns are ignored.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from casemill.llm.arrays import let, cumulative_max, cumulative_sum
from casemill.llm.documents import alias_columns, text
from casemill.operators.joins import spread_join
from casemill.sources.store import materialize


class PiiFormat(NamedTuple):
    """Leftmost matches of `pattern`, filtered by `is_valid`. `hint` is a prefilter regex that every match contains."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


class BootstrapConfig(NamedTuple):
    """Pattern acceptance thresholds, the damping factor for inherited confidence, and the iteration limit."""

    min_confidence: float = 0.7
    min_instances: int = 5
    damping: float = 0.95
    iterations: int = 3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return aggregate(weighted, lit(0), lambda acc, digit: acc + digit) % 10 == 0


# Lookbehinds and possessive quantifiers don't change the matches. They keep long runs linear and avoid stack overflows.
SEED_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        lambda value: value.rlike(
            r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"
        ),
    ),
    "card": PiiFormat(
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        lambda value: let(
            _extract_digits(value),
            lambda digits: length(digits).between(14, 19) & _passes_luhn(digits),
        ),
    ),
    "phone": PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}

# Digit groups or a single alphanumeric token, at least six characters long and containing a digit or an @.
IDENTIFIER_FORMAT = PiiFormat(
    r"(?<![\w.@%+/-])(?:[+(]?[0-9]++(?:[\x20().-]{1,2}+[0-9]++)++\w*+"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])\w++(?:[.@%+/-]\w++)*+)",
    "[0-9@]",
    lambda value: (length(value) >= 6) & value.rlike("[0-9@]"),
)

# Size of the context window, in characters on each side of a mention.
_CONTEXT_CHARS = 48

# Confidence never decreases. Iteration stops once the total gain falls below this threshold.
_CONVERGENCE_TOLERANCE = 1e-3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return doc_id and `spans` (kind, start, end, confidence, is_base) for each row, sorted by start, then kind.

    Base spans match a seed format. `seeds` (kind, value) optionally adds known identifiers of any kind.
    """
    mentions = find_mentions(docs)
    _, instances = score_graph(mentions, seeds, config)
    unlabelled = (
        mentions.select("place", inline("mentions")).filter("kind IS NULL").drop("kind")
    )
    discovered = (
        spread_join(unlabelled, instances, ["value"])
        .groupBy("place")
        .agg(
            collect_list(
                struct(
                    "kind", "start", "end", "confidence", lit(False).alias("is_base")
                )
            ).alias("found")
        )
    )
    base_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: struct(
            *alias_columns(
                kind=seed["kind"],
                start=seed["start"],
                end=seed["end"],
                confidence=lit(1.0),
                is_base=lit(True),
            )
        ),
    )
    spans = _sort_spans(concat("base", coalesce("found", array())))
    base_df = mentions.select("doc_id", "place", base_spans.alias("base"))
    return base_df.join(discovered, "place", "left").select(
        "doc_id", spans.alias("spans")
    )


def redact(original: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, e.g. [EMAIL]. Overlapping spans are merged."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(
            original,
            (acc["end"] + 1).cast("int"),
            (span["start"] - acc["end"]).cast("int"),
        )
        segment = when(
            span["start"] >= acc["end"],
            concat(gap, lit("["), upper(span["kind"]), lit("]")),
        )
        return struct(
            *alias_columns(
                text=concat_ws("", acc["text"], segment),
                end=greatest(acc["end"], span["end"]),
            )
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(original, (acc["end"] + 1).cast("int")))

    return aggregate(
        spans,
        struct(*alias_columns(text=lit(""), end=lit(0).cast("long"))),
        redact_span,
        append_remainder,
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Scan the texts once and materialize doc_id, a unique row id (`place`), and each row's `mentions`.

    Mentions that match a seed format have a `kind`. Other identifiers are kept only if they overlap no seed.
    """
    formats = {**SEED_FORMATS, None: IDENTIFIER_FORMAT}
    candidates = concat(
        *(
            _extract_mentions(text(), kind, pii_format)
            for kind, pii_format in formats.items()
        )
    )
    mentions = when(
        text().rlike(IDENTIFIER_FORMAT.hint),
        let(candidates, _drop_overlapping_mentions),
    ).otherwise(array())
    return materialize(
        docs.select(
            "doc_id",
            *alias_columns(place=monotonically_increasing_id(), mentions=mentions)
        )
    )


def score_graph(
    mentions: DataFrame, seeds: DataFrame | None, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns (pattern, kind, confidence) and labelled instances (value, kind, confidence)."""
    exploded = mentions.select(inline("mentions"))
    seed_instances = exploded.filter("kind IS NOT NULL").select("value", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(lower("value"), "kind").dropna()
        )
    seed_instances = instances = materialize(
        _select_most_confident(
            seed_instances.withColumn("confidence", lit(1.0)), "value"
        )
    )

    edges = materialize(
        exploded.select(
            "value", explode(_context_patterns()).alias("pattern")
        ).distinct()
    )
    degrees = materialize(
        edges.groupBy("pattern").count().filter(col("count") >= config.min_instances)
    )
    total = _total_confidence(instances)
    for _ in range(max(config.iterations, 1)):
        labelled_edges = spread_join(edges, instances, ["value"])
        votes = labelled_edges.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("votes")
        )
        # Smooth with one negative pseudo-count so that patterns with few instances are not overconfident.
        scored = votes.join(degrees, "pattern").withColumn(
            "confidence", col("votes") / (col("count") + 1)
        )
        patterns = materialize(
            _select_most_confident(
                scored.filter(col("confidence") >= config.min_confidence), "pattern"
            )
        )
        propagated = spread_join(edges, patterns, ["pattern"]).select(
            "value", "kind", col("confidence") * config.damping
        )
        instances = materialize(
            _select_most_confident(seed_instances.union(propagated), "value")
        )
        previous_total = total
        total = _total_confidence(instances)
        if total - previous_total < _CONVERGENCE_TOLERANCE:
            break
    return patterns, instances


def _total_confidence(instances: DataFrame) -> float:
    return instances.agg(F.sum("confidence")).first()[0] or 0.0


def _context_patterns() -> Column:
    """Build a mention's context patterns: the previous token, the previous two tokens, and one token on each side."""
    token_regex = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
    left, right = (
        regexp_extract_all(lower(side), lit(token_regex), 0)
        for side in ("left", "right")
    )
    second_last = try_element_at(left, lit(-2))
    last = try_element_at(left, lit(-1))
    following = get(right, 0)
    placeholder, space = lit(" _ "), lit(" ")
    return array_compact(
        array(
            concat(last, placeholder),
            concat(second_last, space, last, placeholder),
            concat(last, placeholder, following),
        )
    )


def _select_most_confident(scored: DataFrame, key: str) -> DataFrame:
    best = scored.groupBy(key).agg(F.max(struct("confidence", "kind")).alias("best"))
    return best.select(key, "best.kind", "best.confidence")


def _extract_mentions(
    text_col: Column, kind: str | None, pii_format: PiiFormat
) -> Column:
    """Extract the valid matches, computing their offsets from the cumulative lengths of matches and gaps."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = cumulative_sum(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )

        def build_mention(end: Column, i: Column) -> Column:
            span = alias_columns(
                start=end - length(values[i]), end=end, kind=lit(kind).cast("string")
            )
            context = alias_columns(
                left=F.right(gaps[i], lit(_CONTEXT_CHARS)),
                right=F.left(gaps[i + 1], lit(_CONTEXT_CHARS)),
            )
            return struct(*span, lower(values[i]).alias("value"), *context)

        return F.filter(
            transform(ends, build_mention),
            lambda mention: pii_format.is_valid(mention["value"]),
        )

    parts = alias_columns(
        values=regexp_extract_all(text_col, lit(pii_format.pattern), 0),
        gaps=split(text_col, pii_format.pattern),
    )
    return when(
        text_col.rlike(pii_format.hint), let(struct(*parts), locate_matches)
    ).otherwise(array())


def _drop_overlapping_mentions(mentions: Column) -> Column:
    """Drop unlabelled mentions (null `kind`) that overlap a seed mention."""

    def filter_overlaps(sorted_mentions: Column) -> Column:
        # For each mention, compute the maximum seed end so far and the negated start of the next seed.
        max_seed_ends = cumulative_max(
            transform(sorted_mentions, lambda m: when(m["kind"].isNotNull(), m["end"]))
        )
        negated_seed_starts = cumulative_max(
            transform(
                reverse(sorted_mentions),
                lambda m: when(m["kind"].isNotNull(), -m["start"]),
            )
        )
        seed_gaps = zip_with(
            max_seed_ends,
            reverse(negated_seed_starts),
            lambda end, start: struct(*alias_columns(after=end, before=-start)),
        )

        def null_if_overlapping(mention: Column, gap: Column) -> Column:
            overlaps = mention["kind"].isNull() & (
                (mention["start"] < gap["after"]) | (mention["end"] > gap["before"])
            )
            return when(overlaps, None).otherwise(mention)

        return array_compact(zip_with(sorted_mentions, seed_gaps, null_if_overlapping))

    return let(sort_array(mentions), filter_overlaps)


def _sort_spans(spans: Column) -> Column:
    kinds = lit(list(SEED_FORMATS))
    keyed = transform(
        spans,
        lambda span: struct(
            span["start"], array_position(kinds, span["kind"]), span.alias("span")
        ),
    )
    return transform(sort_array(keyed), lambda entry: entry["span"])
