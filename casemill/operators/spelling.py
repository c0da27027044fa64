"""Fuzzy matching that finds the exact nearest neighbor within edit distance 2, with bounded work per text.

Each candidate is split into eight segments. Two edits affect at most two of them, so a text within
two edits contains the other six unchanged: those before the edits as its prefix, those after them as
its suffix, and those in between shifted by at most one position. Each choice of two segments to omit
gives a signature (a blocking key), and only texts that share a signature are compared. The number of
signatures per text is fixed, regardless of its length.

Names with a long common substring collide on the same signatures. A text that would need more
comparisons than it has possible edits therefore skips pairwise comparison. It is joined on those edits,
expressed as wildcard patterns, and each pattern keeps only its first candidate.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from casemill.operators.combine import union_all
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large, get_shuffle_partitions
from casemill.sources.store import materialize

MAX_DISTANCE = 2
_PIECES = 8

# A text of n characters has about 2 * n**2 patterns with two wildcards.
_EDITS_PER_SQUARED_LENGTH = 2


def find_nearest_spelling(
    texts: DataFrame, candidates: DataFrame, scope: Sequence[str], column: str
) -> DataFrame:
    """Return `suggestion` and `edit_distance` for each text within two edits of a candidate in the same scope.

    Both DataFrames must contain `scope` and `column`. Ties are broken by code point order.
    """
    key = [*scope, column]
    signature_key = [*scope, "signature"]
    suggestions = candidates.select(*scope, col(column).alias("suggestion"))
    candidate_index = materialize(
        _signatures(
            spread_join(suggestions, texts, scope, "left_semi"),
            "suggestion",
            growths=(0,),
        )
    )
    block_sizes = materialize(
        candidate_index.groupBy(*signature_key).agg(count("*").alias("crowd"))
    )
    all_probes = materialize(
        _signatures(texts.select(*key), column, growths=(-1, 0, 1))
    )
    probes = materialize(spread_join(all_probes, block_sizes, signature_key))
    pair_counts = probes.groupBy(*key).agg(F.sum("crowd").alias("meetings"))
    high_fanout_texts = materialize(
        pair_counts.filter(
            col("meetings") > _EDITS_PER_SQUARED_LENGTH * length(column) ** 2
        )
    )

    candidate_pairs = spread_join(
        materialize_if_large(probes.join(high_fanout_texts, key, "left_anti")),
        candidate_index,
        signature_key,
    )
    distance = levenshtein(column, "suggestion", MAX_DISTANCE).alias("edit_distance")
    matches = candidate_pairs.select(*key, "suggestion", distance).filter(
        col("edit_distance") >= 0
    )
    if not high_fanout_texts.isEmpty():
        wildcard_candidates = spread_join(
            candidate_index,
            probes.join(high_fanout_texts, key, "left_semi"),
            signature_key,
            "left_semi",
        )
        wildcard_candidates = materialize(
            wildcard_candidates.select(*scope, "suggestion").distinct()
        )
        matches = union_all(
            matches,
            *_match_by_wildcards(
                high_fanout_texts.select(*key), wildcard_candidates, scope, column
            ),
        )
    nearest = matches.groupBy(*key).agg(
        F.min(struct("edit_distance", "suggestion")).alias("nearest")
    )
    return nearest.select(*key, "nearest.suggestion", "nearest.edit_distance")


def _match_by_wildcards(
    texts: DataFrame, candidates: DataFrame, scope: Sequence[str], column: str
) -> Iterator[DataFrame]:
    """For each edit distance in ascending order, yield the first matching candidate of each still unmatched text."""
    key = [*scope, column]
    pattern_key = [*scope, "pattern"]
    first_suggestion = F.min("suggestion").alias("suggestion")
    for distance in range(MAX_DISTANCE + 1):
        pattern_index = materialize(
            _wildcard_patterns(candidates, "suggestion", distance)
            .groupBy(*pattern_key)
            .agg(first_suggestion)
        )
        matches = spread_join(
            materialize(_wildcard_patterns(texts, column, distance)),
            pattern_index,
            pattern_key,
        )
        best_matches = materialize(
            matches.groupBy(*key).agg(
                first_suggestion, lit(distance).alias("edit_distance")
            )
        )
        yield best_matches
        texts = texts.join(best_matches, key, "left_anti")
        if texts.isEmpty():
            return


def _wildcard_patterns(rows: DataFrame, column: str, num_wildcards: int) -> DataFrame:
    """Generate a hashed pattern for every placement of `num_wildcards` wildcards on or between a text's characters.

    Two texts share a pattern if and only if their edit distance is at most `num_wildcards`.
    """
    patterns = _repartition_for_explode(rows).select(
        "*", lit(0).alias("pattern"), col(column).alias("rest")
    )
    for _ in range(num_wildcards):
        # An even position inserts the wildcard before a character; an odd position replaces the character.
        position = col("place")
        prefix = left("rest", (position / 2).cast("int"))
        suffix = substr("rest", ((position + 3) / 2).cast("int"))
        exploded = patterns.withColumn(
            "place", explode(sequence(lit(0), 2 * length("rest")))
        )
        patterns = exploded.withColumns(
            {"pattern": xxhash64("pattern", prefix), "rest": suffix}
        )
    return patterns.select(*rows.columns, xxhash64("pattern", "rest").alias("pattern"))


def _repartition_for_explode(rows: DataFrame) -> DataFrame:
    """Repartition before an explode, since a few bytes of text expand into many rows."""
    return rows.repartition(get_shuffle_partitions(rows), *rows.columns)


def _signatures(rows: DataFrame, column: str, growths: Sequence[int]) -> DataFrame:
    """Generate the signatures of a text's possible matches, assuming each edit changed its length by one of `growths`."""
    edits_sql = ", ".join(
        f"struct({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(_PIECES), 2)
        for first_delta, second_delta in product(growths, repeat=2)
    )
    exploded = _repartition_for_explode(rows).select(
        "*",
        length(column).alias("size"),
        inline(expr(f"array({edits_sql})")).alias("first", "second", "shift", "growth"),
    )
    first, second = col("first"), col("second")
    candidate_length = col("size") - col("growth")

    def segment_start(segment: Column) -> Column:
        return (segment.cast("long") * candidate_length / _PIECES).cast("int")

    prefix = left(column, segment_start(first))
    middle = substring(
        column,
        segment_start(first + 1) + col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = right(column, candidate_length - segment_start(second + 1))
    signature = xxhash64(candidate_length, prefix, middle, suffix)
    return (
        exploded.filter(candidate_length >= 0)
        .select(*rows.columns, signature.alias("signature"))
        .distinct()
    )
