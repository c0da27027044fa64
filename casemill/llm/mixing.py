"""Resample sources to target sizes using entropy balancing.

Among all sampling rates that meet the targets, those with the lowest word-weighted relative entropy
to the prior are exponential tilts: rate = min(max_rate, prior * exp(sum of the document's multipliers)),
with one Lagrange multiplier per target. The multipliers minimize the convex dual, whose gradient is the
sampled word count minus the target. Spark aggregates the gradient and Hessian and applies the Newton
steps, so neither documents nor sources are collected to the driver. The rates are then rounded to
integer copy counts.

A document's size is its word count. Null and empty texts have size 0 and are never sampled. Null is
treated as a regular value for both source and doc_id. Every row counts toward its source, and duplicate
rows get the same copy count. Texts are never truncated. Ties are broken by id and text, so results are
deterministic. Empty input produces empty output. Other columns are ignored by the plan and passed
through by `mix_corpus`, which only overwrites a column named `copy`.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.llm.documents import (
    KEY_COLUMNS,
    document_key_columns,
    alias_columns,
    pack,
    apply_text_udf,
    unpack,
)
from casemill.llm.words import split_words
from casemill.operators.joins import join_on, spread_join
from casemill.operators.ordering import (
    add_row_numbers,
    add_running_total,
    add_group_slices,
)
from casemill.sources.store import materialize

_TOLERANCE = 1e-6

# Capped rates have zero curvature. This small factor keeps the Hessian invertible.
_CURVATURE_AT_CAP = 1e-3


class MixConfig(NamedTuple):
    """Target size and composition of a corpus mix.

    The positive `weights` are assigned round-robin to the sources, sorted by code point with nulls last.
    The total target, `scale` times the corpus size, is split in proportion to them. `max_rate` caps the
    number of copies per document. `prior` names a column of positive sampling weights, such as a quality
    score; invalid values default to 1. `also` names a stratification column, such as language, and maps
    some of its values to their required shares of the mix.
    """

    weights: Sequence[float] = (3, 1, 2)
    scale: float = 1.5
    max_rate: int = 2
    prior: str | None = None
    also: tuple[str, dict[str, float]] | None = None


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are doc_id, source, size, source_size, target (per source), rate, copies and taken (words
    sampled). A source's sampled word count deviates from its target by at most half of its largest
    document (counting duplicate rows) plus one part per million. Raises ValueError if the shares in
    `config.also` cannot be met as well.
    """
    plan = _plan_distinct_documents(docs, config).withColumn(
        "repeat", explode(sequence(lit(1), "rows"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        sampled_words,
    )


def mix_corpus(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with each row replicated per `plan_mix` and numbered from 1 in `copy`."""
    features = _rate_features(config)
    sampled = (
        _plan_distinct_documents(docs, config)
        .filter("copies > 0")
        .select(*KEY_COLUMNS, *features, "copies")
    )
    rows = join_on(
        pack(docs, **document_key_columns(), **features),
        sampled,
        [*KEY_COLUMNS, *features],
        nulls_match=True,
    )
    return unpack(
        rows.withColumn("copy", explode(sequence(lit(1), "copies"))), copy=col("copy")
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` to (source, source_size), redistributing any source's shortfall to the others by weight."""
    ranked = add_row_numbers(source_sizes, [asc_nulls_last("source")], "rank", start=0)
    weight = get(
        lit([float(weight) for weight in config.weights]),
        (col("rank") % len(config.weights)).cast("int"),
    )
    capacity = col("source_size") * float(config.max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * config.scale - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = ranked.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return ranked.select(
                "source",
                "source_size",
                least(capacity, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def solve_sampling_rates(
    cells: DataFrame,
    source_targets: DataFrame,
    stratum_targets: dict[str, float],
    max_rate: float,
    max_steps: int = 60,
) -> DataFrame:
    """Add to `cells` (source, stratum, prior, words) the `rate` that meets the source and stratum targets.

    Each cell belongs to exactly one source, so the source block of the Hessian is diagonal and Spark can
    eliminate it by aggregation for any number of sources. The remaining system, solved on the driver,
    has one row per stratum target.
    """
    rate = least(col("prior") * exp("tilt"), lit(float(max_rate)))
    cells = cells.withColumn("tilt", lit(0.0))
    prev_error, trust_radius = math.inf, 1.0
    for _ in range(max_steps):
        derivatives = materialize(
            _compute_derivatives(
                cells.withColumn("rate", rate),
                source_targets,
                list(stratum_targets),
                max_rate,
            )
        )
        error, stratum_steps = _solve_for_strata(
            derivatives, np.array(list(stratum_targets.values()))
        )
        if error <= _TOLERANCE:
            return cells.withColumn("rate", rate).drop("tilt")
        prev_error, trust_radius = error, (
            trust_radius if error < prev_error else trust_radius / 2
        )
        stratum_steps = (
            stratum_steps / max(1, np.abs(stratum_steps).max(initial=0) / trust_radius)
        ).tolist()

        adjusted_gradient = sum(
            (col("coupling")[i] * step for i, step in enumerate(stratum_steps)),
            col("gradient"),
        )
        source_steps = derivatives.select(
            "source",
            _damp_step(-try_divide(adjusted_gradient, "hessian")).alias("step"),
        )
        stratum_updates = (
            when(col("stratum") == name, step).otherwise(0.0)
            for name, step in zip(stratum_targets, stratum_steps)
        )
        tilt = sum(stratum_updates, col("tilt") + zeroifnull("step"))
        with_steps = spread_join(
            cells, source_steps, ["source"], "left", nulls_match=True
        )
        cells = materialize(with_steps.withColumn("tilt", tilt).drop("step"))
    raise ValueError(f"Found no rates up to {max_rate} that meet all targets")


def _compute_derivatives(
    cell_rates: DataFrame, source_targets: DataFrame, strata: list[str], max_rate: float
) -> DataFrame:
    """Compute the dual's gradient and Hessian per source, with per-stratum sampled words (`taken`) and `coupling` terms."""

    def sum_by_stratum(value: Column) -> Column:
        sums = (
            F.sum(when(col("stratum") == name, value).otherwise(0.0)) for name in strata
        )
        return array(*sums).cast("array<double>")

    sampled_words = col("words") * col("rate")
    curvature = when(col("rate") < max_rate, sampled_words).otherwise(
        sampled_words * _CURVATURE_AT_CAP
    )
    aggregates = alias_columns(
        total=F.sum(sampled_words),
        hessian=F.sum(curvature),
        taken=sum_by_stratum(sampled_words),
        coupling=sum_by_stratum(curvature),
    )
    with_targets = join_on(
        cell_rates.groupBy("source").agg(*aggregates),
        source_targets,
        ["source"],
        nulls_match=True,
    )
    return with_targets.withColumn("gradient", col("total") - col("target"))


def _solve_for_strata(
    derivatives: DataFrame, stratum_targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the maximum relative error over all targets, and the stratum Newton steps from the Schur complement."""
    stratum_indices = range(len(stratum_targets))
    coupling = col("coupling")
    coupling_ratios = [try_divide(coupling[i], "hessian") for i in stratum_indices]
    totals = derivatives.agg(
        F.max(F.abs("gradient") / greatest("target", lit(1.0))),
        *(F.sum(col("taken")[i]) for i in stratum_indices),
        *(F.sum(ratio * col("gradient")) for ratio in coupling_ratios),
        *(
            F.sum(coupling[i] * (float(i == j) - coupling_ratios[j]))
            for i in stratum_indices
            for j in stratum_indices
        ),
    )
    source_error, *sums = (value or 0.0 for value in totals.first())
    sums = np.reshape(sums, (len(stratum_targets) + 2, len(stratum_targets)))
    gradient = sums[0] - stratum_targets
    source_correction = sums[1]
    schur_complement = sums[2:]
    max_error = np.max(
        np.abs(gradient) / np.maximum(stratum_targets, 1), initial=source_error
    )
    return max_error, np.linalg.pinv(schur_complement, 1e-9) @ (
        source_correction - gradient
    )


def _damp_step(step: Column) -> Column:
    """Damp a Newton step to avoid overshooting on an exponential. Near the solution it matches the full step."""
    return when(step > 0, log1p(step)).otherwise(greatest(step, lit(-1.0)))


def _rate_features(config: MixConfig) -> dict[str, Column]:
    """Return the columns that determine a document's sampling rate."""
    prior = col(config.prior).cast("double") if config.prior else lit(1.0)
    return {
        "source": col("source").cast("string"),
        "stratum": col(config.also[0]).cast("string") if config.also else lit(""),
        "prior": when((prior > 0) & (prior < float("inf")), prior).otherwise(1.0),
    }


def _plan_distinct_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one plan row per distinct document, with its input row count in `rows`."""
    features = _rate_features(config)
    word_count = apply_text_udf(
        lambda texts: pa.array(split_words(texts).counts), "long"
    )
    with_sizes = docs.select(
        "doc_id", *alias_columns(**document_key_columns(), **features, size=word_count)
    )
    distinct_docs = materialize(
        with_sizes.groupBy(with_sizes.columns).agg(
            *alias_columns(rows=count("*"), words=F.sum("size"))
        )
    )
    cells = materialize(
        distinct_docs.groupBy(*features).agg(F.sum("words").alias("words"))
    )
    source_targets = compute_source_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    stratum_targets = {}
    if config.also:
        total_target = source_targets.agg(F.sum("target")).first()[0] or 0.0
        stratum_targets = {
            name: share * total_target for name, share in config.also[1].items()
        }
    rates = solve_sampling_rates(
        cells.filter("words > 0"), source_targets, stratum_targets, config.max_rate
    )

    remainders = rates.groupBy("source").agg(
        F.sum(col("words") * (col("rate") % 1)).alias("remainder")
    )
    per_cell = join_on(
        cells.drop("words"),
        rates.drop("words"),
        list(features),
        "left",
        nulls_match=True,
    )
    for per_source in (source_targets, remainders):
        per_cell = join_on(per_cell, per_source, ["source"], "left", nulls_match=True)
    per_cell = materialize(per_cell.fillna(0.0, ["rate", "remainder"]))
    return _round_rates_to_copies(
        spread_join(distinct_docs, per_cell, list(features), "left", nulls_match=True)
    )


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Set `copies` to the floor of each document's rate, plus one for documents selected by Pareto sampling.

    A document's inclusion probability is the fractional part of its rate. Documents are selected in
    rank order until the `remainder` of the source's target is used up.
    """
    fraction = col("rate") % 1
    uniform_draw = (shiftrightunsigned(xxhash64(*KEY_COLUMNS), 12) + 0.5) / (1 << 52)
    odds_ratio = try_divide(
        uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction
    )
    sort_keys = [asc_nulls_last("odds"), *KEY_COLUMNS, "stratum", "prior"]
    with_running_total = add_running_total(
        add_group_slices(
            doc_rates.withColumn("odds", odds_ratio), ["source"], sort_keys
        ),
        ["source"],
        sort_keys,
        col("words"),
        "queued",
    )
    has_extra_copy = (fraction > 0) & (
        col("queued") - col("words") / 2 < col("remainder")
    )
    return with_running_total.withColumn(
        "copies",
        when(col("size") > 0, floor("rate") + has_extra_copy.cast("long")).otherwise(0),
    )
