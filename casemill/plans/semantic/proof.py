"""Reconcile the metric views against Gold to detect dropped rows, duplicates and rule violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    equal_null,
    format_string,
    isnotnull,
    lit,
    struct,
    to_json,
    upper,
)

from casemill.functions.logic import any_of, verdict
from casemill.functions.ratios import money_total
from casemill.operators.combine import union_with_label
from casemill.plans.gold.facts import CASELOAD_GRAIN, PROCESSING_GRAIN
from casemill.plans.gold.star import Star
from casemill.plans.semantic.views import CASELOAD, PROCESSING
from casemill.schemas import WIDE_COUNT
from casemill.vocabulary import AGE_BANDS, COMBINED_REGION, REDETERMINATIONS

_TOTAL_COLUMNS = ("rows", "volume", "second", "payments")
_VIOLATION_COLUMNS = ("duplicate_grains", "zero_denominator_rows", "rule_violations")


def reconcile_views(star: Star, views: Mapping[str, DataFrame]) -> DataFrame:
    """Return Gold totals, view totals, violation counts and a `status` for each agency and view."""
    has_benchmark = any_of(
        isnotnull(f"benchmark_{suffix}") for suffix in ("rate", "gap", "status")
    )
    # Unlike the Gold acceptance check, this lets a row pass if any of its age bands is null.
    age_band_sum = sum(col(band).cast(WIDE_COUNT) for band in AGE_BANDS.values())
    reconciled = {
        PROCESSING: _reconcile(
            star["fact_processing"],
            views[PROCESSING],
            PROCESSING_GRAIN,
            {"disposed_count": "volume", "timely_count": "second"},
            violation=(col("processing_type") == REDETERMINATIONS) & has_benchmark,
        ),
        CASELOAD: _reconcile(
            star["fact_caseload"],
            views[CASELOAD],
            CASELOAD_GRAIN,
            {
                "case_count": "volume",
                "eligible_individual_count": "second",
                "total_payments": "payments",
            },
            violation=(col("region_code") == COMBINED_REGION)
            | (age_band_sum != col("eligible_individual_count")),
        ),
    }
    has_mismatch = any_of(
        ~equal_null(f"gold_{name}", f"semantic_{name}") for name in _TOTAL_COLUMNS
    )
    return (
        union_with_label("view_name", reconciled)
        .fillna(0, ["gold_rows", "semantic_rows", *_VIOLATION_COLUMNS])
        .select(
            "agency_id",
            "view_name",
            *(
                f"{layer}_{name}"
                for name in _TOTAL_COLUMNS
                for layer in ("gold", "semantic")
            ),
            *_VIOLATION_COLUMNS,
            verdict(
                has_mismatch
                | (col("duplicate_grains") > 0)
                | (col("rule_violations") > 0)
            ).alias("status"),
        )
    )


def to_findings(reconciled: DataFrame) -> DataFrame:
    """Convert the output of `reconcile_views` to evidence log findings."""

    def columns_to_json(prefix: str, names: Sequence[str]) -> Column:
        return to_json(struct(*(col(f"{prefix}{name}").alias(name) for name in names)))

    return reconciled.select(
        "agency_id",
        lit("MODEL").alias("health_domain"),
        format_string("%s_VIEW_RECONCILIATION", upper("view_name")).alias("check_name"),
        format_string("SEMANTIC.%s_METRICS", upper("view_name")).alias("object_name"),
        columns_to_json("gold_", _TOTAL_COLUMNS).alias("expected_value"),
        columns_to_json("semantic_", _TOTAL_COLUMNS).alias("actual_value"),
        "status",
        concat(
            lit("View compared with its Gold fact: "),
            columns_to_json("", _VIOLATION_COLUMNS),
        ).alias("message"),
    )


def _reconcile(
    fact: DataFrame,
    view: DataFrame,
    grain: Sequence[str],
    measure_aliases: Mapping[str, str],
    violation: Column,
) -> DataFrame:
    """Compare a fact table with its view per agency.

    `measure_aliases` maps each measure to its output name. The one aliased to `volume` is the ratio's denominator.
    """

    def sum_measures(prefix: str = "") -> list[Column]:
        return [
            (money_total if name == "payments" else F.sum)(name).alias(
                f"{prefix}{name}"
            )
            for name in measure_aliases.values()
        ]

    gold_totals = (
        fact.withColumnsRenamed(measure_aliases)
        .groupBy("agency_id")
        .agg(count("*").alias("gold_rows"), *sum_measures("gold_"))
    )
    semantic_totals = (
        view.withColumn("is_violation", violation)
        .withColumnsRenamed(measure_aliases)
        .groupBy(*grain)
        .agg(
            count("*").alias("copies"),
            *sum_measures(),
            count_if(col("volume") == 0).alias("zeros"),
            count_if("is_violation").alias("violations"),
        )
        .groupBy("agency_id")
        .agg(
            F.sum("copies").alias("semantic_rows"),
            *sum_measures("semantic_"),
            count_if(col("copies") > 1).alias("duplicate_grains"),
            F.sum("zeros").alias("zero_denominator_rows"),
            F.sum("violations").alias("rule_violations"),
        )
    )
    return gold_totals.join(semantic_totals, "agency_id", "full")
