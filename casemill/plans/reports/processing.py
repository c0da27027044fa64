"""Timeliness reports built from processing facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number, when

from casemill.functions.months import extract_month_number, extract_year
from casemill.functions.ratios import to_wide_decimal, percentage, divide_and_round
from casemill.plans.semantic import metrics
from casemill.vocabulary import APPLICATIONS, BENCHMARK_PERCENT


def aggregate_timeliness(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count, disposed and timely totals, and timeliness rate for each group."""
    return metrics.evaluate_metrics(
        facts,
        group_cols,
        row_count=metrics.fact_count(),
        total_disposed=metrics.total("disposed_count"),
        total_timely=metrics.total("timely_count"),
        timeliness_rate=metrics.ratio("timeliness_rate"),
    )


def compute_monthly_rates(facts: DataFrame) -> DataFrame:
    return aggregate_timeliness(
        facts, ["agency_id", "reporting_month", "processing_type"]
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return the monthly rate per processing type, with its display percentage and benchmark status."""
    return compute_monthly_rates(facts).withColumns(
        {
            "timeliness_pct": _timeliness_percent(),
            "benchmark_status": metrics.benchmark_status(col("timeliness_rate")),
        }
    )


def compute_annual_kpis(facts: DataFrame) -> DataFrame:
    """Return annual application totals, the timeliness percentage and its gap to the benchmark."""
    disposed = col("total_disposed")
    timely = col("total_timely")
    gap = divide_and_round(
        to_wide_decimal(timely) * 100 - to_wide_decimal(disposed) * BENCHMARK_PERCENT,
        disposed,
        places=2,
    )
    return (
        aggregate_timeliness(_filter_applications(facts), ["agency_id", "year"])
        .withColumn("timeliness_pct", when(disposed > 0, _timeliness_percent()))
        .withColumn("gap_points", when(disposed > 0, gap))
        .drop("timeliness_rate")
    )


def rank_regions(facts: DataFrame) -> DataFrame:
    """Rank regions per year by lowest rate and by most late applications. The two rankings can differ."""

    def rank_by(sort_col: Column) -> Column:
        # An agency has at most ten governed regions, so each window partition stays small.
        return row_number().over(
            Window.partitionBy("agency_id", "year").orderBy(sort_col, "region_code")
        )

    return (
        aggregate_timeliness(
            _filter_applications(facts), ["agency_id", "year", "region_code"]
        )
        .withColumn("timeliness_pct", _timeliness_percent())
        .withColumn("late_cases", col("total_disposed") - col("total_timely"))
        .withColumn("rate_rank", rank_by(asc_nulls_last("timeliness_rate")))
        .withColumn("late_rank", rank_by(desc_nulls_last("late_cases")))
        .drop("timeliness_rate")
    )


def build_heatmap(facts: DataFrame) -> DataFrame:
    """Pivot application timeliness to one row per region and year, with a column per calendar month."""
    return (
        _filter_applications(facts)
        .withColumn("month_number", extract_month_number("reporting_month"))
        .groupBy("agency_id", "year", "region_code")
        .pivot("month_number", list(range(1, 13)))
        .agg(metrics.ratio("timeliness_rate").aggregate)
        .withColumnsRenamed({str(month): f"rate_{month:02d}" for month in range(1, 13)})
    )


def _filter_applications(facts: DataFrame) -> DataFrame:
    return facts.filter(col("processing_type") == APPLICATIONS).withColumn(
        "year", extract_year("reporting_month")
    )


def _timeliness_percent() -> Column:
    return percentage(col("total_timely"), col("total_disposed"))
