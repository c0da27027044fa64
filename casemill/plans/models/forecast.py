"""Forecast each county's case count from trend and seasonality.

On a log scale, each series is modeled as a level, plus its own linear trend, plus a seasonal
component shared by all series. Reports contain outlier months, so every component is
estimated with a median.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    expm1,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    map_from_entries,
    map_values,
    percentile,
    sequence,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    zeroifnull,
)

from casemill.functions.months import (
    is_valid_month,
    from_month_index,
    month_index,
    to_month_index,
)
from casemill.functions.ratios import array_mean, array_median
from casemill.operators.combine import max_row_per_key
from casemill.plans.counties import COUNTY, filter_named_counties
from casemill.plans.monitoring.anomalies import BASELINE_MONTHS
from casemill.sources.store import materialize

HORIZON_MONTHS = 3

# Histogram bin width for seasonal effects, which are clipped to [-1, 1] on the log scale (a factor of e).
_SEASON_STEP = 0.001


def forecast_cases(eligibility: DataFrame, origin: str) -> DataFrame:
    """Return baseline, actual and forecast cases for the months after `origin`, per county with recent data.

    The forecast is the median of three projections, based on the recent level, the long-term
    level and the same month of the previous year.
    """
    origin_index = month_index(origin)
    series = materialize(_build_detrended_series(eligibility, origin_index))
    seasonal_effects = lit(_estimate_seasonality(series))

    def get_seasonal_effect(index: Column) -> Column:
        return get(seasonal_effects, index % 12)

    def filter_recent(points: str) -> Column:
        return F.filter(
            points,
            lambda point: point["index"].between(
                origin_index - BASELINE_MONTHS + 1, origin_index
            ),
        )

    def estimate_level(points: Column | str) -> Column:
        return array_median(
            transform(
                points,
                lambda point: point["value"] - get_seasonal_effect(point["index"]),
            )
        )

    index = col("index")
    projections = array_compact(
        array(
            col("recent_level") + get_seasonal_effect(index),
            col("long_level") + get_seasonal_effect(index),
            _value_at("detrended", index - 12),
        )
    )
    forecast = expm1(array_median(projections) + col("trend") * (index - origin_index))
    return (
        series.filter(size(filter_recent("cases")) > 0)
        .withColumns(
            {
                "baseline_cases": array_mean(filter_recent("cases")["value"]),
                "recent_level": estimate_level(filter_recent("detrended")),
                "long_level": estimate_level("detrended"),
            }
        )
        .withColumn(
            "index",
            explode(
                sequence(lit(origin_index + 1), lit(origin_index + HORIZON_MONTHS))
            ),
        )
        .select(
            *COUNTY,
            from_month_index(index).alias("report_month"),
            "baseline_cases",
            _value_at("cases", index).alias("actual_cases"),
            greatest(forecast, lit(0.0)).alias("forecast_cases"),
        )
    )


def compute_holdout_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and the baseline over months with actuals."""
    errors = (
        F.sum(F.abs(col(f"{name}_cases") - col("actual_cases"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(count("actual_cases").alias("held_out_rows"), *errors)


def _build_detrended_series(eligibility: DataFrame, origin_index: int) -> DataFrame:
    """Return each county's `cases`, plus its `trend` and `detrended` log values from months up to the origin.

    The arrays hold one (index, value) point per month, so their size is bounded by the number of months.
    """
    valid_df = filter_named_counties(
        eligibility.filter(is_valid_month("report_month") & (col("case_count") >= 0))
    )
    history = F.filter("cases", lambda point: point["index"] <= origin_index)
    # Year-over-year differencing removes seasonality from the trend estimate.
    yoy_changes = map_values(
        transform_values(
            "by_month",
            lambda index, value: value - try_element_at("by_month", index - 12),
        )
    )

    def detrend(point: Column) -> Column:
        return _point(
            point["index"],
            point["value"] - col("trend") * (point["index"] - origin_index),
        )

    return (
        max_row_per_key(
            valid_df, [*COUNTY, "report_month"], ["loaded_at", "case_count"]
        )
        .groupBy(*COUNTY)
        .agg(
            collect_list(
                _point(to_month_index("report_month"), col("case_count"))
            ).alias("cases")
        )
        .withColumn(
            "logs",
            transform(
                history, lambda point: _point(point["index"], log1p(point["value"]))
            ),
        )
        .withColumn("by_month", map_from_entries("logs"))
        .withColumn("trend", zeroifnull(array_median(array_compact(yoy_changes)) / 12))
        .select(
            *COUNTY, "cases", "trend", transform("logs", detrend).alias("detrended")
        )
    )


def _estimate_seasonality(series: DataFrame) -> list[float]:
    """Return the seasonal effects for January to December: each month's median deviation from its series median.

    The median is computed from a histogram because, unlike an approximate quantile sketch, it is deterministic.
    """
    clipped_deviation = least(
        greatest(col("value") - col("center"), lit(-1.0)), lit(1.0)
    )
    medians = dict(
        series.withColumn("center", array_median(col("detrended.value")))
        .select("center", inline("detrended"))
        .groupBy(
            (col("index") % 12).alias("month"),
            F.round(clipped_deviation / _SEASON_STEP).alias("steps"),
        )
        .count()
        .groupBy("month")
        .agg(percentile("steps", 0.5, col("count")))
        .collect()
    )
    return [medians.get(month, 0.0) * _SEASON_STEP for month in range(12)]


def _point(index: Column, value: Column) -> Column:
    return struct(index.alias("index"), value.alias("value"))


def _value_at(points: str, index: Column) -> Column:
    return try_element_at(map_from_entries(points), index)
