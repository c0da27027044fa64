"""Tests for the forecast and risk models on held-out months."""

import math

import pytest
from pyspark.sql.functions import col

from casemill import schemas
from casemill.plans.models import forecast, jobs, risk
from casemill.plans.specifications import build_specification_sql
from casemill.sources.store import get_current_release_path
from casemill.sources.tables import read_table
from tests.duck import run_duckdb_query
from tests.support import (
    assert_same_rows,
    make_caseload_row,
    make_df,
    make_processing_row,
    collect_rows,
    collect_values,
)


def read_error_report(spark, path):
    return spark.read.json(get_current_release_path(spark, path)).first()


def test_forecast_beats_recent_average_baseline_without_data_leakage(
    spark, medium_data, out
):
    forecasts_df = jobs.caseload_forecast(spark, medium_data, out)
    error_report = read_error_report(spark, f"{out}/forecast_error")
    assert (
        error_report.held_out_rows > 3000
        and error_report.forecast_error < 0.6 * error_report.baseline_error
    )

    history_df = (
        read_table(spark, medium_data, "eligibility_staged")
        .filter("report_month <= '2024-09'")
        .repartition(3)
    )
    history_only_forecasts_df = forecast.forecast_cases(history_df, "2024-09")
    assert collect_rows(history_only_forecasts_df.drop("actual_cases")) == collect_rows(
        forecasts_df.drop("actual_cases")
    )


def test_forecast_handles_edge_case_rows(spark, awkward_data):
    forecasts_df = forecast.forecast_cases(
        read_table(spark, awkward_data, "eligibility_staged"), "2024-09"
    )
    expected = run_duckdb_query(
        awkward_data, build_specification_sql("forecast_baselines")
    )
    assert_same_rows(collect_rows(forecasts_df.drop("forecast_cases")), expected.rows)
    assert all(
        math.isfinite(value) and value >= 0
        for value in collect_values(forecasts_df, "forecast_cases")
    )


def test_forecast_carries_forward_single_month_of_history(spark):
    staged_df = make_df(
        spark, schemas.ELIGIBILITY_STAGED, [make_caseload_row(case_count=50)]
    )
    assert collect_values(
        forecast.forecast_cases(staged_df, "2024-01"), "forecast_cases"
    ) == pytest.approx([50] * 3)


def test_risk_model_beats_miss_rate_baseline_without_data_leakage(
    spark, medium_data, out
):
    scores_df = jobs.benchmark_miss_risk(spark, medium_data, out)
    expected = run_duckdb_query(
        medium_data, build_specification_sql("benchmark_outcomes")
    )
    assert_same_rows(collect_rows(scores_df.drop("miss_probability")), expected.rows)
    error_report = read_error_report(spark, f"{out}/risk_error")
    assert (
        error_report.held_out_rows > 300
        and error_report.model_error < 0.7 * error_report.baseline_error
    )

    features_df = risk.build_region_month_features(
        read_table(spark, medium_data, "timeliness_staged").filter(
            "reporting_month < '2024-12'"
        )
    )
    risk.train(features_df, "2024-11", f"{out}/blind")
    history_only_scores_df = risk.score(
        features_df, "2024-11", risk.load_model(spark, f"{out}/blind")
    )
    assert collect_rows(history_only_scores_df.drop("missed")) == collect_rows(
        scores_df.drop("missed")
    )


@pytest.mark.parametrize("months", [["2024-03"], ["2024-01", "2024-02", "2024-03"]])
def test_risk_model_handles_no_history_and_single_class_labels(spark, out, months):
    staged_df = make_df(
        spark,
        schemas.TIMELINESS_STAGED,
        [make_processing_row(reporting_month=month) for month in months],
    )
    features_df = risk.build_region_month_features(staged_df)
    risk.train(features_df, "2024-03", out)
    scores_df = risk.score(features_df, "2024-03", risk.load_model(spark, out))
    assert collect_rows(
        scores_df, "missed", col("miss_probability").between(0.5, 1)
    ) == [(None, True)]
