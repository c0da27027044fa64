"""Tests for governed metrics, the semantic quality gate, and downstream exports. Edge-case names are synthetic."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from casemill.operators.expectations import ExpectationError
from casemill.plans.monitoring.evidence import EvidenceLog, audit_evidence
from casemill.plans.reports import deliveries
from casemill.plans.reports import jobs as reports
from casemill.plans.reports.caseload import QUANTILES
from casemill.plans.reports.processing import compute_annual_kpis
from casemill.plans.semantic import jobs as semantic
from casemill.plans.semantic import metrics
from casemill.plans.semantic.proof import reconcile_views
from casemill.plans.semantic.views import publish_views
from casemill.plans.specifications import build_specification_sql
from casemill.schemas import TIMELINESS_STAGED
from casemill.sources.store import get_current_release_path, write_parquet
from tests.duck import run_duckdb_query
from tests.support import (
    make_df,
    sort_rows,
    make_processing_row,
    collect_rows,
    collect_values,
)


@pytest.fixture
def facts(spark):
    rows = [
        ("2024-01", 1, Decimal(10)),
        ("2024-01", 9, Decimal(10)),
        ("2024-02", 30, Decimal(20)),
    ]
    return make_df(
        spark,
        "reporting_month string, case_count long, total_payments decimal(18,2)",
        rows,
    )


def test_computes_closing_and_average_enrollment_and_ratio_of_sums_for_period(facts):
    result_df = metrics.evaluate_metrics(
        facts,
        [],
        closing=metrics.closing("case_count"),
        average=metrics.monthly_average("case_count"),
        paid=metrics.total("total_payments"),
        per_case=metrics.ratio("avg_payment_per_case"),
    )
    assert collect_rows(result_df) == [(30, 20.0, Decimal(40), 1.0)]


def test_enrollment_is_additive_within_month_but_not_across_months(facts):
    total_cases = metrics.total("case_count")
    assert collect_rows(
        metrics.evaluate_metrics(facts, ["reporting_month"], cases=total_cases)
    ) == [("2024-01", 10), ("2024-02", 30)]
    with pytest.raises(metrics.MetricError, match="across months"):
        metrics.evaluate_metrics(facts, [], cases=total_cases)


@pytest.mark.parametrize(
    "aggregate", [metrics.total, metrics.monthly_average, metrics.closing]
)
def test_ratio_metrics_cannot_be_summed_or_averaged(spark, aggregate):
    with pytest.raises(metrics.MetricError, match="is a ratio"):
        aggregate("timeliness_rate")


def test_annual_kpi_gap_uses_unrounded_rate(spark):
    facts_df = make_df(
        spark,
        TIMELINESS_STAGED,
        [make_processing_row(disposed_count=2_002_129, timely_count=1_364_581)],
    )
    assert collect_rows(
        compute_annual_kpis(facts_df), "timeliness_pct", "gap_points"
    ) == [(Decimal("68.2"), Decimal("-26.84"))]


def test_views_and_reports_read_from_trusted_gold(spark, gold, gold_dir):
    semantic.semantic_processing_metrics(spark, "unused", gold_dir)
    statuses_df = spark.sql(
        "SELECT DISTINCT agency_id, processing_type, benchmark_status FROM processing_metrics"
    )
    assert collect_rows(statuses_df) == [
        (2, "Applications", "Below Benchmark"),
        (2, "Redeterminations", None),
    ]
    totals_df = reports.monthly_caseload_totals(spark, "unused", gold_dir)
    assert collect_rows(totals_df) == [
        (2, "2024-01", 11, 11, 44, 110, Decimal(1100), 25.0)
    ]
    combined_region_df = semantic.region_workload_vs_caseload(
        spark, "unused", gold_dir
    ).filter("region_code = '02/09'")
    assert collect_rows(combined_region_df, "total_cases", "applications_disposed") == [
        (8, 100)
    ]


def test_semantic_gate_records_valid_evidence(spark, gold, gold_dir, out):
    assert collect_values(
        semantic.semantic_gate(spark, "unused", out, gold_dir), "status"
    ) == ["PASS", "PASS"]
    assert collect_rows(
        audit_evidence(EvidenceLog(spark, out).history()), "result_count", "gate_status"
    ) == [(2, "PASS")]


def test_semantic_gate_detects_invalid_views(gold):
    views = publish_views(gold.star)
    invalid_views = {
        "processing": views["processing"].withColumn("benchmark_rate", lit(0.95)),
        "caseload": views["caseload"].unionByName(
            views["caseload"].filter("region_code = '01'")
        ),
    }
    columns = (
        "view_name",
        "gold_rows",
        "semantic_rows",
        "duplicate_grains",
        "rule_violations",
        "status",
    )
    assert collect_rows(reconcile_views(gold.star, invalid_views), *columns) == [
        ("caseload", 11, 12, 1, 0, "FAIL"),
        ("processing", 20, 20, 0, 10, "FAIL"),
    ]


def test_extracts_that_differ_from_views_are_not_released(spark, gold, out):
    views = publish_views(gold.star)
    extracts = deliveries.refresh_extracts(views, 2024, out)
    assert all(
        collect_rows(extracts[name]) == collect_rows(view)
        for name, view in views.items()
    )
    valid_release_path = get_current_release_path(spark, out)
    with patch.object(
        deliveries, "write_parquet", lambda df, path: write_parquet(df.limit(1), path)
    ):
        with pytest.raises(ExpectationError):
            deliveries.refresh_extracts(views, 2024, out)
    assert get_current_release_path(spark, out) == valid_release_path


def test_export_round_trips_losslessly_and_rerun_overwrites_it(spark, out):
    texts = [
        None,
        "",
        " ",
        " Éden ",
        "O'Vel",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        "#1",
        "null",
    ]
    texts += ["\0", "a\0b", "\\N", '\\"', "\t", "x" * 100_000]
    measures = (0, None, -1, 2**62, 1, 1, 1, Decimal("0.10"))
    rows = [
        (i % 2, text, text, "007", "2024-01", *measures) for i, text in enumerate(texts)
    ]
    for exported_rows in (rows[:1], rows):
        deliveries.write_export(
            make_df(spark, deliveries.EXPORT_SCHEMA, exported_rows), out
        )
        assert collect_rows(deliveries.read_export(spark, out)) == sort_rows(
            exported_rows
        )
    partition_dirs = Path(get_current_release_path(spark, out)).glob("agency_id=*")
    assert sorted(partition_dir.name for partition_dir in partition_dirs) == [
        "agency_id=0",
        "agency_id=1",
    ]


def test_payment_quantiles_are_within_rank_error(spark, medium_data):
    values_by_month = dict(
        run_duckdb_query(
            medium_data, build_specification_sql("sorted_payments_per_case")
        ).rows
    )
    quantile_rows = reports.payment_per_case_quantiles(spark, medium_data).collect()
    assert len(quantile_rows) == len(values_by_month)
    for row in quantile_rows:
        values = values_by_month[row.report_month]
        assert (row.row_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, probability in QUANTILES.items():
            assert (
                bisect_left(values, row[name])
                <= (probability + 0.002) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name])
                >= (probability - 0.002) * len(values) - 1
            )
