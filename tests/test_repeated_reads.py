"""Tests for scan counts and edge-case handling in incremental Silver updates and Gold publishing."""

from datetime import timedelta
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from casemill.operators import expectations
from casemill.plans.gold import acceptance
from casemill.plans.gold.restatements import RestatedGold, build_monthly_summary
from casemill.plans.gold.star import Sources
from casemill.plans.silver.history import CurrentCaseload, ProcessingHistory
from casemill.schemas import ELIGIBILITY_STAGED, TIMELINESS_STAGED
from casemill.session import configured
from casemill.sources import keyed
from casemill.streaming.caseload import LatestCaseload
from tests.support import (
    LARGE_DATA_CONF,
    LOADED_AT,
    make_caseload_row,
    county_list,
    get_final_plan,
    make_df,
    track_reads,
    make_processing_row,
    collect_rows,
    count_shuffles,
    collect_values,
)

LATER_LOADED_AT = LOADED_AT + timedelta(1)
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "2500"}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def small_tasks():
    with patch.object(keyed, "_ROWS_PER_TASK", 500):
        yield


def test_processing_increment_is_scanned_once_to_list_loads_and_once_to_write(
    spark, out
):
    history = ProcessingHistory(spark, out)
    history.apply(
        make_df(
            spark,
            TIMELINESS_STAGED,
            [make_processing_row(), make_processing_row(agency_id=2)],
        )
    )
    restated_rows = [
        make_processing_row(
            loaded_at=LATER_LOADED_AT, region_code=None, timely_count=None
        )
    ] * 2
    null_month_rows = [make_processing_row(reporting_month=None)] * 100
    increment_df, get_read_count = track_reads(
        make_df(spark, TIMELINESS_STAGED, restated_rows + null_month_rows)
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        history.apply(increment_df)
    assert get_read_count() == 2
    history.apply(make_df(spark, TIMELINESS_STAGED, []))
    assert collect_rows(
        history.read(), "agency_id", "timely_count", "replaced_loads"
    ) == [(1, None, 1)] * 2 + [(2, 90, 0)]


def test_gate_scans_each_fact_table_once_for_measures_and_once_for_keys(
    sources, gold, out
):
    caseload_df, get_caseload_read_count = track_reads(gold.star["fact_caseload"])
    processing_df, get_processing_read_count = track_reads(gold.star["fact_processing"])
    star = gold.star | {"fact_caseload": caseload_df, "fact_processing": processing_df}
    with patch.object(acceptance, "build_star", return_value=star):
        _, gate = acceptance.build_and_validate_candidate(sources, out)
    assert (get_caseload_read_count(), get_processing_read_count()) == (2, 2)
    assert collect_values(gate.blocked, "agency_id") == [1]


def test_counts_superseded_rows_without_rescanning_current_silver(spark, out):
    invalid_rows = [
        make_caseload_row(county_name=None),
        make_caseload_row(report_month=None),
        make_caseload_row(report_month="2024-13"),
    ]
    caseload_rows = [
        make_caseload_row(),
        make_caseload_row(),
        make_caseload_row(county_name=" ASH", loaded_at=LATER_LOADED_AT),
        *invalid_rows,
    ]
    processing_rows = [
        make_processing_row(reporting_month="2024-02", loaded_at=loaded_at)
        for loaded_at in (LOADED_AT, LATER_LOADED_AT, LATER_LOADED_AT)
    ]
    staged_sources = Sources(
        make_df(spark, ELIGIBILITY_STAGED, caseload_rows),
        make_df(
            spark,
            TIMELINESS_STAGED,
            [*processing_rows, make_processing_row(region_code=None)],
        ),
        county_list(spark, (1, "Ash", "001", "01")),
    )
    summary_df = build_monthly_summary(
        RestatedGold(spark, out).refresh(staged_sources), staged_sources
    )
    assert not any("/current_" in path for path in summary_df.inputFiles())
    assert collect_rows(summary_df, "reporting_month", "superseded_rows") == [
        ("2024-01", 2),
        ("2024-02", 1),
    ]


def test_relationship_check_shuffles_once_and_counts_same_orphans_in_aggregated_input(
    spark,
):
    child_df = make_df(
        spark,
        "scope long, key int",
        [(1, 1), (1, 2), (1, 2), (2, 1), (None, 1), (1, None)],
    )
    models = {
        "parent": make_df(
            spark,
            "scope long, key long",
            [(1, 1), (1, 1), (None, 1), (1, None), (3, 3)],
        ),
        "child": child_df,
        "summary": make_df(
            spark,
            "scope long, key int, copies long",
            collect_rows(child_df.groupBy("scope", "key").count()),
        ),
        "empty": child_df.filter(lit(False)),
    }
    checks = [
        expectations.expect_relationship("child", "key", "parent", ["scope"]),
        expectations.expect_relationship(
            "summary", "key", "parent", ["scope"], counted_in="copies"
        ),
        expectations.expect_relationship("empty", "key", "parent", ["scope"]),
    ]
    results_df = expectations.run_expectations(models, checks)
    assert collect_rows(results_df, "model", "failures") == [
        ("child", 4),
        ("empty", 0),
        ("summary", 4),
    ]
    assert count_shuffles(get_final_plan(results_df)) == len(checks) + 1


def test_batch_is_scanned_once_each_for_count_upsert_and_quarantine(
    spark, out, small_tasks
):
    latest_caseload = LatestCaseload(spark, out)
    latest_caseload.absorb(
        make_df(
            spark,
            ELIGIBILITY_STAGED,
            [make_caseload_row(agency_id=agency) for agency in range(600)],
        ),
        "first",
    )
    new_rows = [
        make_caseload_row(agency_id=agency, report_month="2024-02")
        for agency in range(1200)
    ]
    updated_rows = [make_caseload_row(loaded_at=LATER_LOADED_AT, case_count=None)] * 3
    batch_df, get_read_count = track_reads(
        make_df(
            spark,
            ELIGIBILITY_STAGED,
            [*new_rows, *updated_rows, make_caseload_row(county_name=None)],
        )
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        latest_caseload.absorb(batch_df, "second")
    assert get_read_count() == 3
    assert collect_rows(latest_caseload.read().groupBy("case_count").count()) == [
        (4, 1799),
        (None, 1),
    ]
    assert latest_caseload.quarantine.read().count() == 1


@pytest.mark.parametrize("threshold", ["-1", "2500", "10m"])
def test_upsert_keeps_one_row_per_key_across_tasks_with_nulls_duplicates_and_empty_batches(
    spark, out, small_tasks, threshold
):
    rng = Random(5)
    current_caseload = CurrentCaseload(spark, out)
    loads_by_key = {}
    current_caseload.table.bucket_bytes = 8000
    key_columns = ("agency_id", "county_name", "report_month")
    load_columns = ("loaded_at", "case_count")
    for agency_ids, num_rows in (
        (range(1), 0),
        (range(30), 1500),
        (range(1), 0),
        (range(25, 40), 1500),
    ):
        rows = []
        for _ in range(num_rows):
            county = rng.choice([None, *(f"COUNTY {i}" for i in range(40))])
            key = (
                rng.choice(agency_ids),
                county,
                rng.choice([None, "2024-13", *["2024-01", "2024-02"] * 9]),
            )
            load = (rng.choice([LOADED_AT, LATER_LOADED_AT]), rng.choice([None, 0, 1]))
            rows.append(dict(zip(key_columns + load_columns, key + load)))
            if None not in key and "2024-13" not in key:
                loads_by_key.setdefault(key, []).append(load)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            current_caseload.apply(
                make_df(spark, ELIGIBILITY_STAGED, rows + rows[:3] * 300)
            )
        assert current_caseload.table.exists()
    expected = [
        (
            *key,
            *max(loads, key=lambda load: (load[0], load[1] is not None, load[1])),
            min(loaded_at for loaded_at, _ in loads),
        )
        for key, loads in loads_by_key.items()
    ]
    actual = collect_rows(
        current_caseload.table.read(),
        "agency_id",
        "county_match",
        "report_month",
        *load_columns,
        "first_loaded_at",
    )
    assert actual == sorted(expected) and current_caseload.table.version().buckets > 1


def test_skewed_agency_is_distributed_evenly_across_tasks(spark, out, small_tasks):
    skewed_rows = [make_caseload_row(county_name=f"County {i}") for i in range(3000)]
    current_caseload = CurrentCaseload(spark, out)
    current_caseload.apply(
        make_df(
            spark,
            ELIGIBILITY_STAGED,
            skewed_rows
            + [make_caseload_row(agency_id=agency) for agency in range(1000)],
        )
    )
    rows_per_file = collect_values(
        current_caseload.table.read().groupBy("_metadata.file_path").count(), "count"
    )
    assert sum(rows_per_file) == 4000 and max(rows_per_file) < 600
