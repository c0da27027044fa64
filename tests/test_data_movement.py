"""Tests for the shuffle behavior of Silver upserts and Gold publishing."""

from datetime import timedelta
from random import Random

import pytest

from casemill.plans.gold.acceptance import publish_gold
from casemill.plans.silver.history import CurrentCaseload, ProcessingHistory
from casemill.schemas import (
    ELIGIBILITY_STAGED,
    LONG,
    TEXT,
    TIMELINESS_STAGED,
    build_schema,
)
from casemill.session import configured, writing_unsorted
from casemill.sources.store import VersionedTable
from tests.support import (
    LOADED_AT,
    make_caseload_row,
    make_df,
    plans_written_to,
    make_processing_row,
    collect_rows,
    count_shuffles,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def only_short_lists_are_broadcast(spark):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: "2500"}):
        yield


def test_incoming_caseload_is_shuffled_once(spark, out):
    with plans_written_to(out) as plans:
        CurrentCaseload(spark, out).apply(
            make_df(
                spark,
                ELIGIBILITY_STAGED,
                [make_caseload_row(agency_id=n) for n in (1, 2)],
            )
        )
    assert [count_shuffles(plan) for plan in plans] == [1]


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(spark, out):
    caseload = CurrentCaseload(spark, out)
    with plans_written_to(out) as plans:
        caseload.apply(make_df(spark, ELIGIBILITY_STAGED, [make_caseload_row()] * 300))
    assert (
        "partial_max" in plans[0].rpartition("Exchange ")[2]
        and caseload.table.read().count() == 1
    )


@pytest.mark.parametrize("threshold", ["-1", "2500", "10m"])
def test_upsert_result_is_unchanged_when_existing_rows_bypass_shuffle(
    spark, out, threshold
):
    rng = Random(3)
    caseload = CurrentCaseload(spark, out)
    loads_by_key = {}
    for agency_ids in (range(20), range(15, 30), [3]):
        rows = []
        for _ in range(60):
            key = (
                rng.choice(agency_ids),
                rng.choice(["ASH", "ELM", "OAK"]),
                rng.choice(["2024-01", "2024-02"]),
            )
            load = (LOADED_AT + timedelta(rng.randrange(3)), rng.randrange(100))
            loads_by_key.setdefault(key, []).append(load)
            rows.append(
                dict(
                    zip(
                        (
                            "agency_id",
                            "county_name",
                            "report_month",
                            "loaded_at",
                            "case_count",
                        ),
                        key + load,
                    )
                )
            )
        with configured(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
            caseload.apply(make_df(spark, ELIGIBILITY_STAGED, rows))
    columns = (
        "agency_id",
        "county_match",
        "report_month",
        "loaded_at",
        "case_count",
        "first_loaded_at",
    )
    expected = [
        (*key, *max(loads), min(loads)[0]) for key, loads in loads_by_key.items()
    ]
    assert collect_rows(caseload.table.read(), *columns) == sorted(expected)


def test_processing_history_drops_superseded_loads_with_broadcast_join(
    spark, out, only_short_lists_are_broadcast
):
    rows = [make_processing_row(agency_id=agency_id) for agency_id in range(2000)]
    restated_row = make_processing_row(
        loaded_at=LOADED_AT + timedelta(1), timely_count=99
    )
    history = ProcessingHistory(spark, out)
    with plans_written_to(f"{out}/rows") as plans:
        history.apply(make_df(spark, TIMELINESS_STAGED, [*rows, restated_row]))
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert collect_rows(history.rows.read().groupBy("timely_count").count()) == [
        (90, 1999),
        (99, 1),
    ]


def test_large_fact_tables_are_published_without_shuffle(
    sources, out, only_short_lists_are_broadcast
):
    with plans_written_to("/trusted/") as plans:
        gold = publish_gold(sources, out)
    assert len(plans) == 5 and not any(
        "partitioning(month_key" in plan or "SortMergeJoin" in plan for plan in plans
    )
    assert (
        gold.star["fact_caseload"].count() == 11
        and gold.star["fact_processing"].count() == 20
    )


def test_bucket_count_doubles_without_shuffle(spark, out):
    table = VersionedTable(
        spark,
        out,
        build_schema(agency_id=LONG, note=TEXT),
        bucket_by=["agency_id"],
        bucket_bytes=80_000,
    )
    with plans_written_to(out) as plans:
        written_df = table.overwrite(
            spark.range(3000).selectExpr("id AS agency_id", "md5(string(id)) AS note")
        )
    assert (
        table.version().buckets == 2
        and [count_shuffles(plan) for plan in plans] == [0, 0]
        and written_df.count() == 3000
    )


def test_overlapping_writes_restore_config_after_last_exit(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = writing_unsorted(spark)
    second_context = writing_unsorted(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) != "0"
    assert spark.conf.get(conf_key) == "0"
