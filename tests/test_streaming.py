"""Tests for streaming consumers with late data, duplicates and interruptions between the commits of a micro-batch."""

from datetime import date, datetime
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from casemill.session import configured
from casemill.sources.feeds import Feed, create_replay_feed
from casemill.streaming.alerts import FailureAlerts
from casemill.streaming.bronze import BronzeIngestion
from casemill.streaming.caseload import LatestCaseload
from casemill.streaming.consumers import backfill, run_consumer
from casemill.streaming.timeliness import TimelinessRates
from tests.support import (
    make_arrow_table,
    make_caseload_row,
    make_df,
    plans_written_to,
    make_processing_row,
    collect_rows,
    count_shuffles,
    stopped_before_commit,
)

EARLY = datetime(2020, 1, 1)
LATE = datetime(2025, 1, 1)


@pytest.fixture
def receive(spark, tmp_path, out):
    """Return a function that writes any given rows to a new feed file and runs the consumer until it catches up."""
    feed_dir = tmp_path / "feed"
    file_counter = count()
    feed_dir.mkdir()

    def write_and_consume(consumer_cls, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(consumer_cls.source, rows),
                feed_dir / f"{next(file_counter)}.parquet",
            )
        return run_consumer(
            spark, consumer_cls, Feed(str(feed_dir), files_per_batch=1), out
        )

    return write_and_consume


def test_missing_feed_path_raises_error(spark, out):
    with pytest.raises(FileNotFoundError):
        run_consumer(spark, LatestCaseload, Feed(f"{out}/nowhere"), out)


def test_files_are_ingested_exactly_once(spark, receive, out):
    report_file = (1, 1, "timeliness", "may-2024.csv", LATE, "a\nb")
    other_files = [
        (2, 1, "eligibility", "may-2024.csv", EARLY, None),
        (3, 1, "reference", "list.csv", EARLY, "x"),
    ]
    with stopped_before_commit("ledger"):
        receive(BronzeIngestion, report_file, report_file)
    ledger_df = receive(BronzeIngestion, report_file, *other_files)
    assert collect_rows(ledger_df, "file_id", "status", "rejection", "bronze_rows") == [
        (1, "INGESTED", None, 2),
        (2, "REJECTED", "NO_HEADER", 0),
        (3, "SKIPPED", None, 0),
    ]
    assert collect_rows(
        BronzeIngestion(spark, out).bronze["timeliness"].read(), "row_idx", "c0"
    ) == [(0, "a"), (1, "b")]


def test_late_arriving_older_load_updates_only_first_loaded_at(spark, receive, out):
    with stopped_before_commit("current"):
        receive(
            LatestCaseload,
            make_caseload_row(loaded_at=LATE, case_count=None),
            make_caseload_row(county_name=None),
        )
    current_df = receive(
        LatestCaseload, make_caseload_row(loaded_at=EARLY, county_name=" ASH")
    )
    assert collect_rows(current_df, "case_count", "loaded_at", "first_loaded_at") == [
        (None, LATE, EARLY)
    ]
    assert LatestCaseload(spark, out).quarantine.read().count() == 1


def test_merge_shuffles_batch_once_without_shuffling_other_agencies(spark, receive):
    receive(
        LatestCaseload, *(make_caseload_row(agency_id=agency) for agency in range(50))
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}
    ), plans_written_to("/current/") as plans:
        current_df = receive(
            LatestCaseload, make_caseload_row(agency_id=7, loaded_at=LATE, case_count=9)
        )
    assert [count_shuffles(plan) for plan in plans] == [1] and "LeftAnti" in plans[0]
    assert collect_rows(current_df, "agency_id", "case_count") == [
        (agency, 9 if agency == 7 else 4) for agency in range(50)
    ]


def test_replay_feed_uses_concurrent_writers_to_avoid_sort(spark, out):
    history_df = make_df(
        spark,
        LatestCaseload.source,
        [make_caseload_row(loaded_at=time) for time in (LATE, EARLY, LATE, EARLY)],
    )
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_on_write):
        feed = create_replay_feed(history_df.coalesce(1), "loaded_at", 2, out)
    assert min(writer_limits) >= 2 and spark.conf.get(conf_key) == "0"
    assert (
        collect_rows(spark.read.parquet(feed.path), "period", "loaded_at")
        == [(0, EARLY)] * 2 + [(1, LATE)] * 2
    )


def test_restatement_replaces_values_without_double_counting(receive):
    rates_df = receive(
        TimelinessRates, make_processing_row(), make_processing_row(region_code="03")
    )
    assert collect_rows(rates_df, "timeliness_rate") == [(0.9,)]
    with stopped_before_commit("rates"):
        receive(TimelinessRates, make_processing_row(loaded_at=LATE, timely_count=100))
    assert collect_rows(
        receive(TimelinessRates), "region_count", "total_disposed", "timeliness_rate"
    ) == [(2, 200, 0.95)]


def test_interrupted_backfill_resumes_in_batches_without_duplicate_alerts(spark, out):
    results = [
        (1, "FAIL", "first"),
        (1, "FAIL", "again"),
        (2, "FAIL", "last"),
        (3, "PASS", "fine"),
        (4, "WARN", "odd"),
    ]
    check_key = {"agency_id": 1, "check_name": "A", "reporting_month": date(2024, 1, 1)}
    rows = [
        check_key
        | {
            "run_id": run_id,
            "run_timestamp": datetime(2024, 2, day),
            "status": status,
            "message": message,
        }
        for day, (run_id, status, message) in enumerate(results, 1)
    ]
    history_df = make_df(spark, FailureAlerts.source, rows).coalesce(1)
    with stopped_before_commit("alerts"):
        backfill(FailureAlerts, history_df, "run_timestamp", out, batches=5)
    alerts_df = backfill(FailureAlerts, history_df, "run_timestamp", out, batches=5)
    assert collect_rows(alerts_df, "first_failed_at", "failing_runs", "message") == [
        (datetime(2024, 2, 1), 2, "last")
    ]
    assert FailureAlerts(spark, out).alerts.version().number == 3
