"""Tests for versioned tables and releases, with a focus on interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from casemill.schemas import (
    INT,
    LONG,
    NAME_CORRECTIONS,
    TEXT,
    SchemaError,
    build_schema,
)
from casemill.session import get_shared_dir, resolve_output_dir
from casemill.sources.store import (
    VersionedTable,
    get_current_release_path,
    new_release,
    scratch_copy,
    list_superseded_folders,
)
from casemill.sources.tables import read_table
from tests.support import make_df, collect_rows

SCHEMA = build_schema(report_month=TEXT, value=INT, required=["value"])


@pytest.fixture
def table(spark, out):
    table = VersionedTable(spark, out, SCHEMA, "report_month")
    table.overwrite(
        make_df(
            spark, SCHEMA, [("2024-01", 1), ("2024-02", 2), ("../odd", 3), (None, 4)]
        )
    )
    return table


def test_unwritten_table_reads_as_empty(spark, out):
    table = VersionedTable(spark, out, SCHEMA)
    assert not table.exists()
    assert (
        table.read().dtypes == [("report_month", "string"), ("value", "int")]
        and table.read().isEmpty()
    )


def test_reader_keeps_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    assert collect_rows(table.overwrite(make_df(spark, SCHEMA, [("2025-01", 9)]))) == [
        ("2025-01", 9)
    ]
    assert snapshot_df.count() == 4


def test_schema_mismatch_and_null_required_value_leave_table_unchanged(spark, table):
    with pytest.raises(SchemaError, match="bigint"):
        table.overwrite(
            make_df(spark, "report_month string, value long", [("2024-01", 1)])
        )
    with pytest.raises(SparkRuntimeException, match="value is required"):
        table.overwrite(make_df(spark, SCHEMA, [("2024-01", 1), ("2024-02", None)]))
    assert table.version().number == 1 and table.read().count() == 4


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in ("a", "a", "b"):
        table.append(make_df(spark, SCHEMA, [("2024-01", 7)]), batch_id)
    assert collect_rows(table.read(["2024-01"])) == [
        ("2024-01", 1),
        ("2024-01", 7),
        ("2024-01", 7),
    ]


def test_merge_rewrites_only_affected_partitions(spark, table):
    folders_before = set(table.version().folders)
    rewritten_df = table.merge(
        make_df(spark, SCHEMA, [("2024-02", 5)]),
        lambda target, source: target.unionByName(source),
    )
    assert collect_rows(rewritten_df) == [("2024-02", 2), ("2024-02", 5)]
    assert [
        "2024-02" in folder for folder in folders_before - set(table.version().folders)
    ] == [True]
    assert [value for _, value in collect_rows(table.read())] == [3, 1, 2, 5, 4]


def test_single_row_upsert_rewrites_only_one_bucket(spark, out):
    schema = build_schema(agency_id=LONG, report_month=TEXT, note=TEXT)
    table = VersionedTable(
        spark, out, schema, "report_month", ["agency_id"], bucket_bytes=100_000
    )
    month_df = spark.range(30_000).selectExpr(
        "id AS agency_id", "'2024-01' AS report_month", "md5(string(id)) AS note"
    )
    files_before = set(table.overwrite(month_df).inputFiles())
    table.upsert(
        make_df(spark, schema, [(7, "2024-01", "restated")]),
        ["agency_id", "report_month"],
    )
    updated_df = table.read()
    assert (
        len(files_before) == 16
        and len(files_before - set(updated_df.inputFiles())) == 1
    )
    assert updated_df.count() == 30_000 and collect_rows(
        updated_df.filter("agency_id = 7"), "note"
    ) == [("restated",)]


def test_version_metadata_stays_bounded_across_appends(spark, out):
    table = VersionedTable(spark, out, SCHEMA)
    for batch_number in [*range(20), 0, 19]:
        table.append(
            make_df(spark, SCHEMA, [("2024-01", batch_number)]),
            f"stream/{batch_number}",
        )
    manifests = [file.read_text() for file in Path(out, "_versions").glob("*.json")]
    assert len(manifests) == 20 and all(
        text.count("stream/") == 1 and text.count("data/") < 10 for text in manifests
    )
    assert [value for _, value in collect_rows(table.read())] == list(range(20))


def test_replaced_partitions_and_full_writes_are_listed_as_superseded(
    spark, table, out
):
    assert list_superseded_folders(spark, out) == []
    table.upsert(make_df(spark, SCHEMA, [("2024-01", 5)]), ["report_month"])
    assert ["2024-01" in folder for folder in list_superseded_folders(spark, out)] == [
        True
    ]
    current_files = table.overwrite(table.read()).inputFiles()
    superseded = list_superseded_folders(spark, out)
    assert len(superseded) == 2 and not any(
        folder in file for folder in superseded for file in current_files
    )


def test_failed_release_does_not_become_current(spark, out):
    with pytest.raises(FileNotFoundError):
        get_current_release_path(spark, out)
    with new_release(spark, out) as first_path:
        pass
    with pytest.raises(KeyboardInterrupt), new_release(spark, out):
        raise KeyboardInterrupt
    assert get_current_release_path(spark, out) == first_path


def test_current_release_path_points_to_latest_release(spark, out):
    for _ in range(20):
        with new_release(spark, out) as release_path:
            pass
        assert get_current_release_path(spark, out) == release_path


def test_concurrent_release_rejects_second_commit(spark, out):
    with pytest.raises(FileExistsError), new_release(spark, out), new_release(
        spark, out
    ) as committed_path:
        pass
    assert get_current_release_path(spark, out) == committed_path


def test_versioned_table_is_readable_as_job_input(spark, out):
    rows = [(1, "case", "Mcvel", "McVel")]
    VersionedTable(spark, f"{out}/name_corrections", NAME_CORRECTIONS).overwrite(
        make_df(spark, NAME_CORRECTIONS, rows)
    )
    assert collect_rows(read_table(spark, out, "name_corrections")) == rows


def test_scratch_copy_is_cleaned_up_on_error(spark):
    with pytest.raises(KeyboardInterrupt), scratch_copy(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists() and df.count() == 3
        raise KeyboardInterrupt
    assert not file.exists()


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_requires_checkpoint_dir_only_on_cluster():
    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))
    assert Path(get_shared_dir(make_fake_session("local[2]", {}))).is_dir()


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and urlparse(second_dir).path.startswith(
        urlparse(get_shared_dir(spark)).path
    )
