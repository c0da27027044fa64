"""End-to-end tests for the monthly batch and the CLI, starting from files in a landing folder."""

import pyarrow.parquet as pq
import pytest

from casemill import schemas
from casemill.catalog import discover_jobs
from casemill.cli import EXIT_QUARANTINED, main
from casemill.plans.batch.stage_log import StageLog
from casemill.plans.gold.star import read_star
from casemill.sources.store import get_latest_version
from tests.sample_reports import APPLICATIONS, REDETERMINATIONS
from tests.support import (
    make_arrow_table,
    write_landing_files,
    collect_rows,
    stopped_before_commit,
)


@pytest.fixture
def landing(tmp_path):
    """Write a valid processing report for agency 1, and one with a missing section for agency 2."""
    for agency, lines in {1: APPLICATIONS + REDETERMINATIONS, 2: APPLICATIONS}.items():
        landing_dir = write_landing_files(
            tmp_path,
            "timeliness",
            agency,
            {"times-may-2024.csv": "\n".join(lines).replace("|", ",")},
        )
    return landing_dir


@pytest.fixture
def data(tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    counties = make_arrow_table(schemas.COUNTY_REFERENCE, [(1, "Ash", "001", "01")])
    pq.write_table(counties, data_dir / "county_reference.parquet")
    return str(data_dir)


def casemill(command):
    return main(command.split())


def test_failed_batch_resumes_without_rerunning_completed_stages(
    spark, landing, data, out
):
    command = (
        f"batch timeliness --landing {landing} --data {data} --out {out} --run-id 5"
    )
    with stopped_before_commit("timeliness_gold"):
        casemill(command)
    assert casemill(command) == EXIT_QUARANTINED
    stages = [
        (entry["stage"], entry["status"])
        for entry in StageLog(spark, f"{out}/timeliness_runs/5").entries()
    ]
    assert stages == [
        ("bronze", "SUCCESS"),
        ("silver", "SUCCESS"),
        ("gold", "FAILED"),
        ("gold", "SUCCESS"),
    ]
    assert {
        get_latest_version(spark, f"{out}/timeliness_{layer}").number
        for layer in ("bronze", "silver", "gold")
    } == {1}
    fact_df = read_star(spark, f"{out}/timeliness_gold")["fact_processing"]
    assert collect_rows(fact_df) == [
        (1, 1, 202405, "Applications", 100, 38),
        (1, 12, 202405, "Redeterminations", 80, 31),
    ]


def test_commands_run_end_to_end_from_landing_files_to_report(
    spark, landing, data, out
):
    assert casemill(f"ingest timeliness --landing {landing} --out {out}") == 0
    path_args = (
        f"--bronze {out}/timeliness_bronze --silver {out}/silver --report {out}/report"
    )
    assert casemill(f"silver timeliness {path_args} --data {data}") == EXIT_QUARANTINED
    assert casemill(f"stage timeliness --silver {out}/silver --data {data}") == 0
    period_args = "--set first=2024-05 --set last=2024-05"
    assert (
        casemill(
            f"run timeliness_rate_anomaly --data {data} {period_args} --save {out}/result"
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{out}/result"), "current_rate") == [
        (0.38,),
        (0.3875,),
    ]


@pytest.mark.parametrize(
    ("command", "output", "exit_code"),
    [
        ("gold --data {data}", "trusted", EXIT_QUARANTINED),
        ("gold --data {data} --county-edits", "trusted", EXIT_QUARANTINED),
        (
            "monitor --data {data} --month 2030-01 --run-id 1",
            "monitoring_results",
            EXIT_QUARANTINED,
        ),
        ("stream alerts --feed {data}/monitoring_results.parquet", "alerts", 0),
    ],
)
def test_commands_commit_output_and_return_expected_exit_code(
    spark, awkward_data, out, command, output, exit_code
):
    assert casemill(f"{command.format(data=awkward_data)} --out {out}") == exit_code
    assert get_latest_version(spark, f"{out}/{output}").number == 1
    assert casemill(f"superseded {out}/{output}") == 0


@pytest.mark.parametrize(
    "command",
    [
        "ingest payroll --landing x --out x",
        "run no_such_job --data x",
        "run gold_dim_month --data x --set colour=red",
    ],
)
def test_rejects_unknown_datasets_jobs_and_parameters(spark, command):
    with pytest.raises(SystemExit) as exc_info:
        casemill(command)
    assert exc_info.value.code


def test_jobs_command_lists_every_job_with_its_description(capsys):
    assert casemill("jobs") == 0
    stdout = capsys.readouterr().out
    assert all(
        f"{name}(" in stdout and job.__doc__.splitlines()[0] in stdout
        for name, job in discover_jobs().items()
    )
