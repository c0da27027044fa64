"""Tests for Gold publishing, build integrity checks, and county dimension updates."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from casemill import schemas
from casemill.operators.expectations import ExpectationError
from casemill.plans.gold import acceptance
from casemill.plans.gold.county_edits import CountyDimension
from casemill.plans.gold.mart import build_mart, compare_with_gold
from casemill.plans.gold.reconciliation import find_mismatched_cells
from casemill.plans.gold.restatements import RestatedGold
from casemill.plans.gold.star import Sources, read_star
from casemill.sources.store import get_current_release_path
from tests.support import (
    county_list,
    make_df,
    make_processing_row,
    collect_rows,
    stopped_before_commit,
    collect_values,
)


def test_publishes_only_passing_agencies_and_preserves_surrogate_keys(gold):
    assert collect_rows(
        gold.gate.report.filter("status = 'FAIL'"),
        "agency_id",
        "check_name",
        "violations",
    ) == [
        (1, "AGE_BANDS", 1),
        (1, "PROCESSING_POPULATION", 19),
    ]
    assert collect_rows(gold.star["dim_county"], "agency_id", "county_key") == [
        (2, key) for key in range(2, 13)
    ]
    summary_df = acceptance.summarize_publication(gold)
    assert collect_rows(
        summary_df, "agency_id", "published", "processing_rows", "caseload_rows"
    ) == [
        (1, False, 0, 0),
        (2, True, 20, 11),
    ]


def test_interrupted_build_leaves_previous_release_readable(
    spark, sources, gold, gold_dir
):
    with stopped_before_commit("trusted"):
        acceptance.publish_gold(
            sources._replace(counties=sources.counties.filter("agency_id = 2")),
            gold_dir,
        )
    star = read_star(spark, acceptance.trusted_path(gold_dir))
    assert star.keys() == gold.star.keys()
    assert collect_values(star["fact_caseload"], "county_key") == list(range(2, 13))


def test_build_scans_staged_caseload_once_for_dimensions_and_once_for_facts(
    spark, small_data, out
):
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        acceptance.publish_gold(Sources.staged(spark, small_data), out)
    plans = [
        call.args[1]._jdf.queryExecution().optimizedPlan().toString()
        for call in writer_spy.call_args_list
    ]
    assert (
        sum(
            "Relation" in line and "report_month" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 2
    )


def test_key_integrity_violations_raise_expectation_error(gold):
    star = gold.star | {
        "dim_county": gold.star["dim_county"].withColumn(
            "county_key", lit(2).cast("long")
        ),
        "dim_month": gold.star["dim_month"].withColumn(
            "month_key", lit(None).cast("int")
        ),
        "dim_region": gold.star["dim_region"].filter("region_key <> 3"),
    }
    with pytest.raises(ExpectationError) as exc_info:
        acceptance.assert_key_integrity(star)
    assert sorted(str(exc_info.value).split("; ")) == [
        "dim_county.county_key fails unique 1 times",
        "dim_county.region_key fails relationships 1 times",
        "dim_month.month_key fails not_null 1 times",
        "fact_caseload.county_key fails relationships 10 times",
        "fact_caseload.month_key fails relationships 11 times",
        "fact_processing.month_key fails relationships 20 times",
        "reported_regions.region_key fails relationships 1 times",
    ]


def test_mart_differs_from_gold_only_by_blocked_agency(
    spark, sources, gold, gold_dir, out
):
    mart = build_mart(sources, out)
    stored_gold = acceptance.read_gold(spark, gold_dir)
    expected_dim_rows = [("dim_month", 0, 0, 0), ("dim_region", 0, 0, 2)]
    assert collect_rows(compare_with_gold(mart, stored_gold)) == [
        *expected_dim_rows,
        ("fact_processing", 0, 0, 1),
    ]
    mart["fact_processing"] = mart["fact_processing"].replace(3, 99, "region_key")
    assert collect_rows(compare_with_gold(mart, stored_gold)) == [
        *expected_dim_rows,
        ("fact_processing", 2, 2, 1),
    ]
    assert "source_percent" not in spark.table("stg_timeliness").columns


def test_reconciliation_distinguishes_null_from_minus_one_and_missing_rows(spark):
    def make_cells(counts):
        rows = [
            make_processing_row(
                region_code=code, disposed_count=counts[code], timely_count=None
            )
            for code in counts
        ]
        return make_df(spark, schemas.TIMELINESS_STAGED, rows)

    mismatches_df = find_mismatched_cells(
        make_cells({"01": None, "03": None, "04": None}),
        make_cells({"01": -1, "04": None, "05": None}),
    )
    assert collect_rows(mismatches_df, "region_code", "presence") == [
        ("01", "BOTH"),
        ("03", "SILVER_ONLY"),
        ("05", "GOLD_ONLY"),
    ]


def test_county_keys_are_stable_across_edits_and_never_reused(spark, out):
    def make_changes(*edits):
        rows = [
            (sequence, 1, fips, operation, name, "01", datetime(2025, 1, 1))
            for sequence, fips, operation, name in edits
        ]
        return make_df(spark, schemas.COUNTY_CHANGES, rows)

    def collect_counties():
        return collect_rows(
            dimension.read(), "county_key", "county_fips", "county_name"
        )

    dimension = CountyDimension(spark, out)
    dimension.start_from(
        county_list(spark, (1, "Ash", "001", "01"), (1, "Oak", "002", "01"))
    )
    changes_df = make_changes(
        (2, "001", "upsert", "Ashe"),
        (1, "001", "retire", None),
        (3, "000", "upsert", "Elm"),
    )
    for _ in range(2):
        dimension.apply(changes_df)
        assert collect_counties() == [
            (1, "001", "Ashe"),
            (2, "002", "Oak"),
            (3, "000", "Elm"),
        ]
    dimension.apply(
        make_changes((4, "000", "retire", None), (5, "999", "retire", None))
    )
    dimension.apply(make_changes((6, "004", "upsert", "Yew")))
    assert collect_counties() == [
        (1, "001", "Ashe"),
        (2, "002", "Oak"),
        (4, "004", "Yew"),
    ]


def test_gold_preserves_surrogate_keys_from_edited_dimension(spark, sources, out):
    dimension = CountyDimension(spark, f"{out}/counties")
    dimension.start_from(sources.counties)
    edits = [
        (1, 1, "001", "retire", None, None),
        (2, 2, "001", "upsert", "COUNTY 01", "01"),
    ]
    dimension.apply(
        make_df(
            spark,
            schemas.COUNTY_CHANGES,
            [(*edit, datetime(2025, 1, 1)) for edit in edits],
        )
    )
    star = acceptance.publish_gold(
        sources._replace(counties=dimension.read()), out
    ).star
    assert collect_rows(star["dim_county"], "county_key", "county_name")[0] == (
        2,
        "COUNTY 01",
    )
    assert collect_values(star["fact_caseload"], "county_key") == list(range(2, 13))


def test_restatement_replaces_measures_and_keeps_agency_published(spark, sources, out):
    later_load = {"loaded_at": expr("loaded_at + INTERVAL 1 DAY")}
    corrections = sources._replace(
        eligibility=sources.eligibility.filter("county_name = 'County 01'").withColumns(
            {**later_load, "case_count": lit(7).cast("long")}
        ),
        timeliness=sources.timeliness.withColumns(
            {**later_load, "timely_count": col("disposed_count")}
        ),
    )
    restated_gold = RestatedGold(spark, out)
    restated_gold.refresh(sources)
    with stopped_before_commit("trusted"):
        restated_gold.refresh(corrections)
    assert set(
        collect_values(
            acceptance.read_gold(spark, out).star["fact_caseload"], "case_count"
        )
    ) == {4}

    gold = restated_gold.refresh(corrections)
    assert collect_values(gold.gate.blocked, "agency_id") == [1]
    assert collect_values(gold.star["fact_caseload"], "case_count") == [4] * 10 + [7]
    assert collect_values(gold.star["fact_processing"], "timely_count") == [100] * 20


def test_combined_region_facts_without_county_list_are_reported_without_failing_build(
    spark, sources, out
):
    incomplete_sources = sources._replace(
        counties=sources.counties.filter("agency_id = 1")
    )
    acceptance.build_and_validate_candidate(incomplete_sources, out)
    report_df = spark.read.json(
        get_current_release_path(spark, f"{out}/acceptance_unresolved")
    )
    assert collect_rows(report_df, "agency_id", "region_key", "fact_rows") == [
        (2, 12, 2)
    ]
