"""Tests for ranking counties on large inputs: shuffle behavior and consistent handling of edge cases."""

from collections import Counter
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from casemill.operators.grouping import partition_small_groups
from casemill.plans.reports.caseload import get_top_counties
from casemill.session import configured
from casemill.sources import store
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_rows,
    count_shuffles,
)

FACTS_SCHEMA = "agency_id long, reporting_month string, county_fips string, county_name string, case_count long"
SMALL_AGENCY_ROWS = [
    (agency, "2024-01", code, "Ash", 1)
    for agency in range(1, 201)
    for code in ("001", "002")
]
LARGE_AGENCY_ROWS = [(0, "2024-01", f"{code:03d}", "Elm", code) for code in range(100)]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


def test_small_agency_facts_are_shuffled_once(spark):
    with patch.object(store, "write_parquet", wraps=store.write_parquet) as write_spy:
        ranked_df = get_top_counties(
            make_df(spark, FACTS_SCHEMA, SMALL_AGENCY_ROWS), 15
        )
    computed_dfs = [ranked_df, *(call.args[0] for call in write_spy.call_args_list)]
    assert sum(count_shuffles(get_final_plan(df)) for df in computed_dfs) == 1


def test_large_agency_uses_partial_group_limit_instead_of_single_partition(spark):
    facts_df = make_df(
        spark,
        FACTS_SCHEMA,
        [*SMALL_AGENCY_ROWS, *LARGE_AGENCY_ROWS, (None, "2024-01", "001", "Ash", 1)],
    )
    small_groups_df, remaining_df = partition_small_groups(facts_df, "agency_id")
    assert collect_rows(remaining_df.groupBy("agency_id").count()) == [
        (0, 100),
        (None, 1),
    ]
    assert collect_rows(small_groups_df) == SMALL_AGENCY_ROWS
    assert (
        len(set(collect_rows(small_groups_df, "agency_id", spark_partition_id())))
        == 200
    )
    assert "15, Partial" in get_final_plan(get_top_counties(facts_df, 15))


@pytest.mark.parametrize("count", [2, 5000])
@pytest.mark.parametrize("size", [0, 3000])
def test_ranking_handles_nulls_duplicates_ties_and_shared_codes_at_any_agency_size(
    spark, size, count
):
    rng = Random(4)
    column_choices = (
        [None, *[0] * 50, *range(200)],
        [None, "2024-01", "2024-01", "2024-02"],
        [None, "", "10", "9", "002"],
        [None, "Ash", "ash", "Élm"],
        [None, -1, 0, 1, 1, 2],
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(size)]
    rows += rows[:500]
    cases_by_group, names_by_county = {}, {}
    for agency, month, code, name, case_count in rows:
        if None not in (agency, month, code, case_count):
            cases_by_group.setdefault((agency, month), Counter())[code] += case_count
            names_by_county.setdefault((agency, month, code), set()).add(name)
    expected = []
    for group, county_cases in cases_by_group.items():
        for rank, code in enumerate(
            sorted(county_cases, key=lambda code: (-county_cases[code], code))[:count],
            1,
        ):
            name = min(names_by_county[(*group, code)] - {None}, default=None)
            share = (
                county_cases[code] / county_cases.total()
                if county_cases.total()
                else None
            )
            expected.append((*group, rank, code, name, county_cases[code], share))
    assert_same_rows(
        collect_rows(get_top_counties(make_df(spark, FACTS_SCHEMA, rows), count)),
        expected,
    )
