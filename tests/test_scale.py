"""Tests for query plan properties that affect performance on large inputs."""

import re
from collections import Counter
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from casemill.operators import joins, spelling
from casemill.operators.joins import join_on, spread_join
from casemill.operators.ordering import SLICE_COLUMN, add_row_numbers, add_group_slices
from casemill.plans.monitoring import jobs as monitoring
from casemill.plans.reports import jobs as reports
from casemill.plans.semantic import serving
from casemill.plans.semantic.views import caseload_view
from casemill.plans.silver import jobs as silver
from casemill.session import configured
from casemill.sources import store
from tests.support import LARGE_DATA_CONF, get_final_plan, make_df, collect_rows

ROW_COUNT = 60_000


@pytest.fixture
def many_partitions(spark):
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a skewed DataFrame in which a third of the rows are duplicates with key 0."""
    key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    return spark.range(ROW_COUNT, numPartitions=24).select(key.alias("key"))


def largest_partition_share(df, partition_col):
    sizes = Counter(value for (value,) in df.select(partition_col).collect())
    assert sizes.total() == ROW_COUNT
    return max(sizes.values()) / ROW_COUNT


def test_salted_join_distributes_hot_key_on_either_side(spark, skewed):
    keys_df = spark.range(ROW_COUNT).toDF("key")
    partition_id = spark_partition_id()
    assert (
        largest_partition_share(join_on(skewed, keys_df, ["key"]), partition_id) > 1 / 3
    )
    assert (
        largest_partition_share(
            spread_join(skewed, keys_df, ["key"], "left"), partition_id
        )
        < 0.15
    )
    assert (
        largest_partition_share(spread_join(keys_df, skewed, ["key"]), partition_id)
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_partitions, how):
    rng = Random(8)

    def make_join_input(schema, keys, count):
        return make_df(
            spark, schema, [(rng.choice(keys), i) for i in range(count)]
        ).repartition(5)

    left_df = make_join_input(
        "key long, a int", [None, None, 1, 1, 1, 2, 2, *range(20)], 300
    )
    right_df = make_join_input("key int, b int", [None, 1, 1, 3, 3, *range(10, 30)], 60)
    for null_safe in (False, True):
        join_args = (left_df, right_df, ["key"], how, null_safe)
        assert collect_rows(spread_join(*join_args)) == collect_rows(
            join_on(*join_args)
        )


def test_row_numbering_distributes_skewed_groups_and_duplicate_rows(skewed):
    assert (
        largest_partition_share(
            add_row_numbers(skewed, ["key"], "number"), input_file_name()
        )
        < 0.15
    )
    ordered_df = skewed.withColumn("position", monotonically_increasing_id())
    assert (
        largest_partition_share(
            add_group_slices(ordered_df, ["key"], ["position"]), SLICE_COLUMN
        )
        < 0.15
    )


def test_county_reference_is_broadcast_only_when_small(spark, small_data):
    assert "BroadcastHashJoin" in get_final_plan(
        reports.age_group_distribution(spark, small_data)
    )
    with configured(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in get_final_plan(
            reports.age_group_distribution(spark, small_data)
        )


def test_top_counties_applies_partial_limit_before_shuffle(spark, small_data):
    assert "15, Partial" in get_final_plan(
        reports.top_counties_by_cases(spark, small_data)
    )


def test_scans_prune_columns_and_push_down_month_filter(spark, small_data):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            monitoring.caseload_volume_anomaly(spark, small_data, "2024-12", "2024-12")
        )
    assert "PushedFilters: [In(report_month, [2024-09,2024-10,2024-11,2024-12])" in plan
    assert (
        "ReadSchema: struct<agency_id:bigint,case_count:bigint,report_month:string>"
        in plan
    )


@pytest.fixture
def hot_data(spark, small_data, tmp_path, many_partitions):
    """Write the sample tables with skew: a third of each staged table consists of duplicates of one row."""
    for name in (
        "eligibility_staged",
        "timeliness_staged",
        "county_reference",
        "eligibility_bronze",
        "name_corrections",
    ):
        table = pq.read_table(f"{small_data}/{name}.parquet")
        candidates = (
            table.filter(pc.field("region_code") == "01")
            if name == "timeliness_staged"
            else table
        )
        duplicates = candidates.take(
            pa.repeat(0, len(table) // 2 if name.endswith("staged") else 0)
        )
        pq.write_table(
            pa.concat_tables([table, duplicates]), tmp_path / f"{name}.parquet"
        )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield str(tmp_path)


def test_filters_are_pushed_down_through_salted_join(spark, hot_data):
    month_filter_plan = get_final_plan(
        serving.caseload(spark, hot_data).filter("reporting_month = '2024-03'")
    )
    assert (
        "_first_salt" in month_filter_plan
        and "EqualTo(report_month,2024-03)" in month_filter_plan
    )
    type_filter_plan = get_final_plan(reports.applications_annual_kpi(spark, hot_data))
    assert (
        "_first_salt" in type_filter_plan
        and "EqualTo(processing_type,Applications)" in type_filter_plan
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.research_dataset_export,
        reports.county_growth_ranking,
        reports.dashboard_extract_refresh,
        silver.silver_eligibility_publish,
    ],
    ids=lambda job: job.__name__,
)
def test_hot_key_sampling_does_not_recompute_joins(spark, hot_data, job):
    with patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy:
        job(spark, hot_data)
    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan().toString()
        for call in hot_keys_spy.call_args_list
    ]
    assert plans and not any("Join" in plan for plan in plans)


@pytest.mark.parametrize(
    "job",
    [reports.top_counties_by_cases, reports.county_growth_ranking],
    ids=lambda job: job.__name__,
)
def test_county_rankings_join_fact_table_once(spark, hot_data, job):
    with patch.object(store, "write_parquet", wraps=store.write_parquet) as write_spy:
        computed_dfs = [
            job(spark, hot_data),
            *(call.args[0] for call in write_spy.call_args_list),
        ]
    assert (
        sum(
            any("eligibility_staged" in file for file in df.inputFiles())
            for df in computed_dfs
        )
        == 1
    )


def test_fuzzy_matching_avoids_quadratic_join_on_common_prefix(spark, many_partitions):
    names_df = spark.range(4000).selectExpr(
        "id % 2 = 0 AS listed",
        "1 AS scope",
        "format_string('NORTH VALLEY DISTRICT %06d', id) AS name",
    )
    joined_dfs = []
    with patch.object(
        spelling,
        "spread_join",
        lambda *args: joined_dfs.append(spread_join(*args)) or joined_dfs[-1],
    ):
        matches_df = spelling.find_nearest_spelling(
            names_df.filter("NOT listed"), names_df.filter("listed"), ["scope"], "name"
        )
    assert collect_rows(matches_df.groupBy("edit_distance").count()) == [(1, 2000)]
    for df in joined_dfs:
        partition_sizes = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) < 60 * 2000
            and max(partition_sizes, default=0) < 10 * 2000
        )


def test_period_filter_on_trusted_gold_uses_dynamic_partition_pruning(spark, gold):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(caseload_view(gold.star).filter("quarter = 'Q1'"))
    assert re.search(
        r"PartitionFilters: \[[^]]*dynamicpruningexpression\(month_key", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        silver.timeliness_typed_rows,
        silver.state_total_reconciliation,
        monitoring.freshness_sla,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_windows_cross_joins_single_partitions_and_python_udfs(
    spark, small_data, job
):
    plan = get_final_plan(job(spark, small_data))
    for operator in ("Window", "Cartesian", "NestedLoop", "SinglePartition", "Python"):
        assert operator not in plan
