"""Caseload reports: enrollment and payments by month, county and age band."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    isnotnull,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from casemill.functions.logic import first_matching_label, unpivot_columns
from casemill.functions.months import (
    is_valid_month,
    from_month_index,
    to_month_index,
    extract_month_number,
    months_of_year,
)
from casemill.functions.ratios import safe_divide
from casemill.operators.grouping import partition_small_groups
from casemill.operators.joins import spread_join
from casemill.operators.ordering import row_number_per_group, top_n_per_group
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import COUNTY, listed_names, filter_named_counties
from casemill.plans.semantic import metrics
from casemill.vocabulary import AGE_BANDS, AGENCY_MONTH_KEY

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_monthly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate enrollment and payments by month. A `row_count` above `county_count` indicates duplicates."""
    totals = metrics.evaluate_metrics(
        facts,
        AGENCY_MONTH_KEY,
        row_count=metrics.fact_count(),
        county_count=metrics.distinct_count("county_fips"),
        total_cases=metrics.total("case_count"),
        total_individuals=metrics.total("eligible_individual_count"),
        total_payments=metrics.total("total_payments"),
        avg_payment_per_case=metrics.ratio("avg_payment_per_case"),
    )
    return _rename_to_report_month(totals)


def get_top_counties(facts: DataFrame, n: int) -> DataFrame:
    """Return the top `n` counties by cases per agency and month, with their share of the agency total."""

    def aggregate_by_county(df: DataFrame) -> DataFrame:
        return df.groupBy(*AGENCY_MONTH_KEY, "county_fips").agg(
            F.min("county_name").alias("county_name"),
            F.sum("case_count").alias("total_cases"),
        )

    def select_top_n(county_totals: DataFrame) -> DataFrame:
        return top_n_per_group(
            county_totals,
            AGENCY_MONTH_KEY,
            [desc("total_cases"), "county_fips"],
            n,
            "case_rank",
        )

    required_columns = [*AGENCY_MONTH_KEY, "county_fips", "case_count"]
    valid_facts = materialize_if_large(
        facts.select(*required_columns, "county_name").dropna(subset=required_columns)
    )
    small_agency_facts, large_agency_facts = partition_small_groups(
        valid_facts, "agency_id"
    )

    # A small agency fits in one partition, so its county sums, monthly totals and ranks share a single shuffle.
    all_cases = F.sum("total_cases").over(Window.partitionBy(*AGENCY_MONTH_KEY))
    small_agency_top = select_top_n(
        aggregate_by_county(small_agency_facts).withColumn("all_cases", all_cases)
    )

    # A large agency stays distributed across partitions, and is pre-aggregated and pruned before each shuffle.
    large_agency_totals = large_agency_facts.groupBy(*AGENCY_MONTH_KEY).agg(
        F.sum("case_count").alias("all_cases")
    )
    large_agency_top = select_top_n(aggregate_by_county(large_agency_facts)).join(
        large_agency_totals, list(AGENCY_MONTH_KEY)
    )

    return _rename_to_report_month(
        small_agency_top.unionByName(large_agency_top).select(
            *AGENCY_MONTH_KEY,
            "case_rank",
            "county_fips",
            "county_name",
            "total_cases",
            safe_divide(col("total_cases"), col("all_cases")).alias("case_share"),
        )
    )


def compute_age_distribution(facts: DataFrame) -> DataFrame:
    """Return the monthly count of individuals per age band, and each band's share of the five-band total."""
    band_totals = metrics.evaluate_metrics(
        facts,
        AGENCY_MONTH_KEY,
        **{name: metrics.total(name) for name in AGE_BANDS.values()},
    )
    total_individuals = sum(zeroifnull(name) for name in AGE_BANDS.values())
    shares = {
        band: {
            "individuals": col(name),
            "band_share": safe_divide(col(name), total_individuals),
        }
        for band, name in AGE_BANDS.items()
    }
    return _rename_to_report_month(
        band_totals.select(*AGENCY_MONTH_KEY, unpivot_columns("age_band", shares))
    )


def rank_counties_by_growth(facts: DataFrame, lookback_months: int) -> DataFrame:
    """Rank counties by caseload growth over the `lookback_months` ending at their agency's latest month."""
    if lookback_months < 1:
        raise ValueError("Growth is measured over at least one month")
    month_index = to_month_index("reporting_month")
    monthly_cases = materialize_if_large(
        facts.groupBy(*AGENCY_MONTH_KEY, "county_fips").agg(
            F.sum("case_count").alias("case_count")
        )
    )
    latest_months = monthly_cases.groupBy("agency_id").agg(
        F.max(month_index).alias("end_index")
    )
    lag = col("end_index") - month_index
    start_cases = col("start_cases")
    end_cases = col("end_cases")
    growth = (
        spread_join(
            monthly_cases.filter(isnotnull("county_fips")),
            materialize_if_large(latest_months),
            ["agency_id"],
        )
        .filter(lag.isin(0, lookback_months))
        .groupBy("agency_id", "county_fips", "end_index")
        .agg(
            F.sum(when(lag == lookback_months, col("case_count"))).alias("start_cases"),
            F.sum(when(lag == 0, col("case_count"))).alias("end_cases"),
        )
        .filter((start_cases > 0) & end_cases.isNotNull())
        .select(
            "agency_id",
            "county_fips",
            from_month_index(col("end_index")).alias("end_month"),
            start_cases,
            end_cases,
            safe_divide(end_cases - start_cases, start_cases).alias("growth_rate"),
        )
    )
    return row_number_per_group(
        growth, ["agency_id"], [desc("growth_rate"), "county_fips"], "growth_rank"
    )


def find_coverage_gaps(
    eligibility: DataFrame, counties: DataFrame, year: int
) -> DataFrame:
    """Return reference counties that reported zero cases in any month of `year`, or no cases all year."""
    cases = col("case_count")

    def count_months_where(condition: Column) -> Column:
        # A bitmask with one bit per month counts distinct months without a distinct aggregation.
        month_bit = call_function(
            "shiftleft", lit(1), extract_month_number("report_month")
        )
        return bit_count(bit_or(when(condition, month_bit)))

    month_counts = (
        filter_named_counties(
            eligibility.filter(col("report_month").isin(months_of_year(year)))
        )
        .groupBy(*COUNTY)
        .agg(
            count_months_where(lit(True)).alias("with_row"),
            count_months_where(cases.isNotNull()).alias("with_count"),
            count_months_where(cases != 0).alias("with_cases"),
        )
    )
    zero_months = col("zero_months")
    covered_months = col("covered_months")
    return (
        listed_names(counties)
        .join(month_counts, list(COUNTY), "left")
        .fillna(0)
        .select(
            *COUNTY,
            (col("with_count") - col("with_cases")).alias("zero_months"),
            (col("with_row") - col("with_count")).alias("null_months"),
            (12 - col("with_row")).alias("missing_months"),
            col("with_cases").alias("covered_months"),
        )
        .filter((zero_months > 0) | (covered_months == 0))
        .withColumn(
            "coverage",
            first_matching_label(
                {"PARTIAL": covered_months > 0, "NONE": zero_months > 0},
                otherwise="NO_DATA",
            ),
        )
    )


def compute_payment_quantiles(eligibility: DataFrame) -> DataFrame:
    """Compute the monthly min, max and approximate quantiles of payment per case over the staged rows."""
    payment_per_case = metrics.row_ratio("avg_payment_per_case")
    quantiles = percentile_approx(
        payment_per_case, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        eligibility.filter(
            is_valid_month("report_month")
            & (col("case_count") > 0)
            & isnotnull("total_payments")
        )
        .groupBy("report_month")
        .agg(
            count("*").alias("row_count"),
            F.min(payment_per_case).alias("min_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(payment_per_case).alias("max_value"),
        )
    )


def _rename_to_report_month(report: DataFrame) -> DataFrame:
    """Rename `reporting_month` to `report_month` to match the source spreadsheets."""
    return report.withColumnRenamed("reporting_month", "report_month")
