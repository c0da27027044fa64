"""Data quality rules for both datasets, with validation reporting and quarantine of invalid rows."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, lit, nanvl, upper, when
from pyspark.sql.types import StructType

from casemill.functions.logic import any_of, is_true
from casemill.functions.months import is_valid_month
from casemill.functions.ratios import safe_divide
from casemill.functions.text import strip
from casemill.operators.rules import (
    PROFILE,
    WARNING,
    UniquenessRule,
    RowRule,
    Rule,
    evaluate_rules,
    add_failed_rules,
    add_status_summary,
)
from casemill.plans.counties import flag_listed_counties
from casemill.schemas import ELIGIBILITY_STAGED, TIMELINESS_STAGED
from casemill.sources.store import new_release
from casemill.vocabulary import (
    ELIGIBILITY,
    OFFICE_UNITS,
    PROCESSING_MEASURES,
    PROCESSING_TYPES,
    REQUIRED_MEASURES,
    TIMELINESS,
)

# Maximum rounding error of a percentage reported to two decimal places, as a fraction.
PERCENT_TOLERANCE = 0.00005

# The only reporting unit allowed to have null counts.
UNIT_WITHOUT_FIGURES = "MEPD"

REPORT_GRAIN = ("reporting_month", "processing_type", "region_code")
TOTAL_RECONCILIATION = "TOTAL_RECONCILIATION"

_PROCESSING_COLUMNS = {"processing_type", "region_code", *PROCESSING_MEASURES}


class Validation(NamedTuple):
    """A rule set and the DataFrame to validate, which has every column the rules reference."""

    rows: DataFrame
    rules: list[Rule]

    def summary(self) -> DataFrame:
        """Return each agency's `row_count`, per-rule results in `rules`, result counts and overall status."""
        return add_status_summary(evaluate_rules(self.rows, self.rules, ["agency_id"]))


def detect_dataset(columns: Collection[str]) -> str:
    """Infer whether the columns belong to a processing or a caseload table, even if some are missing."""
    matched_columns = _PROCESSING_COLUMNS.intersection(columns)
    return (
        TIMELINESS
        if len(matched_columns) >= 2
        and matched_columns & {"processing_type", "disposed_count"}
        else ELIGIBILITY
    )


def build_validation(df: DataFrame, counties_df: DataFrame | None = None) -> Validation:
    """Pair a typed DataFrame with the rule set for its columns. Caseload data requires `counties_df`."""
    if detect_dataset(df.columns) == TIMELINESS:
        return Validation(
            _add_missing_columns(df, TIMELINESS_STAGED), processing_rules(df.columns)
        )
    if counties_df is None:
        raise ValueError(
            "Caseload rows are validated against the county list, but none was given"
        )
    return Validation(
        flag_listed_counties(_add_missing_columns(df, ELIGIBILITY_STAGED), counties_df),
        caseload_rules(df.columns),
    )


def caseload_rules(columns: Collection[str]) -> list[Rule]:
    """Build the five caseload rules for a table with the given columns. All of them are blocking."""
    all_measures_missing = lit(set(REQUIRED_MEASURES).isdisjoint(columns))
    return [
        RowRule("COUNTY_NAME_REQUIRED", isnull("county_name")),
        RowRule("REPORT_MONTH_REQUIRED", ~is_true(is_valid_month("report_month"))),
        RowRule(
            "REQUIRED_NUMERIC_FIELDS",
            any_of(isnull(name) for name in REQUIRED_MEASURES),
        ),
        RowRule(
            "NON_NEGATIVE_VALUES",
            all_measures_missing | any_of(col(name) < 0 for name in REQUIRED_MEASURES),
        ),
        RowRule("VALID_REPORTING_ENTITY", ~col("is_listed")),
    ]


def processing_rules(columns: Collection[str]) -> list[Rule]:
    """Build the ten processing rules for a table with the given columns.

    Month and source file are lineage columns that may be added later, so they are null-checked only if present.
    Typed rows exclude the reported totals, so TOTAL_RECONCILIATION is a placeholder until publishing from Bronze.
    """
    disposed = col("disposed_count")
    timely = col("timely_count")
    region = strip("region_code")
    percent = nanvl(col("source_percent"), lit(None))
    key_columns = [
        "processing_type",
        "region_code",
        *sorted({"reporting_month", "source_file"}.intersection(columns)),
    ]
    is_incomplete = (
        lit(not _PROCESSING_COLUMNS.issubset(columns))
        | any_of(isnull(name) for name in key_columns)
        | (
            (disposed.isNull() | timely.isNull())
            & (upper("region_code") != UNIT_WITHOUT_FIGURES)
        )
    )
    has_percent_mismatch = (disposed > 0) & (
        F.abs(safe_divide(timely, disposed) - percent) > PERCENT_TOLERANCE
    )
    return [
        RowRule("REQUIRED_FIELDS", is_incomplete),
        RowRule("SOURCE_PERCENT_WARNING", percent.isNull(), WARNING),
        RowRule("NON_NEGATIVE_COUNTS", (disposed < 0) | (timely < 0)),
        RowRule("COUNT_RELATIONSHIP", timely > disposed),
        RowRule("ZERO_DENOMINATOR", (disposed == 0) & (timely > 0)),
        RowRule(
            "PROCESSING_TYPE",
            ~is_true(strip("processing_type").isin(*PROCESSING_TYPES)),
        ),
        RowRule(
            "REGION_WARNING",
            region.isin(*OFFICE_UNITS, "UNKNOWN"),
            WARNING,
            fallback=~region.rlike(r"\A[0-9]{2}(?:/[0-9]{2})?\z"),
        ),
        (
            RowRule("PERCENT_RECONCILIATION", has_percent_mismatch)
            if "source_percent" in columns
            else RowRule("PERCENT_RECONCILIATION", lit(True), WARNING)
        ),
        (
            UniquenessRule("GRAIN_UNIQUENESS", REPORT_GRAIN)
            if set(REPORT_GRAIN).issubset(columns)
            else RowRule("GRAIN_UNIQUENESS", lit(False), PROFILE)
        ),
        RowRule(TOTAL_RECONCILIATION, lit(False), PROFILE),
    ]


def explode_rule_results(summary_df: DataFrame) -> DataFrame:
    """Explode a summary or persisted report into one row per agency and rule."""
    return summary_df.select("agency_id", inline("rules")).drop("message")


def quarantine(
    df: DataFrame, path: str, counties_df: DataFrame | None = None
) -> DataFrame:
    """Write a release partitioned into `outcome=quarantined` and `outcome=passed`, and return the quarantined rows.

    All input columns are preserved, and `failed_rules` lists the blocking rules that each row violates.
    """
    spark, (prepared_df, rules) = df.sparkSession, build_validation(df, counties_df)
    flagged_df = add_failed_rules(prepared_df, rules, ["agency_id"]).select(
        *df.columns, "failed_rules"
    )
    output_df = flagged_df.withColumn(
        "outcome", when(col("failed_rules") == "", "passed").otherwise("quarantined")
    )
    with new_release(spark, path) as release_dir:
        output_df.write.parquet(release_dir, partitionBy="outcome")
    return (
        spark.read.schema(output_df.schema)
        .parquet(release_dir)
        .filter(col("outcome") == "quarantined")
        .drop("outcome")
    )


def _add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add missing columns as typed nulls, so that a rule requiring one fails on every row."""
    missing_fields = (field for field in schema if field.name not in df.columns)
    return df.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields)
    )
