"""Clean caseload sheets: filter out non-county rows, standardize text and convert types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from casemill.functions import numbers
from casemill.functions.logic import (
    all_of,
    first_matching_label,
    is_true,
    evaluate_once,
    unpivot_columns,
)
from casemill.functions.months import month_number_in_hyphenated
from casemill.functions.ratios import money_total
from casemill.functions.text import label_key, strip, title_case, remove_chars
from casemill.operators.conversion import AMOUNT, AVERAGE, COUNT
from casemill.operators.joins import spread_join
from casemill.operators.ordering import top_n_per_group
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import flag_listed_counties
from casemill.schemas import MONEY_TOTAL
from casemill.vocabulary import (
    CASELOAD_COUNTS,
    NON_GEOGRAPHIC_NAMES,
    OFFICE_NAMES,
    REQUIRED_MEASURES,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    WORKBOOK_KEY,
)

CONVERSIONS = {
    **dict.fromkeys(CASELOAD_COUNTS, COUNT),
    "total_payments": AMOUNT,
    "avg_payment_per_case": AVERAGE,
}

CURRENCY_COLUMNS = ("total_payments", "avg_payment_per_case")

# Duplicate headers appear within this many rows of the top of a sheet.
HEADER_SEARCH_ROWS = 10


def is_empty_row() -> Column:
    return all_of(isnull(column) for column in SHEET_COLUMNS)


def is_non_geographic() -> Column:
    return is_true(label_key("county_name").isin(*NON_GEOGRAPHIC_NAMES))


def county_rows(bronze: DataFrame) -> DataFrame:
    """Drop empty, office and total rows. Rows missing only a county name are kept for validation to flag."""
    return bronze.filter(~is_empty_row() & ~is_non_geographic())


def removal_counts() -> list[Column]:
    """Return aggregate expressions that count what `county_rows` removes from a group of Bronze rows."""
    empty_count = count_if(is_empty_row())
    non_geographic_count = count_if(is_non_geographic())
    return [
        count("*").alias("input_rows"),
        empty_count.alias("empty_rows"),
        sum((count(column) == 0).cast("int") for column in SHEET_COLUMNS).alias(
            "empty_columns"
        ),
        non_geographic_count.alias("non_geographic_rows"),
        (count("*") - empty_count - non_geographic_count).alias("output_rows"),
    ]


def summarize_structure(bronze: DataFrame) -> DataFrame:
    """Count the rows removed by cleaning and the duplicate headers near the top of each workbook."""
    is_header = all_of(
        strip(column) == header for header, column in SHEET_HEADERS.items()
    )
    retained_rows = county_rows(bronze).select(
        *WORKBOOK_KEY, "row_idx", is_header.alias("is_header")
    )
    header_counts = (
        top_n_per_group(
            retained_rows, WORKBOOK_KEY, ["row_idx"], HEADER_SEARCH_ROWS, "position"
        )
        .groupBy(*WORKBOOK_KEY)
        .agg(count_if("is_header").alias("repeated_header_rows"))
    )
    return (
        bronze.groupBy(*WORKBOOK_KEY)
        .agg(*removal_counts())
        .join(header_counts, list(WORKBOOK_KEY), "left")
        .fillna(0, "repeated_header_rows")
        .withColumn(
            "status",
            first_matching_label({"EMPTY": col("output_rows") == 0}, otherwise="OK"),
        )
    )


def standardize(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Trim text, strip currency symbols and correct county names, without adding or removing rows."""
    cleaned_cols = {
        column: strip(column) for column in ("report_month", *SHEET_COLUMNS)
    }
    cleaned_cols.update(
        {
            column: remove_chars(cleaned_cols[column], AMOUNT.noise)
            for column in CURRENCY_COLUMNS
        }
    )
    return correct_names(df.withColumns(cleaned_cols), corrections)


def correct_names(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Title-case `county_name`, then apply the agency's case and defect corrections once each, in that order."""
    title_cased = df.withColumn("county_name", title_case("county_name"))
    return (
        spread_join(
            title_cased,
            materialize_if_large(_compose_corrections(corrections)),
            ["agency_id", "county_name"],
            "left",
        )
        .withColumn("county_name", coalesce("to_name", "county_name"))
        .drop("to_name")
    )


def _compose_corrections(corrections: DataFrame) -> DataFrame:
    """Combine case and defect corrections into one `county_name` to `to_name` lookup, so one join applies both."""
    # Restore internal capitalization first, so defect corrections can be keyed on the properly cased name.
    case_corrected_name = coalesce(
        F.max(when(col("kind") == "case", col("to_name"))), "county_name"
    )
    grouped_by_name = corrections.withColumnRenamed("from_name", "county_name").groupBy(
        "agency_id", "county_name"
    )
    return (
        grouped_by_name.agg(case_corrected_name.alias("from_name"))
        .join(
            corrections.filter(col("kind") == "defect"),
            ["agency_id", "from_name"],
            "left",
        )
        .select(
            "agency_id",
            "county_name",
            coalesce("to_name", "from_name").alias("to_name"),
        )
    )


def reconcile_state_totals(bronze: DataFrame) -> DataFrame:
    """Compare the reported State Total with the sum of the rows above it, per workbook and required measure."""
    control_rows = (
        bronze.filter(label_key("county_name").startswith("STATE TOTAL"))
        .groupBy(*WORKBOOK_KEY)
        .agg(F.min("row_idx").alias("control_row"))
    )
    parsed_rows = bronze.select(
        *WORKBOOK_KEY,
        "row_idx",
        label_key("county_name").isin(*OFFICE_NAMES).alias("is_office"),
        *(try_parse_amount(name).alias(name) for name in REQUIRED_MEASURES),
    )
    role_conditions = {
        "control": col("row_idx") == col("control_row"),
        "footer": col("row_idx") > col("control_row"),
        "office": col("is_office"),
    }

    def sum_for_role(role: str, measure: str) -> Column:
        return money_total(when(col("role") == role, col(measure)))

    sums_by_measure = {
        measure: {
            "county_sum": zeroifnull(sum_for_role("county", measure)),
            "office_sum": zeroifnull(sum_for_role("office", measure)),
            "control_value": sum_for_role("control", measure),
        }
        for measure in REQUIRED_MEASURES
    }
    difference = col("control_value") - col("county_sum") - col("office_sum")
    outcome_conditions = {
        "NO_TOTAL": col("difference").isNull(),
        "MATCH": col("difference") == 0,
    }
    return (
        spread_join(
            parsed_rows, materialize_if_large(control_rows), WORKBOOK_KEY, "left"
        )
        .withColumn("role", first_matching_label(role_conditions, otherwise="county"))
        .groupBy(*WORKBOOK_KEY)
        .agg(unpivot_columns("measure", sums_by_measure))
        .withColumn("difference", difference.cast(MONEY_TOTAL))
        .withColumn(
            "outcome", first_matching_label(outcome_conditions, otherwise="MISMATCH")
        )
    )


def try_parse_count(cell: Column | str) -> Column:
    """Parse a count, or return null if invalid. Rounds because a sheet may store 15.154 but display 15."""
    return evaluate_once(
        strip(cell), lambda text: numbers.round_half_even(text, 0)
    ).try_cast("long")


def try_parse_amount(cell: Column | str) -> Column:
    """Parse a monetary amount to cent precision, or return null if invalid."""
    return evaluate_once(strip(remove_chars(cell, AMOUNT.noise)), numbers.money)


def clean_leniently(bronze: DataFrame, counties: DataFrame) -> DataFrame:
    """Parse the required measures for listed counties. Invalid values become null instead of failing."""
    return (
        flag_listed_counties(bronze, counties)
        .filter("is_listed")
        .select(
            *WORKBOOK_KEY,
            "row_idx",
            month_number_in_hyphenated("source_file").alias("month_number"),
            try_parse_count("case_count").alias("case_count"),
            try_parse_count("eligible_individual_count").alias(
                "eligible_individual_count"
            ),
            try_parse_amount("total_payments").alias("total_payments"),
        )
    )
