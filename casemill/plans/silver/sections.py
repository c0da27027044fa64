"""Parse processing reports, which contain two titled sections stacked on one sheet.

A row's role depends on the rows above it. To avoid sorting each workbook in a single task, the
few marker rows (titles, headers and totals) are aggregated into one layout record per workbook.
Each row is then classified by comparing its position with that layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    flatten,
    isnull,
    lit,
    shiftright,
    transform,
    upper,
    when,
    zeroifnull,
)

from casemill.functions.logic import (
    all_of,
    any_of,
    first_matching_label,
    is_true,
    unpivot_columns,
)
from casemill.functions.text import empty_to_null, strip, remove_chars
from casemill.operators.conversion import COUNT, RATE, convert_columns
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.schemas import WIDE_COUNT
from casemill.vocabulary import (
    APPLICATIONS,
    PROCESSING_TYPES,
    REDETERMINATIONS,
    REPORT_CELL_COLUMNS,
    WORKBOOK_KEY,
    section_title,
)

# The header row that follows the title of each section.
SECTION_HEADER = ("Region", "Disposed", "Timely", "Percent")

# Upper-cased values that identify non-data rows between a header and its total.
PLACEHOLDER_UNITS = ("(BLANK)", "UNKNOWN")
NOTE_PREFIXES = ("NOTE", "DEFINITION")

DETAIL = "DETAIL"
TOTAL = "TOTAL"
OK = "OK"

TEXT_COLUMNS = ("region_code", "disposed_text", "timely_text", "percent_text")
CONVERSIONS = {"disposed_count": COUNT, "timely_count": COUNT, "source_percent": RATE}

# A block has at most 2**16 rows. Since row_idx is an int, a workbook has at most 2**16 blocks.
_BLOCK_BITS = 16


def classify_rows(bronze_df: DataFrame, program: str = "") -> DataFrame:
    """Trim every Bronze row and add its section's `processing_type` and its `role`.

    The role is DETAIL, TOTAL or null. In a workbook with a `layout_fault` it is always null.
    """
    trimmed_df = bronze_df.withColumns(
        {name: strip(name) for name in REPORT_CELL_COLUMNS}
    )
    row_idx = col("row_idx")
    in_section = {
        section: (row_idx > _header(section))
        & ~is_true(row_idx >= _end(section))
        & ~is_true(row_idx > _total(section))
        for section in PROCESSING_TYPES
    }
    role_conditions = {
        TOTAL: any_of(row_idx == _total(section) for section in PROCESSING_TYPES),
        DETAIL: ~_is_filler_row(),
    }
    return (
        spread_join(
            trimmed_df,
            materialize_if_large(_detect_layouts(trimmed_df, program)),
            WORKBOOK_KEY,
            "left",
        )
        .withColumn(
            "processing_type",
            when(col("layout_fault").isNull(), first_matching_label(in_section)),
        )
        .select(
            *WORKBOOK_KEY,
            "row_idx",
            "report_month",
            "reporting_month",
            "layout_fault",
            *(_title_count(section) for section in PROCESSING_TYPES),
            when(
                col("processing_type").isNotNull(),
                first_matching_label(role_conditions),
            ).alias("role"),
            "processing_type",
            *(
                empty_to_null(cell).alias(name)
                for cell, name in zip(REPORT_CELL_COLUMNS, TEXT_COLUMNS)
            ),
        )
    )


def detail_rows(classified_df: DataFrame) -> DataFrame:
    """Return the detail rows for reporting units, with their values still as strings."""
    return classified_df.filter(col("role") == DETAIL).select(
        *WORKBOOK_KEY, "row_idx", "reporting_month", "processing_type", *TEXT_COLUMNS
    )


def cast_report_rows(df: DataFrame) -> DataFrame:
    """Cast the count and rate columns to numeric types, flagging failures in `conversion_error`."""
    converted_df = convert_columns(
        df.withColumnsRenamed(dict(zip(TEXT_COLUMNS[1:], CONVERSIONS))), CONVERSIONS
    )
    return converted_df.withColumn("conversion_error", col("error_columns") != "").drop(
        "error_columns"
    )


def summarize_workbook_structure(classified_df: DataFrame) -> DataFrame:
    """Return each workbook's month and title counts, and a `status` of OK or the first error found."""
    has_no_details = count_if(col("role") == DETAIL) == 0
    return classified_df.groupBy(*WORKBOOK_KEY).agg(
        count_distinct("report_month").alias("month_count"),
        *(
            F.max(_title_count(section)).alias(f"{section.lower()}_titles")
            for section in PROCESSING_TYPES
        ),
        coalesce(
            F.max("layout_fault"),
            first_matching_label({"NO_DETAIL": has_no_details}, otherwise=OK),
        ).alias("status"),
    )


def reconcile_totals(typed_df: DataFrame) -> DataFrame:
    """Reconcile the reported TOTAL with the sum of the detail rows for both sections of each valid workbook.

    `typed_df` holds classified rows converted by `cast_report_rows`. Sums are compared exactly, however large.
    A sum that overflows bigint is returned as null, so that a sheet with extreme values does not fail the job.
    """

    def build_aggregations(section: str) -> dict[str, Column]:
        role = when(col("processing_type") == section, col("role"))
        is_detail = role == DETAIL
        is_total = role == TOTAL
        return {
            "detail_rows": count_if(is_detail),
            "detail_disposed": zeroifnull(
                F.sum(when(is_detail, col("disposed_count").cast(WIDE_COUNT)))
            ),
            "detail_timely": zeroifnull(
                F.sum(when(is_detail, col("timely_count").cast(WIDE_COUNT)))
            ),
            "total_disposed": F.max(when(is_total, col("disposed_count"))),
            "total_timely": F.max(when(is_total, col("timely_count"))),
            "workbook_details": count_if(col("role") == DETAIL),
        }

    differences = {
        "disposed_difference": col("total_disposed") - col("detail_disposed"),
        "timely_difference": col("total_timely") - col("detail_timely"),
    }
    outcome_conditions = {
        "NO_TOTAL": isnull("total_disposed") | isnull("total_timely"),
        "MATCH": all_of(col(name) == 0 for name in differences),
    }
    return (
        typed_df.groupBy(*WORKBOOK_KEY)
        .agg(
            unpivot_columns(
                "processing_type",
                {section: build_aggregations(section) for section in PROCESSING_TYPES},
            )
        )
        .filter(col("workbook_details") > 0)
        .drop("workbook_details")
        .withColumns(differences)
        .withColumn(
            "outcome", first_matching_label(outcome_conditions, otherwise="MISMATCH")
        )
        .withColumns(
            {
                name: col(name).try_cast("long")
                for name in ("detail_disposed", "detail_timely", *differences)
            }
        )
    )


def _detect_layouts(trimmed_df: DataFrame, program: str) -> DataFrame:
    """Return each workbook's month, its `layout_fault`, and each section's header, total and end positions."""

    def null_if_past_end(section: str, position: Column) -> Column:
        return when(~is_true(position >= _end(section)), position)

    title_positions = array(*(_title(section) for section in PROCESSING_TYPES))
    fault_conditions = {
        "MULTIPLE_MONTHS": col("reporting_month") != col("last_month"),
        "DUPLICATE_SECTION": any_of(
            _title_count(section) > 1 for section in PROCESSING_TYPES
        )
        | (_title(APPLICATIONS) == _title(REDETERMINATIONS)),
        "MISSING_SECTION": any_of(
            _title(section).isNull() for section in PROCESSING_TYPES
        ),
        "MISSING_HEADER": any_of(
            _header(section).isNull() for section in PROCESSING_TYPES
        ),
    }
    return (
        _find_section_markers(trimmed_df, program)
        .withColumns(
            {
                f"{s}_end": _first_position_after(title_positions, _title(s))
                for s in PROCESSING_TYPES
            }
        )
        .withColumns(
            {
                f"{s}_header": null_if_past_end(
                    s, _first_position_after("headers", _title(s))
                )
                for s in PROCESSING_TYPES
            }
        )
        .withColumns(
            {
                f"{s}_total": null_if_past_end(
                    s, _first_position_after("totals", _header(s))
                )
                for s in PROCESSING_TYPES
            }
        )
        .withColumn("layout_fault", first_matching_label(fault_conditions))
        .drop("headers", "totals")
    )


def _find_section_markers(trimmed_df: DataFrame, program: str) -> DataFrame:
    """Return each workbook's titles and months, and its candidate header and total positions.

    A sheet may repeat its header any number of times, so positions are pre-aggregated per block of rows.
    Each block keeps only the positions that could be the first after a title, or after such a header:
    at most three headers and four totals.
    """
    row_idx = col("row_idx")
    is_header = all_of(
        col(cell) == text for cell, text in zip(REPORT_CELL_COLUMNS, SECTION_HEADER)
    )
    uppercase_cells = [upper(cell) for cell in REPORT_CELL_COLUMNS]
    title_conditions = {
        s: lit(section_title(s, program)).isin(uppercase_cells)
        for s in PROCESSING_TYPES
    }
    blocks_df = trimmed_df.groupBy(*WORKBOOK_KEY, shiftright(row_idx, _BLOCK_BITS)).agg(
        F.min("report_month").alias("reporting_month"),
        F.max("report_month").alias("last_month"),
        *(
            count_if(is_title).alias(f"{s}_title_count")
            for s, is_title in title_conditions.items()
        ),
        *(
            F.min(when(is_title, row_idx)).alias(f"{s}_title")
            for s, is_title in title_conditions.items()
        ),
        collect_list(when(is_header, row_idx)).alias("headers"),
        collect_list(when(upper("c0") == TOTAL, row_idx)).alias("totals"),
    )
    header_positions = array(
        array_min("headers"),
        *(_first_position_after("headers", _title(s)) for s in PROCESSING_TYPES),
    )
    total_positions = array_append(
        transform(header_positions, lambda pos: _first_position_after("totals", pos)),
        array_min("totals"),
    )
    candidates_df = blocks_df.withColumns(
        {"headers": header_positions, "totals": total_positions}
    )
    return candidates_df.groupBy(*WORKBOOK_KEY).agg(
        F.min("reporting_month").alias("reporting_month"),
        F.max("last_month").alias("last_month"),
        *(F.sum(_title_count(s)).alias(f"{s}_title_count") for s in PROCESSING_TYPES),
        *(F.min(_title(s)).alias(f"{s}_title") for s in PROCESSING_TYPES),
        flatten(collect_list("headers")).alias("headers"),
        flatten(collect_list("totals")).alias("totals"),
    )


def _is_filler_row() -> Column:
    unit = upper("c0")
    is_note = any_of(
        cell.startswith(prefix)
        for cell in (unit, upper("c1"))
        for prefix in NOTE_PREFIXES
    )
    return (
        unit.isin("", SECTION_HEADER[0].upper())
        | remove_chars(unit, " ").isin(*PLACEHOLDER_UNITS)
        | is_note
    )


def _first_position_after(positions: Column | str, start: Column) -> Column:
    return array_min(F.filter(positions, lambda position: position > start))


def _title_count(section: str) -> Column:
    return col(f"{section}_title_count")


def _title(section: str) -> Column:
    return col(f"{section}_title")


def _header(section: str) -> Column:
    return col(f"{section}_header")


def _total(section: str) -> Column:
    return col(f"{section}_total")


def _end(section: str) -> Column:
    return col(f"{section}_end")
