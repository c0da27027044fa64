"""Pre-ingestion checks on landed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_min,
    col,
    concat,
    count,
    get,
    ifnull,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    unhex,
    upper,
    when,
    zeroifnull,
)

from casemill.functions import csv_text
from casemill.functions.logic import any_of, first_matching_label, map_lookup
from casemill.functions.months import (
    is_valid_month,
    month_in_file_name,
    extract_month_from_title,
)
from casemill.functions.text import strip
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.bronze.sheets import HEADER_ROW, NO_MONTH, normalize_header_cells
from casemill.sources.landing import CSV, is_lock_file
from casemill.sources.store import materialize
from casemill.vocabulary import COUNTY_LIST, SHEET_HEADERS, TIMELINESS

# A processing report contains at least one marker and at least three of the four header words.
REPORT_MARKERS = ("TIMELINESS", "APPLICATIONS", "REDETERMINATIONS")
HEADER_WORDS = ("REGION", "DISPOSED", "TIMELY", "PERCENT")
MIN_HEADER_WORDS = 3

# A record with this label in its first cell has a month in its second cell.
PERIOD_LABEL = "Period"


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's month, size and status. For duplicates, `copy_of` is the first file with the same content."""
    status = first_matching_label(
        {
            "LOCK_FILE": is_lock_file(),
            "OTHER_EXTENSION": ~col("file_name").endswith(CSV),
            "EMPTY": col("size_bytes") == 0,
            NO_MONTH: col("report_month").isNull() & (col("dataset") != COUNTY_LIST),
        },
        otherwise="READY",
    )
    # Materialize so the content is read once. Only its digest is retained and shuffled.
    inventory = materialize(
        files.select("file_id", "agency_id", "dataset", "file_name", "content")
        .withColumn("report_month", month_in_file_name("file_name"))
        .withColumn("size_bytes", zeroifnull(octet_length("content")).cast("long"))
        .withColumn("status", status)
        .withColumn(
            "digest", when(col("status") == "READY", unhex(sha2("content", 256)))
        )
        .drop("content")
    )
    content_key = ["digest", "agency_id", "dataset"]
    duplicate_groups = (
        inventory.groupBy(*content_key)
        .agg(F.min("file_id").alias("original"), count("digest").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        spread_join(
            inventory, materialize_if_large(duplicate_groups), content_key, "left"
        )
        .withColumn("copy_of", nullif("original", "file_id"))
        .drop("digest", "original", "copies")
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return one row per missing, unexpected, repeated or moved header in each caseload sheet."""
    expected_positions = {
        header: position for position, header in enumerate(SHEET_HEADERS, 1)
    }
    actual_headers = normalize_header_cells(
        csv_text.get_record(ifnull("content", lit("")), HEADER_ROW)
    )
    # Prepend the expected headers so that a missing header still produces a row.
    all_headers = concat(lit(list(expected_positions)), actual_headers)
    position = when(
        col("index") >= len(expected_positions),
        col("index") - len(expected_positions) + 1,
    )
    drift_conditions = {
        "MISSING": col("occurrences") == 0,
        "UNEXPECTED": col("expected_position").isNull(),
        "REPEATED": col("occurrences") > 1,
        "MOVED": col("found_position") != col("expected_position"),
    }
    return (
        files.select(
            "file_id", "agency_id", posexplode(all_headers).alias("index", "header")
        )
        .filter(col("header") != "")
        .groupBy("file_id", "agency_id", "header")
        .agg(
            F.min(position).alias("found_position"),
            count(position).alias("occurrences"),
        )
        .withColumn("expected_position", map_lookup("header", expected_positions))
        .withColumn("finding", first_matching_label(drift_conditions))
        .filter(col("finding").isNotNull())
        .select(
            "file_id",
            "agency_id",
            "header",
            "finding",
            "expected_position",
            "found_position",
        )
    )


def detect_report_type(files: DataFrame) -> DataFrame:
    """Detect processing reports by keyword and flag files whose dataset folder does not match the result."""
    text = col("text")
    return (
        files.filter(col("content") != "")
        .withColumn("text", upper("content"))
        .select(
            "file_id",
            "agency_id",
            "dataset",
            any_of(text.contains(word) for word in REPORT_MARKERS).alias("has_marker"),
            sum(text.contains(word).cast("int") for word in HEADER_WORDS).alias(
                "header_tokens"
            ),
        )
        .withColumn(
            "is_timeliness",
            col("has_marker") & (col("header_tokens") >= MIN_HEADER_WORDS),
        )
        .withColumn("misfiled", col("is_timeliness") != (col("dataset") == TIMELINESS))
    )


def crosscheck_months(files: DataFrame) -> DataFrame:
    """Compare the month in each file name (`name_month`) with the earliest month in its title and Period lines."""

    def extract_period_month(cells: Column) -> Column:
        label = strip(get(cells, 0))
        month = strip(get(cells, 1))
        return when((label == PERIOD_LABEL) & is_valid_month(month), month)

    content = ifnull("content", lit(""))
    title_month = extract_month_from_title(
        get(csv_text.cells(csv_text.get_record(content, 0)), 0)
    )
    # Prefilter with a cheap substring check to avoid splitting most records into cells.
    period_records = F.filter(
        csv_text.records(content), lambda record: record.contains(PERIOD_LABEL)
    )
    sheet_months = array_distinct(
        array_compact(
            array_append(
                transform(
                    transform(period_records, csv_text.cells), extract_period_month
                ),
                title_month,
            )
        )
    )
    status_conditions = {
        "NOT_STATED": size("stated") == 0,
        "CONFLICTING": size("stated") > 1,
        "NO_NAME_MONTH": isnull("name_month"),
        "MISMATCH": col("name_month") != col("sheet_month"),
    }
    return (
        files.select(
            "file_id", "agency_id", "dataset", "file_name", sheet_months.alias("stated")
        )
        .withColumns(
            {
                "name_month": month_in_file_name("file_name"),
                "sheet_month": array_min("stated"),
            }
        )
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="MATCH")
        )
        .drop("stated")
    )
