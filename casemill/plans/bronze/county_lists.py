"""Load county list files. All cells are read as strings so that codes keep their leading zeros."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    posexplode_outer,
    size,
    when,
)

from casemill.functions import csv_text
from casemill.functions.logic import all_of, any_of, first_matching_label, is_true
from casemill.operators.combine import find_duplicate_keys
from casemill.operators.joins import flag_matches
from casemill.operators.sizes import materialize_if_large
from casemill.schemas import COUNTY_REFERENCE
from casemill.sources.landing import NO_AGENCY
from casemill.sources.store import (
    VersionedTable,
    new_release,
    scratch_copy,
    write_parquet,
)
from casemill.vocabulary import COUNTY_REGIONS

# The required leading headers of a county list, mapped to their output column names.
HEADERS = {
    "COUNTY_NAME": "county_name",
    "COUNTY_FIPS": "county_fips",
    "REGION_CODE": "region_code",
}

WRONG_HEADER = "WRONG_HEADER"


def parse_county_lists(files: DataFrame) -> DataFrame:
    """Return one row per CSV record. A rejected file produces a single row with its `rejection` reason."""
    has_header = all_of(
        csv_text.get_cell("header", index) == header
        for index, header in enumerate(HEADERS)
    )
    rejection_conditions = {
        NO_AGENCY: isnull("agency_id"),
        WRONG_HEADER: ~is_true(has_header),
    }
    records = posexplode_outer(
        when(col("rejection").isNull(), csv_text.records("content"))
    )
    return (
        files.withColumn("header", csv_text.cells(csv_text.get_record("content", 0)))
        .withColumn(
            "rejection",
            coalesce("rejection", first_matching_label(rejection_conditions)),
        )
        .select(
            "file_id",
            "agency_id",
            "file_name",
            "rejection",
            records.alias("row_idx", "record"),
        )
    )


def validate_counties(lines: DataFrame) -> DataFrame:
    """Return the non-empty data records with `status` set to OK or to the first validation error."""
    extra_cells = F.slice("cells", len(HEADERS) + 1, size("cells"))
    counties = (
        lines.filter(
            (col("row_idx") > 0) & _has_non_empty_cell(csv_text.cells("record"))
        )
        .withColumn("cells", csv_text.cells("record"))
        .select(
            "file_id",
            "agency_id",
            "row_idx",
            *(
                csv_text.get_cell("cells", index).alias(column)
                for index, column in enumerate(HEADERS.values())
            ),
            _has_non_empty_cell(extra_cells).alias("has_extra"),
        )
    )
    fips_key = ["file_id", "county_fips"]
    error_conditions = {
        "EXTRA_FIELD": col("has_extra"),
        "MISSING_FIELD": any_of(isnull(column) for column in HEADERS.values()),
        "BAD_FIPS": ~col("county_fips").rlike(r"\A[0-9]+\z"),
        "BAD_REGION": ~col("region_code").isin(*COUNTY_REGIONS),
        "DUPLICATE_FIPS": col("is_repeated"),
    }
    return (
        flag_matches(
            counties,
            materialize_if_large(find_duplicate_keys(counties, fips_key)),
            fips_key,
            "is_repeated",
        )
        .withColumn("status", first_matching_label(error_conditions, otherwise="OK"))
        .drop("has_extra", "is_repeated")
    )


def load_county_lists(files: DataFrame, out_dir: str) -> DataFrame:
    """Publish the valid records as `county_reference`, and return all records with their status.

    All records and a report of rejected files are also written under `review`.
    """
    spark = files.sparkSession
    with scratch_copy(parse_county_lists(files)) as lines, new_release(
        spark, f"{out_dir}/review"
    ) as review_dir:
        lines.filter(isnotnull("rejection")).drop("row_idx", "record").write.json(
            f"{review_dir}/rejected_files"
        )
        records = write_parquet(validate_counties(lines), f"{review_dir}/records")
    valid_records = records.filter(col("status") == "OK").select(
        *COUNTY_REFERENCE.names
    )
    VersionedTable(spark, f"{out_dir}/county_reference", COUNTY_REFERENCE).overwrite(
        valid_records
    )
    return records


def _has_non_empty_cell(cells: Column) -> Column:
    return exists(cells, lambda cell: cell != "")
