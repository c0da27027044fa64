"""Input table schemas and DataFrame schema enforcement."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casemill.vocabulary import (
    CASELOAD_COUNTS,
    ELIGIBILITY,
    REPORT_CELL_COLUMNS,
    SHEET_COLUMNS,
    TIMELINESS,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
WIDE_COUNT = DecimalType(38, 0)

CASELOAD_MEASURE_TYPES = {
    **dict.fromkeys(CASELOAD_COUNTS, LONG),
    "total_payments": MONEY,
}


class SchemaError(ValueError):
    """Raised when a DataFrame's columns do not match the declared schema."""


def build_schema(*, required: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema from the given columns, marking only the `required` ones as non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def override_column_types(schema: StructType, **overrides: DataType) -> StructType:
    """Return a copy of the schema with the types of the given columns replaced."""
    return StructType(
        [
            StructField(f.name, overrides.get(f.name, f.dataType), f.nullable)
            for f in schema
        ]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order, raising `SchemaError` if their names or types do not match.

    Null checks are lazy: a null in a required column fails the job that evaluates the result,
    so no extra pass over the data is needed.
    """
    actual = set(df.dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    if actual != expected:
        raise SchemaError(
            f"Missing columns {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(
        *(
            (
                field.name
                if field.nullable
                else coalesce(
                    field.name, raise_error(f"{field.name} is required")
                ).alias(field.name)
            )
            for field in schema
        )
    )


_DELIVERY_TYPES = {
    "file_id": LONG,
    "agency_id": LONG,
    "dataset": TEXT,
    "file_name": TEXT,
    "received_at": TIMESTAMP,
}
_LINEAGE_TYPES = {"agency_id": LONG, "source_file": TEXT, "row_idx": INT}

LANDED_FILES = build_schema(**_DELIVERY_TYPES, content=TEXT, required=_DELIVERY_TYPES)

EXCEL_WORKBOOKS = build_schema(
    **_DELIVERY_TYPES, content=BinaryType(), required=_DELIVERY_TYPES
)

CASH_AID_WORKBOOKS = StructType(
    [field for field in EXCEL_WORKBOOKS if field.name != "dataset"]
)

ELIGIBILITY_BRONZE = build_schema(
    **_LINEAGE_TYPES,
    report_month=TEXT,
    **dict.fromkeys(SHEET_COLUMNS, TEXT),
    required=_LINEAGE_TYPES,
)

TIMELINESS_BRONZE = build_schema(
    **_LINEAGE_TYPES,
    report_month=TEXT,
    **dict.fromkeys(REPORT_CELL_COLUMNS, TEXT),
    required=(*_LINEAGE_TYPES, *REPORT_CELL_COLUMNS),
)

ELIGIBILITY_SILVER = build_schema(
    **_LINEAGE_TYPES,
    report_month=TEXT,
    county_name=TEXT,
    **CASELOAD_MEASURE_TYPES,
    avg_payment_per_case=DOUBLE,
    required=(*_LINEAGE_TYPES, "report_month", "county_name"),
)

TIMELINESS_SILVER = build_schema(
    **_LINEAGE_TYPES,
    reporting_month=TEXT,
    processing_type=TEXT,
    region_code=TEXT,
    disposed_count=LONG,
    timely_count=LONG,
    source_percent=DOUBLE,
    required=(*_LINEAGE_TYPES, "reporting_month", "processing_type", "region_code"),
)

ELIGIBILITY_STAGED = build_schema(
    agency_id=LONG,
    county_name=TEXT,
    **CASELOAD_MEASURE_TYPES,
    avg_payment_per_case=DOUBLE,
    report_month=TEXT,
    source_file=TEXT,
    loaded_at=TIMESTAMP,
    required=("agency_id", "source_file", "loaded_at"),
)

TIMELINESS_STAGED = build_schema(
    agency_id=LONG,
    processing_type=TEXT,
    region_code=TEXT,
    disposed_count=LONG,
    timely_count=LONG,
    source_percent=DOUBLE,
    reporting_month=TEXT,
    source_file=TEXT,
    loaded_at=TIMESTAMP,
    required=("agency_id", "source_file", "loaded_at"),
)

COUNTY_REFERENCE = build_schema(
    agency_id=LONG,
    county_name=TEXT,
    county_fips=TEXT,
    region_code=TEXT,
    required=("agency_id",),
)

NAME_CORRECTIONS = build_schema(
    agency_id=LONG,
    kind=TEXT,
    from_name=TEXT,
    to_name=TEXT,
    required=("agency_id", "kind", "from_name", "to_name"),
)

COUNTY_CHANGES = build_schema(
    change_id=LONG,
    agency_id=LONG,
    county_fips=TEXT,
    change_type=TEXT,
    county_name=TEXT,
    region_code=TEXT,
    changed_at=TIMESTAMP,
    required=("change_id", "agency_id", "county_fips", "change_type", "changed_at"),
)

JOB_RUNS = build_schema(
    run_id=LONG,
    agency_id=LONG,
    job_name=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=TEXT,
    retry_of=LONG,
    required=("run_id", "agency_id", "job_name", "started_at"),
)

MONITORING_RESULTS = build_schema(
    agency_id=LONG,
    run_id=LONG,
    run_timestamp=TIMESTAMP,
    reporting_month=DATE,
    health_domain=TEXT,
    check_name=TEXT,
    object_name=TEXT,
    expected_value=TEXT,
    actual_value=TEXT,
    status=TEXT,
    severity=TEXT,
    message=TEXT,
    required=("agency_id",),
)

CHECK_CATALOG = build_schema(
    check_name=TEXT,
    health_domain=TEXT,
    object_name=TEXT,
    required=("check_name", "health_domain", "object_name"),
)

BRONZE = {ELIGIBILITY: ELIGIBILITY_BRONZE, TIMELINESS: TIMELINESS_BRONZE}
SILVER = {ELIGIBILITY: ELIGIBILITY_SILVER, TIMELINESS: TIMELINESS_SILVER}
STAGED = {ELIGIBILITY: ELIGIBILITY_STAGED, TIMELINESS: TIMELINESS_STAGED}

INPUT_TABLES = {
    "landed_files": LANDED_FILES,
    "excel_workbooks": EXCEL_WORKBOOKS,
    "cash_aid_workbooks": CASH_AID_WORKBOOKS,
    "eligibility_bronze": ELIGIBILITY_BRONZE,
    "timeliness_bronze": TIMELINESS_BRONZE,
    "eligibility_staged": ELIGIBILITY_STAGED,
    "timeliness_staged": TIMELINESS_STAGED,
    "county_reference": COUNTY_REFERENCE,
    "name_corrections": NAME_CORRECTIONS,
    "county_changes": COUNTY_CHANGES,
    "job_runs": JOB_RUNS,
    "monitoring_results": MONITORING_RESULTS,
    "check_catalog": CHECK_CATALOG,
}
