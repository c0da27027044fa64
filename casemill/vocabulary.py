"""Domain constants and naming conventions for the reporting program."""

ELIGIBILITY = "eligibility"
TIMELINESS = "timeliness"
COUNTY_LIST = "reference"
CASH_AID = "cash_aid"
REPORT_DATASETS = (ELIGIBILITY, TIMELINESS)

# Standard caseload sheet headers, in sheet order, mapped to column names.
SHEET_HEADERS = {
    "County Name": "county_name",
    "Number of Cases": "case_count",
    "Number of Eligible Individuals": "eligible_individual_count",
    "Individuals: Ages < 5": "eligible_under_5_count",
    "Individuals: Ages 5 - 17": "eligible_5_17_count",
    "Individuals: Ages 18 - 59": "eligible_18_59_count",
    "Individuals: Ages 60 - 64": "eligible_60_64_count",
    "Individuals: Ages 65 +": "eligible_65_plus_count",
    "Total Payments": "total_payments",
    "Avg Payment / Case": "avg_payment_per_case",
}
SHEET_COLUMNS = tuple(SHEET_HEADERS.values())

AGE_BANDS = {
    "under_5": "eligible_under_5_count",
    "5_17": "eligible_5_17_count",
    "18_59": "eligible_18_59_count",
    "60_64": "eligible_60_64_count",
    "65_plus": "eligible_65_plus_count",
}
CASELOAD_COUNTS = ("case_count", "eligible_individual_count", *AGE_BANDS.values())
CASELOAD_MEASURES = (*CASELOAD_COUNTS, "total_payments")
REQUIRED_MEASURES = ("case_count", "eligible_individual_count", "total_payments")
PROCESSING_MEASURES = ("disposed_count", "timely_count")

# Uppercase labels of the non-county rows in a caseload sheet.
STATE_TOTAL_NAMES = ("STATE TOTAL", "STATE TOTAL1", "STATE TOTAL¹")
OFFICE_NAMES = ("STATE OFFICE", "CALL CENTERS")
NON_GEOGRAPHIC_NAMES = STATE_TOTAL_NAMES + OFFICE_NAMES

APPLICATIONS = "Applications"
REDETERMINATIONS = "Redeterminations"
PROCESSING_TYPES = (APPLICATIONS, REDETERMINATIONS)

# Counties belong to regions 01 to 11. Regions 02 and 09 are combined in processing reports.
COUNTY_REGIONS = tuple(f"{number:02d}" for number in range(1, 12))
COMBINED_REGION = "02/09"
COMBINED_REGION_KEY = 12
GOVERNED_REGIONS = ("01", "02/09", "03", "04", "05", "06", "07", "08", "10", "11")
PROCESSING_ROWS_PER_MONTH = len(GOVERNED_REGIONS) * len(PROCESSING_TYPES)

# Reporting units of a processing report that are offices, not regions.
OFFICE_UNITS = ("CCC", "DATA INT", "MEPD", "PERFORMANC", "ST OFFICE", "VIC")

# Required percentage of applications processed on time.
BENCHMARK_PERCENT = 95
BENCHMARK_RATE = BENCHMARK_PERCENT / 100

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"

# Names and codes are scoped to an agency, so composite keys start with agency_id.
WORKBOOK_KEY = ("agency_id", "source_file")
AGENCY_MONTH_KEY = ("agency_id", "reporting_month")

# The Bronze columns of a processing report.
REPORT_CELL_COLUMNS = ("c0", "c1", "c2", "c3")

# Uppercase name prefix of the data sheet in a cash-aid workbook.
CASH_AID_SHEET_PREFIX = "RECIPIENTS"


def sheet_headers(program: str = "") -> dict[str, str]:
    """The standard headers on sheets that put the program's name in them, as in 'Total XYZ Payments'."""
    payments_header = " ".join(f"Total {program} Payments".split())
    return {
        payments_header if column == "total_payments" else header: column
        for header, column in SHEET_HEADERS.items()
    }


def section_title(processing_type: str, program: str = "") -> str:
    """Return the uppercase title of a processing report section."""
    return f"{program} Food Benefits {processing_type}".strip().upper()


def caseload_sheet_name(program: str = "") -> str:
    """Return the name of the data sheet in a caseload workbook."""
    return f"{program} CNTY WEB DATA".strip()


def require_report_dataset(dataset: str) -> None:
    """Raise ValueError unless `dataset` is one of the two monthly report datasets."""
    if dataset not in REPORT_DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; expected one of {', '.join(REPORT_DATASETS)}"
        )
