"""Two small sample sections of a processing report, as pipe-delimited lines."""

HEADER = "Region|Disposed|Timely|Percent"
APPLICATIONS = [
    "Food Benefits APPLICATIONS",
    HEADER,
    "01|100|38|38.0%",
    "TOTAL|100|38|38.0%",
]

# This section has its title in the second cell, and a total that is off by one.
REDETERMINATIONS = [
    "|\tfood benefits redeterminations ",
    HEADER,
    "02/09|80|31|38.75%",
    "total|81|31|",
]


def make_report_rows(lines, name="report", agency=1, month="2024-01", spacing=1):
    """Convert pipe-delimited lines to Bronze rows with row indexes `spacing` apart."""
    return [
        (agency, name, idx * spacing, month, *f"{line}|||".split("|")[:4])
        for idx, line in enumerate(lines)
    ]
