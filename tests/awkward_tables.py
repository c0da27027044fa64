"""Generate small synthetic input tables with far more dirty data than real inputs contain.

Agencies 1 and 2 are clean, so that some rows pass every validation check. The others randomly sample
from lists of edge-case values, and the last agency has no county reference data.
"""

import csv
import io
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from casemill.schemas import INPUT_TABLES
from casemill.vocabulary import (
    COUNTY_REGIONS,
    GOVERNED_REGIONS,
    PROCESSING_TYPES,
    SHEET_HEADERS,
)
from tests.support import make_arrow_table
from tests.workbook_files import build_xlsx_file, build_xlsx_rows

DIRTY_RATE_BY_AGENCY = {1: 0.0, 2: 0.0, 3: 0.02, 4: 0.1, 5: 0.3, -6: 0.7, 7: 0.1}

COUNTY_NAMES = [
    "Velmora",
    "O'Vel-Tor",
    "McVel",
    "Éden",
    "Port Ash",
    "Ash",
    'A, "B"',
    "Biñ",
    "Oak",
    "Elm",
    "Yew",
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "ASH",
        " ash ",
        "\tAsh",
        "Ash\xa0",
        "Ahs",
        "Eden",
        "Port  Ash",
        "MCVEL",
        "Oak1",
        "x" * 300,
    ),
    *(
        "State Total¹",
        " state office",
        "Call Centers",
        "Line\r\nbreak",
        "back\\slash",
        "\U0001f332",
        "\ufffd",
    ),
]
MONTHS = ["2022-11", "2023-01", "2023-12", "2024-06", "2024-09", "2024-11", "2024-12"]
EDGE_CASE_MONTHS = [
    None,
    "",
    "2024-13",
    "2024-00",
    "2024-1",
    "2024-12 ",
    "2024-12\n",
    "２０２４-01",
    "0000-01",
    "9999-12",
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "0",
        "-0",
        "-3",
        "+7",
        "1,204",
        "200.0",
        "5.",
        ".5",
        "2.5",
        "3.5",
        "-2.5",
        "1e3",
        "1.25E+2",
        "12e-1",
    ),
    *(
        "0.125",
        "0.135",
        "-0.125",
        "0.12500000000000000000000000000000000001",
        "1.000000000000000000000000000000001",
    ),
    *(
        "9007199254740993",
        "9223372036854775808",
        "9999999999999999.995",
        "1e30",
        "1e999",
        "0e999",
        "1e-999999999",
    ),
    *(
        "$12",
        "$ 1,000.50",
        "$",
        "\xa012\t",
        "1 2",
        "*",
        "<10",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "١٢",
        "1e",
        ".",
        "-",
    ),
]
EDGE_CASE_COUNTS = [None, 0, 0, -5, 1, 19, 20, 10**12]
EDGE_CASE_AMOUNTS = [None, Decimal(0), Decimal("-0.01"), Decimal("9999999999999999.99")]
EDGE_CASE_UNITS = [
    None,
    "02",
    "09",
    "12",
    "3",
    "04 ",
    "MEPD",
    "mepd",
    " CCC",
    "VIC",
    "UNKNOWN",
    "Pool",
    "01",
]
EDGE_CASE_TYPES = [
    None,
    "",
    " Applications",
    "APPLICATIONS",
    "Renewals",
    "Applications",
]
EDGE_CASE_FILE_NAMES = [
    *(
        "~$may-2025.csv",
        "may-2025.CSV",
        "latest.csv",
        "summary-may-2025.csv",
        "dec2024.csv",
        "x_2024_03 sep 2023.csv",
    ),
    *(
        "_a+b %41: jun/2025 [1].csv",
        ".März-oct-1999.csv",
        "june-july-2025.csv",
        "cases-MAY",
    ),
]
# The first timestamp falls in the daylight saving time gap in America/New_York.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 1, 10),
    datetime(2025, 1, 21),
    datetime(2024, 12, 31, 23, 59),
]
CHECK_NAMES = ["ARRIVAL", "VOLUME", "KEYS"]

HEADER = ["Region", "Disposed", "Timely", "Percent"]
EDGE_CASE_REPORT_ROWS = [
    HEADER,
    ["", "", "", ""],
    ["total", "1", "1", "1"],
    ["( Blank )", "2", "1", "50%"],
    ["01", " note: late", "", ""],
    ["Definitions", "", "", ""],
    ["MEPD", "", "", ""],
    ["region", "", "", ""],
    ["Prose about food benefits applications", "", "", ""],
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    tables = {name: [] for name in INPUT_TABLES}
    for agency, dirty_rate in DIRTY_RATE_BY_AGENCY.items():
        _AgencyDataGenerator(agency, dirty_rate, rng, tables).fill()
    tables["county_reference"] = [
        row for row in tables["county_reference"] if row[0] != 7
    ]
    tables["check_catalog"] = [(check, "DOMAIN", "OBJECT") for check in CHECK_NAMES]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), folder / f"{name}.parquet"
        )


class _AgencyDataGenerator:
    def __init__(
        self, agency: int, dirty_rate: float, rng: Random, tables: dict[str, list]
    ):
        self.agency = agency
        self.dirt = dirty_rate
        self.random = rng
        self.tables = tables

    def fill(self) -> None:
        self.county_list()
        for month in MONTHS:
            self.staged_month(month)
        for month in ("2024-12", "2025-01", "2025-02", "2025-03", "2025-04"):
            self.deliveries(month)
        self.operations()

    def pick(self, default, edge_cases: Sequence, rate_multiplier: float = 1.0):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < self.dirt * rate_multiplier
            else default
        )

    def add(self, table: str, *row) -> None:
        self.tables[table] += [row] * self.pick(1, [0, 2, 3], 0.5)

    def county_list(self) -> None:
        for idx, (name, region) in enumerate(zip(COUNTY_NAMES, COUNTY_REGIONS)):
            code = self.pick(f"{idx:03d}", [None, "", "001"], 0.5)
            region = self.pick(region, [None, "7", "02/09", "12", "01"], 0.5)
            name = (
                f" {name}\r\n "
                if self.agency == 2 and name == "Yew"
                else self.pick(name, EDGE_CASE_NAMES, 0.5)
            )
            self.add("county_reference", self.agency, name, code, region)
        for _ in range(12):
            change = (
                self.random.randrange(10**9),
                self.agency,
                f"{self.random.randrange(6, 16):03d}",
            )
            change_type = self.random.choice(["upsert", "retire", "RETIRE"])
            self.add(
                "county_changes",
                *change,
                change_type,
                self.pick("New", EDGE_CASE_NAMES),
                None,
                self.random.choice(TIMESTAMPS),
            )
        corrections = {
            "Oak1": "Oak",
            "Ahs": "Oak1",
            "Self": "Self",
            "Tail": "Loop",
            "Loop": "Pool",
            "Pool": "Loop",
        }
        corrections |= {
            f"Step {step}": f"Step {step + 1}"
            for step in range(self.random.randrange(30))
        }
        for correction_type, entries in {
            "defect": corrections,
            "case": {"Mcvel": "McVel", "Eden": "Ahs"},
        }.items():
            self.tables["name_corrections"] += [
                (self.agency, correction_type, *entry) for entry in entries.items()
            ]

    def staged_month(self, month: str) -> None:
        loaded_at = datetime.fromisoformat(f"{month}-28") + timedelta(
            days=self.pick(10, [18, 19, 33, 34, 60], 3)
        )

        def make_lineage() -> tuple:
            return (
                self.pick(month, EDGE_CASE_MONTHS, 0.5),
                self.pick("a", ["b", "É"]),
                self.pick(loaded_at, TIMESTAMPS, 0.5),
            )

        for name in COUNTY_NAMES * self.pick(1, [0, 2]):
            name = (
                f"{name}\r\n"
                if self.agency == 2 and name == "Yew"
                else self.pick(name, EDGE_CASE_NAMES)
            )
            counts = [
                self.pick(count, EDGE_CASE_COUNTS)
                for count in (self.random.choice([3, 4, 5]), 10, 2, 2, 2, 2, 2)
            ]
            payments = self.pick(Decimal("100.05"), EDGE_CASE_AMOUNTS)
            avg_payment = self.pick(
                25.0, [None, 1.005, -2.675, float("nan"), float("inf"), 1e16, 1e-7]
            )
            self.add(
                "eligibility_staged",
                self.agency,
                name,
                *counts,
                payments,
                avg_payment,
                *make_lineage(),
            )
        for region in GOVERNED_REGIONS * self.pick(1, [0, 2]):
            for processing_type in PROCESSING_TYPES:
                timely_count = self.random.choice([17, 19, 20])
                timely_rate = self.pick(
                    timely_count / 20, [None, float("nan"), 0.95005, 1.5]
                )
                measures = (
                    self.pick(20, EDGE_CASE_COUNTS),
                    self.pick(timely_count, EDGE_CASE_COUNTS),
                    timely_rate,
                )
                processing_type = self.pick(processing_type, EDGE_CASE_TYPES)
                region_code = self.pick(region, EDGE_CASE_UNITS)
                self.add(
                    "timeliness_staged",
                    self.agency,
                    processing_type,
                    region_code,
                    *measures,
                    *make_lineage(),
                )

    def deliveries(self, month: str) -> None:
        default_name = f"report-{date.fromisoformat(f'{month}-01'):%b-%Y}.csv"
        county_list = [
            ["COUNTY_NAME", "COUNTY_FIPS", self.pick("REGION_CODE", ["region"], 0.5)]
        ] + [
            self.pick(
                [name, f"{idx:03d}", "01"],
                [[], ["", ""], [name, "001", "01"], [name, "1a", "01"], [*"a111"]],
            )
            for idx, name in enumerate(COUNTY_NAMES)
        ]
        rows_by_dataset = {
            "eligibility": self.caseload_sheet(),
            "timeliness": self.report(),
            "reference": county_list,
        }
        for dataset, rows in rows_by_dataset.items():
            name = self.pick(default_name, EDGE_CASE_FILE_NAMES)
            file_metadata = (len(self.tables["landed_files"]), self.agency, dataset)
            content = self.pick(
                self.csv_text(rows),
                [None, "", "\ufeff", "\n", "title\nCounty Name", "a\nb\n\n"],
                0.4,
            )
            self.tables["landed_files"].append(
                (*file_metadata, name, self.random.choice(TIMESTAMPS), content)
            )
            workbook = self.pick(
                build_xlsx_file([("Cnty Web Data", build_xlsx_rows(rows))]),
                [None, b"PK", build_xlsx_file([])],
                0.4,
            )
            self.tables["excel_workbooks"].append(
                (*file_metadata, name.replace(".csv", ".xlsx"), TIMESTAMPS[1], workbook)
            )
        name = f"{month} {self.pick(default_name, EDGE_CASE_FILE_NAMES)}"[2:]
        for idx, row in enumerate(self.caseload_sheet()[2:-1], 2):
            cells = [cell or None for cell in (row + [""] * 10)[:10]]
            self.tables["eligibility_bronze"].append(
                (self.agency, name, idx, self.pick(month, EDGE_CASE_MONTHS), *cells)
            )
        for idx, row in enumerate(self.report()):
            report_month = self.pick(month, [None, None, None, "2020-01"], 0.1)
            self.tables["timeliness_bronze"].append(
                (self.agency, name, idx * 20_000, report_month, *row)
            )

    def operations(self) -> None:
        for _ in range(30):
            run_id = len(self.tables["job_runs"])
            started_at = self.pick(
                datetime(2024, 11, 20) + timedelta(days=self.random.randrange(45)),
                TIMESTAMPS,
            )
            ended_at = self.pick(
                started_at + timedelta(seconds=3601.7),
                [None, started_at - timedelta(seconds=1.5)],
            )
            job_name = self.pick(
                self.random.choice(["silver", "monitoring"]), ["gold", "Gold"]
            )
            status = self.pick(
                self.random.choice(["SUCCESS", "FAILED"]), [None, "success"]
            )
            parent_run_id = self.pick(
                self.random.choice([None, *[run_id - 1] * 9]),
                [run_id, run_id + 1, run_id // 2, -1],
            )
            self.tables["job_runs"].append(
                (
                    run_id,
                    self.agency,
                    job_name,
                    started_at,
                    ended_at,
                    status,
                    parent_run_id,
                )
            )
            for check in CHECK_NAMES:
                run_fields = self.pick(run_id, [None, 0]), self.pick(started_at, [None])
                month = self.pick(
                    date(2024, 11, 1), [None, date(2024, 11, 2), date(2024, 10, 1)]
                )
                check_fields = [
                    self.pick(value, [None, "", "other"])
                    for value in ("DOMAIN", check, "OBJECT", "1", "2")
                ]
                check_status = self.pick(
                    self.random.choice(["PASS", "PASS", "WARN", "FAIL"]),
                    [None, "fail", "OK"],
                )
                details = self.pick("INFO", [None, "LOW"]), self.pick(
                    "Fine", EDGE_CASE_NAMES
                )
                self.add(
                    "monitoring_results",
                    self.agency,
                    *run_fields,
                    month,
                    *check_fields,
                    check_status,
                    *details,
                )

    def caseload_sheet(self) -> list[list[str]]:
        def make_row(name: str, case_count: int) -> list[str]:
            measures = [
                case_count,
                10 * case_count,
                *[2 * case_count] * 5,
                f"${1000 * case_count:,}",
                25.5,
            ]
            return [
                name or "",
                *(self.pick(str(measure), EDGE_CASE_NUMBERS) for measure in measures),
            ]

        standard_headers = list(SHEET_HEADERS)
        header_row = [
            self.pick(
                text,
                [*standard_headers, "", "Extra", f" {text}".replace(" ", "\n ")],
                0.3,
            )
            for text in standard_headers
        ]
        county_rows = (
            make_row(self.pick(name.upper(), EDGE_CASE_NAMES), 1)
            for name in COUNTY_NAMES
        )
        body_rows = [
            self.pick(row, [[], standard_headers, row[:3], [*row, "x"]], 0.3)
            for row in county_rows
        ]
        total_row = make_row(
            self.pick("State Total", ["State Total1", " State Total", "Sum"]),
            len(COUNTY_NAMES) + 1,
        )
        return [
            ["Cases, by county"],
            header_row,
            *body_rows,
            make_row("State Office", 1),
            total_row,
            ['A "note"\nin two lines'],
        ]

    def report(self) -> list[list[str]]:
        rows = [["Food Benefits Timeliness", "", "", ""]]
        layouts = [
            PROCESSING_TYPES[::-1],
            PROCESSING_TYPES[::-1],
            PROCESSING_TYPES[:1],
            PROCESSING_TYPES * 2,
        ]
        for processing_type in self.pick(PROCESSING_TYPES, layouts):
            rows.append(
                self.pick(
                    [f"Food Benefits {processing_type}", "", "", ""],
                    [["", "", f"\tFOOD BENEFITS {processing_type}\xa0", ""]],
                )
            )
            rows += self.pick(
                [HEADER],
                [[EDGE_CASE_REPORT_ROWS[2], HEADER], [HEADER, HEADER], [HEADER[::-1]]],
                0.5,
            )
            for region in GOVERNED_REGIONS:
                timely_rate = self.pick(
                    "95%",
                    [
                        "",
                        "0.95",
                        "95",
                        "1",
                        "120.0%",
                        "1,000 %",
                        "%",
                        "-0.0",
                        "n/a",
                        "1e999%",
                    ],
                )
                counts = [
                    self.pick(count, EDGE_CASE_NUMBERS) for count in ("1,000", "950")
                ]
                rows.append(
                    self.pick(
                        [region, *counts, timely_rate], EDGE_CASE_REPORT_ROWS, 0.5
                    )
                )
            rows += self.pick([["TOTAL", "10,000", "9500", "0.95"]], [[]])
        return rows

    def csv_text(self, rows: list[list[str]]) -> str:
        output = io.StringIO()
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            output, lineterminator=self.random.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(rows)
        text = self.random.choice(["", "\ufeff"]) + output.getvalue()
        return self.random.choice([text, text.rstrip("\r\n")])
