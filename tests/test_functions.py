"""Tests comparing column expressions with plain Python results. The edge-case strings here are synthetic."""

import csv
import io
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, transform

from casemill.functions import csv_text, months, numbers, ratios, text
from tests.support import make_df, collect_rows


def apply_to_inputs(spark, column_fn, inputs):
    """Apply a column function to each input string and return a dict of input to result."""
    input_df = make_df(spark, "text string", [(value,) for value in inputs])
    return dict(input_df.select("text", column_fn(col("text"))).collect())


def assert_maps(spark, column_fn, expected):
    assert apply_to_inputs(spark, column_fn, expected) == expected


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.strip,
        {" \t\xa0El  Paso \r\n": "El  Paso", "\u3000": "", "": "", None: None},
    )


def test_collapse_space_normalizes_multiline_headers(spark):
    assert_maps(
        spark,
        text.collapse_space,
        {" Individuals:\r\n  Ages\xa0< 5\t": "Individuals: Ages < 5"},
    )


def test_title_case_matches_python(spark):
    names = [
        "O'VEL-TOR",
        "mcVEL",
        "ÉDEN biÑon",
        "1x 2Y",
        "port  ash¹",
        "a.b",
        "DİYAR",
        "",
    ]
    assert_maps(
        spark, text.title_case, {name: name.title() for name in names} | {None: None}
    )


def test_match_key_preserves_tabs_and_label_key_strips_them(spark):
    assert_maps(spark, text.match_key, {" ash ": "ASH", "\tash": "\tASH"})
    assert_maps(spark, text.label_key, {" ash ": "ASH", "\tash": "ASH"})


def generate_number_strings(count):
    rng = Random(7)

    def random_digits(length_bound):
        return "".join(rng.choices("0000012559", k=rng.randrange(length_bound)))

    def random_number():
        fraction = rng.choice(
            [
                "",
                ".",
                f".{random_digits(5)}",
                f".{random_digits(3)}5",
                f".{random_digits(4)}{'0' * 40}{random_digits(2)}",
            ]
        )
        exponent = rng.choice(["", "", f"e{rng.randrange(-25, 25)}", "E+02"])
        return f"{rng.choice(['', '-', '+'])}{random_digits(rng.choice([3, 22])) or 0}{fraction}{exponent}"

    return {random_number() for _ in range(count)} | {
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9999999999999999.995",
        ".5",
    }


def test_whole_number_parses_without_precision_loss(spark):
    def parse_expected(number):
        value = Decimal(number)
        return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None

    assert_maps(
        spark,
        numbers.whole_number,
        {number: parse_expected(number) for number in generate_number_strings(3000)},
    )


def test_money_rounds_half_to_even_at_any_precision(spark):
    def parse_expected(number):
        amount = Decimal(number).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN, Context(prec=200)
        )
        return amount if -(10**16) < amount < 10**16 else None

    assert_maps(
        spark,
        numbers.money,
        {number: parse_expected(number) for number in generate_number_strings(3000)},
    )


def test_extreme_exponents_do_not_hang_or_raise(spark):
    zero = "0e99999999999"
    tiny = "1e-99999999999"
    huge = "1e99999999999"
    assert_maps(
        spark,
        numbers.whole_number,
        {zero: 0, tiny: None, huge: None, "1e2147483647": None},
    )
    assert_maps(
        spark, numbers.money, {zero: 0, tiny: 0, huge: None, "9e999999999": None}
    )


@pytest.mark.parametrize(
    "parse", [numbers.whole_number, numbers.money, numbers.real_number, numbers.rate]
)
def test_java_specific_number_formats_parse_to_null(spark, parse):
    assert_maps(
        spark,
        parse,
        dict.fromkeys(
            ["NaN", "Infinity", "1d", "1f", "0x1", "١", "1\n", " 1", "", ".", None]
        ),
    )


def test_rate_rejects_ambiguous_percentage_without_percent_sign(spark):
    expected = {
        "38.47%": 38.47 / 100,
        "120.0%": 1.2,
        "1,000 %": 10.0,
        "0.3847": 0.3847,
        "1": 1.0,
    }
    assert_maps(
        spark, numbers.rate, expected | dict.fromkeys(["38.47", "-0.1", "%", "5%%"])
    )


def test_percentage_rounds_half_away_from_zero_exactly(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-40, 41)
        for denominator in (-16, 3, 7, 80, 400, 2000)
    ]
    pairs += [(10**15 - 1, 2 * 10**18), (10**15, 2 * 10**18), (2**63 - 1, 2**63 - 1)]
    counts_df = make_df(spark, "part long, whole long", [*pairs, (1, 0), (None, 1)])
    actual = collect_rows(
        counts_df, "part", "whole", ratios.percentage(col("part"), col("whole"))
    )
    expected = {
        (n, d): (Decimal(100 * n) / d).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for n, d in pairs
    }
    assert all(
        percent == expected.get((numerator, denominator))
        for numerator, denominator, percent in actual
    )


def test_array_median(spark):
    arrays_df = make_df(
        spark, "values array<double>", [([3.0, 1.0, 9.0],), ([4.0, 8.0],), ([],)]
    )
    assert collect_rows(arrays_df, ratios.array_median(col("values"))) == [
        (3.0,),
        (6.0,),
        (None,),
    ]


def test_is_valid_month(spark):
    invalid = dict.fromkeys(
        ["2024-13", "2024-00", "2024-1", "2024-01 ", "2024-01\n", "202401", ""], False
    )
    assert_maps(
        spark,
        months.is_valid_month,
        {"2024-01": True, "0000-12": True, None: None} | invalid,
    )


def test_month_in_file_name_uses_leftmost_month_name(spark):
    expected = {
        "cases-Feb-2024.xls": "2024-02",
        "SEPTEMBER (x) 20245": "2024-09",
        "summary-may-2025": "2025-03",
    }
    assert_maps(
        spark,
        months.month_in_file_name,
        expected | dict.fromkeys(["dec2024", "may-1-2024", "2024-05"]),
    )


def test_month_in_path_also_accepts_numeric_months(spark):
    expected = {
        "jan-2020/2024_03.csv": "2024-03",
        "dec2024": "2024-12",
        "2024-13": None,
        "2124-01": None,
    }
    assert_maps(spark, months.month_in_path, expected)


def test_hyphenated_month_must_match_a_full_token(spark):
    expected = {
        "x-JUNE-may-2024": 6,
        "summary-2024": None,
        "x-may.csv": None,
        "sept-oct": 10,
    }
    assert_maps(spark, months.month_number_in_hyphenated, expected)


def test_month_range_spans_years_and_rejects_invalid_bounds():
    assert months.month_range("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    for start, end in [("2024-02", "2024-01"), ("2024-1", "2024-03")]:
        with pytest.raises(ValueError):
            months.month_range(start, end)


def parsed_csv(content):
    return transform(csv_text.records(content), csv_text.cells)


def test_csv_round_trip(spark):
    rng = Random(3)

    def random_cell():
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\\", " ", "a", "é", "$1"], k=rng.randrange(4)
            )
        )

    def to_csv(rows):
        output = io.StringIO()
        csv.writer(output, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        return output.getvalue()

    tables = [
        [
            [random_cell() for _ in range(rng.randrange(1, 4))]
            for _ in range(rng.randrange(4))
        ]
        for _ in range(500)
    ]
    assert_maps(spark, parsed_csv, {to_csv(rows): rows for rows in tables})


def test_csv_edge_cases(spark):
    expected = {
        '\ufeff"a,b",c': [["a,b", "c"]],
        "\ufeff": [],
        "a\n\n\nb": [["a"], [""], [""], ["b"]],
        '5" disk,x\ny': [['5" disk', "x"], ["y"]],
        '"a"b,"cut\noff': [["ab", "cut\noff"]],
    }
    assert_maps(spark, parsed_csv, expected)


def test_very_long_cells_and_records_do_not_overflow_the_stack(spark):
    long_cell = '"' + 'a""\n' * 100_000 + '"'
    wide_record = "," * 100_000
    assert_maps(
        spark,
        parsed_csv,
        {long_cell: [['a"\n' * 100_000]], wide_record: [[""] * 100_001]},
    )
