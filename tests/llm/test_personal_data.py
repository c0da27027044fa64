"""All addresses, numbers and keys in these tests are synthetic."""

import re
from random import Random

from pyspark.sql.functions import col, size

from casemill.llm import jobs
from casemill.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    assert_rows_equal,
    sha256,
)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_discovered_values(spark, texts, *args):
    result_rows = find_personal_data(
        documents(spark, list(enumerate(texts))), *args
    ).collect()
    return {
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in result_rows
        for span in spans
        if not span.is_base
    }


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "10.0.0.255",
        "256",
        "007",
        " ",
        "-",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "\U0001f600",
        "é\n",
    ]
    rows = [
        *((doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(300)),
        *EDGE_CASE_ROWS,
    ]
    result_rows = find_personal_data(documents(spark, rows)).collect()
    base_spans = [
        (doc_id, [span[:3] for span in spans if span.is_base])
        for doc_id, spans in result_rows
    ]
    assert sorted(base_spans, key=repr) == sorted(
        ((row[0], find_base_spans(row[1])) for row in rows), key=repr
    )
    assert find_personal_data(documents(spark, [])).count() == 0


def test_handles_long_repetitive_inputs_and_many_matches(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "x@y.z " * 10_000,
        "a." * 100_000 + " 1",
    ]
    result_df = find_personal_data(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        result_df.select("doc_id", size("spans")),
        list(enumerate([0, 0, 0, 1, 10_000, 0])),
    )


def test_bootstrapping_discovers_new_formats_across_iterations(spark):
    texts = [
        f"{prose(i, 3)} call me at +1 555 010 {i:04d} {prose(-i - 1, 2)}"
        for i in range(60)
    ]
    first_iteration_phones = [f"555-01{i}" for i in range(10, 20)]
    texts += [
        f"Call me at {phone}. Or fax: {phone}" for phone in first_iteration_phones
    ]
    texts += [
        "Or fax: 020/7946-0000",
        "order no 12345678 and 87654321",
        "call me at noon",
        "call me at 10",
    ]
    expected = {("phone", phone) for phone in first_iteration_phones}
    assert (
        find_discovered_values(spark, texts, None, BootstrapConfig(iterations=1))
        == expected
    )
    assert find_discovered_values(spark, texts) == expected | {
        ("phone", "020/7946-0000")
    }


def test_patterns_are_learned_from_supplied_seeds_but_not_from_one_repeated_seed(spark):
    texts = ["ring +1 555 010 0000"] * 50 + [
        "ring 1234567",
        *(f'key = "K{i}x9f3a7"' for i in range(12)),
    ]
    seeds_df = spark.createDataFrame(
        [("key", f"K{i}x9f3a7") for i in range(11)], "kind string, value string"
    )
    assert find_discovered_values(spark, texts, seeds_df) == {
        *map(tuple, seeds_df.collect()),
        ("key", "K11x9f3a7"),
    }


def test_redaction(spark):
    docs = documents(spark, [(1, "é a@b.c, 1.2.3.4@x.y or 1.2.3.4"), (2, "nothing")])
    redacted_df = docs.join(find_personal_data(docs), "doc_id").select(
        redact(col("text"), col("spans"))
    )
    assert_rows_equal(redacted_df, [("é [EMAIL], [EMAIL] or [IP]",), ("nothing",)])


def test_report_matches_reference_on_sample_corpus(spark, medium_data):
    expected = []
    for row in spark.read.parquet(f"{medium_data}/documents.parquet").collect():
        spans = find_base_spans(row.text)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_FORMATS]
        expected.append(
            (
                row.doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_rows_equal(
        jobs.personal_data_spans(spark, medium_data).drop("spans"), expected
    )
