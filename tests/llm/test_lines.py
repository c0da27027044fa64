from collections import Counter
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from casemill.llm import jobs
from casemill.llm.cuckoo import CuckooFilter
from casemill.llm.lines import LineIndex, drop_common_lines, build_line_index
from casemill.plans.specifications import build_specification_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    assert_rows_equal,
)


def make_page(seed):
    rng = Random(seed)
    lines = (
        [prose(rng.randrange(120), 3) for _ in range(8)]
        + ["Home", "", "École"][: seed % 4]
        + [prose(seed, 9)]
    )
    return "\n".join(
        rng.choice([line, line.upper(), f"\t{line} \r"]) for line in lines + lines[:1]
    )


ROWS = [
    *((seed, make_page(seed)) for seed in range(60)),
    *EDGE_CASE_ROWS,
    *[(70, "only here")] * 9,
]


def expected_cleaned_rows(rows, indexed_rows, min_documents):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_counts = Counter(
        key
        for _, text in {row[:2] for row in indexed_rows}
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        dropped = [
            i
            for i, line in enumerate(lines)
            if normalize(line) and doc_counts[normalize(line)] >= min_documents
        ]
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        ), len(lines), dropped


def assert_index_matches_reference(index, indexed_rows, **options):
    result_df = index.clean(documents(index.spark, ROWS), **options).select(
        "doc_id", "text", "n_lines", "dropped_lines"
    )
    assert_rows_equal(
        result_df, list(expected_cleaned_rows(ROWS, indexed_rows, index.min_documents))
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    members, non_members = np.split(
        np.random.default_rng(0).integers(1 << 62, size=60_000), [6000]
    )
    cuckoo = CuckooFilter(CuckooFilter.of(members).to_bytes())
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.001
    )
    cuckoo.delete(members[:3000])
    assert (
        cuckoo.contains(members[3000:]).all()
        and cuckoo.contains(members[:3000]).mean() < 0.002
    )
    assert not cuckoo.insert(non_members)


def test_incremental_inserts_and_deletes_match_full_recompute(spark, out):
    index = LineIndex(spark, out, min_documents=4, shards=3)
    index.insert(documents(spark, ROWS[:20]))
    assert_index_matches_reference(index, ROWS[:20])
    index.insert(documents(spark, ROWS[10:]))
    assert_index_matches_reference(index, ROWS)
    assert_index_matches_reference(index, ROWS, max_broadcast_bytes=0)

    reopened = LineIndex(spark, out)
    reopened.delete(documents(spark, [*ROWS[5:45], (1000, make_page(0))]))
    reopened.compact()
    assert reopened.min_documents == 4
    assert_index_matches_reference(reopened, ROWS[:5] + ROWS[45:])
    reopened.delete(documents(spark, ROWS))
    assert_index_matches_reference(reopened, [])


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 40, 0])
def test_false_positive_lines_are_kept_for_any_broadcast_limit(
    spark, out, max_broadcast_bytes
):
    common_text = "\n".join(f"common {i}" for i in range(8))
    index = LineIndex(spark, out, min_documents=2, shards=1)
    index.insert(documents(spark, [(1, common_text), (2, common_text)]))
    # Use enough unindexed lines that even this tiny filter returns a dozen or more false positives.
    docs = documents(spark, [(3, "\n".join([common_text, *map(str, range(300_000))]))])
    assert index.clean(docs, max_broadcast_bytes).select("dropped_lines").first()[
        0
    ] == list(range(8))


def test_failed_update_leaves_index_unchanged(spark, out, monkeypatch):
    index = build_line_index(documents(spark, ROWS[:30]), 4, out)
    monkeypatch.setattr(LineIndex, "_updated_filters", None)
    with pytest.raises(TypeError):
        index.insert(documents(spark, ROWS))
    assert_index_matches_reference(index, ROWS[:30])


def test_drop_common_lines_preserves_schema_and_updates_n_chars(spark):
    docs = documents(spark, ROWS).withColumn("n_chars", lit(-1).cast("long"))
    result_df = drop_common_lines(docs)
    assert result_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, len(text), "lines")
        for doc_id, text, *_ in expected_cleaned_rows(ROWS, ROWS, 10)
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "n_chars", "lines"), expected)
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_report_matches_specification_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(
            build_specification_sql("common_lines")
        ).fetchall()
    assert_rows_equal(jobs.common_lines(spark, medium_data), expected)
