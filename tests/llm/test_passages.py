from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from casemill.llm import jobs
from casemill.llm.passages import remove_repeated_passages
from casemill.session import configured
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, split_words


def brute_force_passage_dedup(docs, window_size):
    rows = docs.select("doc_id", "text", xxhash64(coalesce("text", lit("")))).collect()
    occurrences_by_hash = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0], row[2])):
        words = split_words(row.text)
        for start in range(len(words) - window_size + 1):
            occurrences_by_hash[hash(tuple(words[start : start + window_size]))].append(
                (row, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in filter(
        lambda group: len(group) > 1, occurrences_by_hash.values()
    ):
        for rank, (row, start) in enumerate(occurrences):
            repeated[row].update(range(start, start + window_size))
            removed[row].update(range(start, start + window_size) if rank else ())
    for row in rows:
        words = split_words(row.text)
        remaining = [word for i, word in enumerate(words) if i not in removed[row]]
        yield row.doc_id, len(words), len(repeated[row]), len(removed[row]), sorted(
            removed[row]
        ), remaining


def assert_matches_brute_force(result_df, docs, window_size):
    actual = [
        (
            *fields,
            [i for start, end in removed_spans for i in range(start, end)],
            split_words(text),
        )
        for *fields, removed_spans, text in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passage_dedup(docs, window_size), key=repr
    )


@pytest.mark.parametrize(
    ("size", "vocabulary", "batch"),
    [(12, 2, 10_000), (12, 2, 7), (7, 4, 50), (2, 60, 50)],
)
def test_matches_brute_force_when_many_windows_share_a_prefix(
    spark, size, vocabulary, batch
):
    docs = documents(
        spark, [(seed, prose(seed, seed * 3, vocabulary)) for seed in range(40)]
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}
    ):
        assert_matches_brute_force(remove_repeated_passages(docs, size), docs, size)


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    shared_passage = prose(0, 50)
    rows = [
        (
            seed,
            f"{prose(seed, 30)} {shared_passage if seed % 3 else shared_passage[:-9]}\n{prose(-seed * 7 - 500, 9)}",
        )
        for seed in range(1, 90)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    assert_matches_brute_force(remove_repeated_passages(docs), docs, 50)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_preserves_text_outside_removed_passages(spark):
    docs = documents(spark, [(1, " a b  c d "), (2, "É\t\ta\nb c d\r\nx"), (3, None)])
    texts = dict(remove_repeated_passages(docs, 4).select("doc_id", "text").collect())
    assert texts == {1: " a b  c d ", 2: "É\t\t\r\nx", 3: ""}


def test_report_matches_brute_force_on_sample_corpus(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    assert_matches_brute_force(jobs.repeated_passages(spark, small_data), docs, 50)
