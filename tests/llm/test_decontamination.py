import re
from random import Random

import numpy as np
import pytest

from casemill.llm import jobs
from casemill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from casemill.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    assert_rows_equal,
    sha256,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, ngram_size):
    """Yield the expected contamination per document by matching every benchmark n-gram at every position."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add("" if item_id is None else str(item_id))
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


@pytest.mark.parametrize("alphabet", [1, 2, 50, 1 << 40])
def test_suffixes_are_sorted(alphabet):
    rng = Random(alphabet)
    codes = [rng.randint(1, alphabet) for _ in range(150)] * 3 + [0, 0, 0]
    assert SuffixArray(np.array(codes)).positions.tolist() == sorted(
        range(len(codes)), key=lambda start: codes[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rows = [
        *((seed, prose(seed, 60, vocabulary=3)) for seed in range(40)),
        (50, "Don't-STOP,me_now"),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (seed, prose(100 + seed, 5 + 3 * seed, vocabulary=3)) for seed in range(12)
    ]
    items += [
        (20, "don t stop"),
        (20, "ONE"),
        (None, "ab " * 40),
        (21, None),
        (22, "?!"),
        (23, prose(910, 30)),
    ] * 2
    result_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        7,
        block_bytes,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        list(brute_force_contamination(rows, items, 7)),
    )


def test_reports_longest_matches_with_offsets(spark):
    item_words = prose(1, 40).split()
    rows = [
        (1, " ".join(["x", "y", *item_words[5:30], "z", *item_words[:12]])),
        (2, " ".join(item_words[20:29])),
    ]
    docs = documents(spark, rows)
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(item_words)), (8, "w y w")], ITEMS_SCHEMA
    )
    matches = dict(
        find_contamination(docs, benchmark_df).select("doc_id", "matches").collect()
    )
    assert matches == {1: [(2, 25, "7"), (28, 12, "7")], 2: []}
    assert_rows_equal(
        find_longest_matches(docs, benchmark_df),
        [("7", 25, 1, 2, 5), ("8", 1, 1, 1, 1)],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df),
        [tuple(docs.filter("doc_id = 2").first())],
    )


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], ITEMS_SCHEMA)
    single_item_df = spark.createDataFrame([(1, "one")], ITEMS_SCHEMA)
    assert drop_contaminated(documents(spark, EDGE_CASE_ROWS), empty_df).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(documents(spark, []), single_item_df).count() == 0
    assert drop_contaminated(documents(spark, [(1, None)]), single_item_df).count() == 1


def test_report_matches_brute_force_on_sample_corpus(spark, medium_data):
    rows, items = (
        spark.read.parquet(f"{medium_data}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (*fields, len(ids), sha256(",".join(ids)), contaminated)
        for *fields, ids, contaminated in brute_force_contamination(rows, items, 10)
    ]
    assert_rows_equal(
        jobs.benchmark_contamination(spark, medium_data).drop("longest_match"), expected
    )
