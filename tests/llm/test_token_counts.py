from random import Random

import pytest
import sentencepiece

from casemill.llm import jobs
from casemill.llm.bpe import PrefixTokenCounter
from casemill.llm.token_counts import (
    get_default_model_path,
    token_count,
    prefix_token_count,
    truncated_to,
    with_prefix_tokens,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=get_default_model_path())


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(get_default_model_path())


@pytest.mark.parametrize("texts", [3, 600])
def test_prefix_token_counts_match_sentencepiece(library, counter, texts):
    rng = Random(texts)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(library.vocab_size())
    ]
    alphabets = [
        pieces,
        " ",
        " a",
        "ab",
        "=-*. ",
        "etaoin",
        ["<s>", "</s>", "<0x41>", "▁", "\n", "\x00", "ﬁ", "\U0001f9ea", " "],
    ]
    for alphabet in alphabets:
        samples = [
            "".join(rng.choices(alphabet, k=rng.randrange(50)))[:70]
            for _ in range(texts)
        ]
        prefixes = [text[:end] for text in samples for end in range(len(text) + 1)]
        assert counter.count_prefixes(samples).tolist() == list(
            map(len, library.encode(prefixes, num_threads=1))
        )


def test_token_count_handles_edge_cases_and_empty_input(spark, library):
    counts_df = with_prefix_tokens(documents(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        counts_df.select("doc_id", token_count(), "row"),
        [(row[0], len(library.encode(row[1] or "")), "row") for row in EDGE_CASE_ROWS],
    )
    assert with_prefix_tokens(documents(spark, [])).count() == 0


def test_persisted_prefix_counts_support_any_token_budget(spark, library, out):
    text = "Internationalization is understandably hard. \U0001f9ea"
    with_prefix_tokens(documents(spark, [(1, text)])).write.parquet(out)
    counts = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    budgets = range(max(counts) + 2)
    longest_prefixes = [
        text[: max(end for end, count in enumerate(counts) if count <= budget)]
        for budget in budgets
    ]
    columns = [
        *map(truncated_to, budgets),
        truncated_to(-1),
        prefix_token_count(9),
        prefix_token_count(999),
    ]
    assert list(spark.read.parquet(out).select(columns).first()) == [
        *longest_prefixes,
        None,
        counts[9],
        counts[-1],
    ]


def test_token_budget_report_matches_sentencepiece_on_sample_corpus(
    spark, library, medium_data
):
    rows = spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    counts = map(len, library.encode([row.text for row in rows]))
    expected = [
        (row.doc_id, len(row.text.encode()), count, count > 4096)
        for row, count in zip(rows, counts)
    ]
    assert_rows_equal(
        jobs.token_budget(spark, medium_data).drop("chars_within_limit"), expected
    )
