from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import avg, col

from casemill.llm import jobs
from casemill.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
    run_cascade,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    assert_rows_equal,
    split_words,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts keyed by the one rule each is designed to fail. The None entry passes every rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repeated_words": " ".join([prose(2, 12)] * 2 + [prose(3, 30)]),
    "repeated_lines": "\n".join([prose(4, 60), *["home"] * 5, " ", " "]),
    "symbols": prose(5, 40).replace(" ", " | "),
    "capitals": prose(6, 40).upper(),
    "digits": " ".join(map(str, range(1000, 1040))),
    "word_length": " ".join(prose(seed, 5).replace(" ", "") for seed in range(30)),
    "insults": prose(7, 60) + " you Stupid, worthless machine!",
    None: prose(8, 200),
}


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_reference(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        *((seed, prose(seed, 300, vocabulary=2)) for seed in range(20, 30)),
        *EDGE_CASE_ROWS,
    ]
    result_df = evaluate_quality(documents(spark, rows), measures=MEASURES)
    assert_rows_equal(
        result_df.select("doc_id", *MEASURES),
        [(row[0], *measure(row[1])) for row in rows],
    )


def test_each_rule_rejects_its_text_regardless_of_rule_order():
    for rules in (RULES, RULES[::-1]):
        assert run_cascade(rules, (), pa.array(LOW_QUALITY_TEXTS.values())).field(
            "rejected_by"
        ).to_pylist() == list(LOW_QUALITY_TEXTS)


def test_rules_skip_texts_rejected_by_earlier_rules():
    batch_sizes = []
    spy_rule = Rule(
        "witness",
        lambda measures: batch_sizes.append(len(measures.texts))
        or measures.n_words < 0,
    )
    run_cascade(
        [spy_rule, RULES[0], spy_rule, *RULES, spy_rule],
        (),
        pa.array(LOW_QUALITY_TEXTS.values()),
    )
    assert batch_sizes == [len(LOW_QUALITY_TEXTS), len(LOW_QUALITY_TEXTS) - 1, 1]


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    rules = [
        Rule("never", lambda measures: measures.n_words < 0),
        Rule(
            "slow", lambda measures: measures.n_words < 80 + 0 * sum(range(3_000_000))
        ),
        Rule("quick", lambda measures: measures.n_words < 40),
    ]
    profiles = profile_rules(
        documents(spark, [(size, prose(size, size)) for size in range(100)]), rules
    )
    assert [(profile.rule.name, profile.rejection) for profile in profiles] == [
        ("quick", 0.4),
        ("slow", 0.8),
        ("never", 0),
    ]


def test_drop_low_quality_preserves_passing_rows_and_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected_df = docs.filter(
        "text IS NOT NULL AND (doc_id IS NULL OR doc_id IN (-5, 906, 908))"
    )
    assert_rows_equal(
        drop_low_quality(docs), [tuple(row) for row in expected_df.collect()]
    )
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_rules_agree_with_quality_labels(spark, medium_data):
    labelled_df = jobs.quality_cascade(spark, medium_data).join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("toxic = 0")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.1
    assert labelled_df.filter("base_failed AND kept").isEmpty()
