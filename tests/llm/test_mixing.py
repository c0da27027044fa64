from collections import Counter

import pytest
from pyspark.sql.functions import col

from casemill.llm.mixing import MixConfig, solve_sampling_rates, mix_corpus, plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, split_words

# The data is skewed: source "b" has over a third of the rows.
ROWS = [
    *((seed, prose(seed, 20 + seed % 90), "abbbcBÉd"[seed % 8]) for seed in range(800)),
    *EDGE_CASE_ROWS,
    (999, "", "z"),
]


def expected_mixing_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    plan = plan_mix(documents(spark, ROWS)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    assert all(
        row.taken == row.copies * row.size and row.copies <= (2 if row.size else 0)
        for row in plan
    )
    source_sizes = {
        row.source: sum(other.size for other in plan if other.source == row.source)
        for row in plan
    }
    for source, target in expected_mixing_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )

    docs = documents(spark, ROWS[::-1], partitions=5)
    mixed_df = mix_corpus(docs)
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected = Counter(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )
    assert Counter(map(tuple, mixed_df.select("doc_id", "copy").collect())) == expected


def test_sampling_rates_rescale_priors_to_match_both_marginals(spark):
    docs = documents(spark, ROWS[:800]).withColumns(
        {"lang": col("doc_id") % 3, "worth": 1 + col("doc_id") % 5}
    )
    config = MixConfig(
        weights=(1,), scale=1.2, max_rate=2, prior="worth", also=("lang", {"0": 0.5})
    )
    plan = plan_mix(docs, config).toPandas().set_index("doc_id")
    expected_words = plan["rate"] * plan["size"]
    assert expected_words.groupby(plan["source"]).sum().tolist() == pytest.approx(
        [1.2 * plan["size"].sum() / 6] * 6, rel=1e-5
    )
    assert expected_words[plan.index % 3 == 0].sum() == pytest.approx(
        expected_words.sum() / 2, rel=1e-5
    )
    scale_factors = (plan["rate"] / (1 + plan.index % 5))[plan["rate"] < 2]
    assert (plan["rate"] == 2).any() and scale_factors.groupby(
        [plan["source"], scale_factors.index % 3 == 0]
    ).std().max() < 1e-9


def test_infeasible_target_raises(spark):
    cells_df = spark.createDataFrame(
        [("a", 10, 1.0)], "source string, words long, prior double"
    )
    with pytest.raises(ValueError, match="meet all targets"):
        solve_sampling_rates(
            cells_df,
            spark.createDataFrame([("a", 50.0)], "source string, target double"),
            {},
            2,
            max_steps=3,
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert [row.taken for row in plan_mix(documents(spark, rows)).collect()] == [
        0
    ] * len(rows)
