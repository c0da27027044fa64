from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from casemill.llm import jobs
from casemill.llm.components import connected_components
from casemill.llm.forests import build_spanning_forest
from casemill.llm.minhash import HammingIndex
from casemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from casemill.session import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    assert_rows_equal,
    split_words,
)
from tests.support import LARGE_DATA_CONF, get_final_plan


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    tokenized_docs = [split_words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]

    def meets_jaccard_threshold(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= threshold_percent * (
            len(left) + len(right) - n_shared
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    for row, shingles, component in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield row[0], len(shingles), min_doc_id, row[0] == min_doc_id


def make_near_duplicate_texts(seed, n_texts):
    """Generate texts by editing a few words of an earlier one, giving similarities above and below the threshold."""
    rng = Random(seed)
    texts = [prose(seed, 120).split()]
    for _ in range(n_texts - 1):
        words = list(rng.choice(texts[:3] if rng.random() < 0.7 else texts))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_signatures_within_hamming_radius_always_share_a_key(similarity):
    index = HammingIndex.for_similarity(similarity, 1e-4)
    rng = np.random.default_rng(0)
    for closest_chunk in range(index.chunks):
        signatures = np.tile(
            rng.integers(256, size=index.length, dtype=np.uint8), (2, 1)
        )
        for i, chunk in enumerate(signatures[1].reshape(index.chunks, -1)):
            chunk[
                rng.choice(index.width, 1 if i == closest_chunk else 2, replace=False)
            ] ^= 1
        assert np.count_nonzero(signatures[0] != signatures[1]) == index.radius
        assert len(np.intersect1d(*index.keys(signatures))) == 1


def test_clique_requires_linear_number_of_comparisons():
    compared = []
    roots = build_spanning_forest(
        np.zeros(500, int),
        np.arange(500),
        lambda left, _: compared.extend(left) or left >= 0,
    )
    assert not roots.any() and len(compared) == 499


def test_connected_components_on_path_and_star_graphs(spark):
    rng = Random(3)
    path_nodes = rng.sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(200, edges))
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "node long, root long")),
        expected,
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85, tile_members=40)]
)
def test_components_match_brute_force_for_any_tile_size(spark, similarity):
    texts = [
        *make_near_duplicate_texts(1, 240),
        *make_near_duplicate_texts(2, 12),
        *[prose(3, 40)] * 30,
        "a B",
        "A  b",
        "b a",
        "one",
    ]
    rows = [*zip(Random(0).sample(range(800), len(texts)), texts), *EDGE_CASE_ROWS]
    expected = brute_force_near_duplicates(
        rows, similarity.shingle_words, similarity.percent
    )
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), similarity), list(expected)
    )


def test_keeps_one_row_per_component(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (2000, prose(906, 29_000), "a")])
    expected_dropped = {(2000, prose(906, 29_000)), (None, prose(910, 70))}
    assert_rows_equal(
        drop_near_duplicates(docs),
        [tuple(row) for row in set(docs.collect()) if row[:2] not in expected_dropped],
    )


def test_skewed_duplicates_are_salted_and_deduplicated(spark):
    unique_rows = [(seed, prose(seed, 40)) for seed in range(60)]
    docs = documents(
        spark, [*unique_rows, *[unique_rows[0]] * 200, *[(99, prose(1, 40))] * 200]
    )
    with configured(spark, LARGE_DATA_CONF):
        deduplicated_df = drop_near_duplicates(
            docs.withColumn("tags", create_map(lit("a"), lit(1)))
        )
        assert_rows_equal(deduplicated_df.select("doc_id", "text"), unique_rows)
        plan = get_final_plan(deduplicated_df)
    assert "_salt" in plan and "Window" not in plan


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_corpus(spark, small_data):
    rows = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    assert_rows_equal(
        jobs.near_duplicate_components(spark, small_data),
        list(brute_force_near_duplicates(rows, 3, 85)),
    )
