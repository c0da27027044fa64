"""Tests comparing the generic operators with brute-force results on multi-partition input."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from casemill.operators import expectations
from casemill.operators.chains import resolve_chains
from casemill.operators.combine import diff_rows, max_row_per_key
from casemill.operators.conversion import (
    AMOUNT,
    AVERAGE,
    COUNT,
    count_conversion_outcomes,
    convert_columns,
)
from casemill.operators.joins import flag_matches, spread_join
from casemill.operators.ordering import (
    add_row_numbers,
    row_number_per_group,
    add_running_total,
    add_group_slices,
    top_n_per_group,
)
from casemill.operators.profile import profile_text_columns
from casemill.operators.spelling import find_nearest_spelling
from casemill.session import configured
from tests.support import (
    LARGE_DATA_CONF,
    make_df,
    sort_rows,
    collect_rows,
    collect_values,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize(("nulls_match", "expected"), [(False, [1]), (True, [1, None])])
def test_null_join_keys_match_only_when_enabled(spark, nulls_match, expected):
    df = make_df(spark, "key long", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "key int", [(1,), (None,)])
    assert (
        collect_values(
            spread_join(df, lookup_df, ["key"], nulls_match=nulls_match), "key"
        )
        == expected
    )


def test_flag_matches_does_not_duplicate_rows(spark):
    df = make_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_rows(flag_matches(df, lookup_df, ["key"], "found")) == [
        (1, True),
        (2, False),
        (None, False),
    ]


def test_max_row_per_key_returns_whole_row_and_sorts_nulls_lowest(spark):
    df = make_df(
        spark,
        "key int, a int, b int",
        [(1, 2, None), (1, 1, 9), (1, None, 9), (2, 5, None), (2, 5, -1)],
    )
    max_rows_df = max_row_per_key(df, ["key"], ["a", "b"], F.count("*").alias("rows"))
    assert collect_rows(max_rows_df) == [(1, 2, None, 3), (2, 5, -1, 2)]


def test_diff_rows_counts_duplicates(spark):
    left_df = make_df(spark, "a int", [(1,), (1,), (None,), (2,)])
    right_df = make_df(spark, "a int", [(1,), (None,), (3,)])
    assert collect_rows(diff_rows(left_df, right_df, "left", "right")) == [
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, partitions):
    rng = Random(1)
    names = [
        (rng.choice([None, "same", "same", str(rng.random())]),) for _ in range(500)
    ]
    df = make_df(spark, "name string", names).repartition(partitions)
    numbered_df = add_row_numbers(df, [asc_nulls_last("name")], "key", start=10)
    assert collect_rows(numbered_df, "key", "name") == [
        (key, *name) for key, name in enumerate(sort_rows(names), 10)
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        add_row_numbers(make_df(spark, "name string", []), ["name"], "key").count() == 0
    )


def test_running_totals_accumulate_across_slices(spark):
    rng = Random(2)
    group_sizes = {None: 200, 1: 3, 2: 400}
    groups = {
        group: [rng.randrange(-5, 9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    df = make_df(
        spark,
        "g int, at int, v int",
        [(g, i, v) for g in groups for i, v in enumerate(groups[g])],
    )
    totals_df = add_running_total(
        add_group_slices(df, ["g"], ["at"]), ["g"], ["at"], col("v"), "total"
    )
    expected = [
        (g, i, total)
        for g, values in groups.items()
        for i, total in enumerate(accumulate(values))
    ]
    assert collect_rows(totals_df, "g", "at", "total") == sort_rows(expected)


def test_row_numbers_restart_in_each_group(spark):
    df = spark.range(300).select((col("id") < 250).alias("g"), "id")
    ranked_df = row_number_per_group(df, ["g"], [desc("id")], "rank")
    assert collect_rows(ranked_df, "id", "rank") == [
        (i, (250 if i < 250 else 300) - i) for i in range(300)
    ]


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group_below_and_above_group_limit_threshold(spark, count):
    top_df = top_n_per_group(
        spark.range(2000).withColumn("g", col("id") < 0), ["g"], ["id"], count, "rank"
    )
    assert collect_rows(top_df, "id", "rank") == [(i, i + 1) for i in range(count)]


def walk(edges, node):
    hops = 0
    while node in edges and hops <= len(edges):
        node, hops = edges[node], hops + 1
    return (None, None) if node in edges else (node, hops)


def test_resolve_chains_handles_long_chains_trees_and_cycles(spark):
    rng = Random(4)
    graphs = {
        1: {node: node + 1 for node in range(700)},
        2: {node: rng.randrange(210) for node in range(200)},
        3: {0: 0, 1: 2, 2: 1, 3: 1, 4: 9},
    }
    edges_df = make_df(
        spark,
        "scope int, node int, target int",
        [(scope, *edge) for scope in graphs for edge in graphs[scope].items()],
    )
    expected = [
        (scope, node, *walk(graphs[scope], node))
        for scope in graphs
        for node in graphs[scope]
    ]
    assert collect_rows(resolve_chains(edges_df, ["scope"])) == expected


def test_resolve_chains_handles_empty_input(spark):
    assert resolve_chains(make_df(spark, "node int, target int", [])).count() == 0


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    previous_costs[column] + 1,
                    costs[-1] + 1,
                    previous_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_nearest_spelling_matches_brute_force(spark):
    rng, alphabet = Random(5), "ABÉ €\U0001f332"

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word

    candidates = {
        size: {"".join(rng.choices(alphabet, k=size)) for _ in range(4)}
        for size in (*range(19), 40)
    }
    queries = {
        (scope, add_typos(word))
        for scope in candidates
        for word in sorted(candidates[scope])
        for _ in range(60)
    }
    nearest = {
        (scope, word): min(
            (edit_distance(word, name), name) for name in candidates[scope]
        )
        for scope, word in queries
    }
    candidates_df = make_df(
        spark,
        "scope int, word string",
        [(scope, word) for scope in candidates for word in candidates[scope]],
    )
    matches_df = find_nearest_spelling(
        make_df(spark, "scope int, word string", queries),
        candidates_df,
        ["scope"],
        "word",
    )
    expected = [
        (*key, name, distance)
        for key, (distance, name) in nearest.items()
        if distance <= 2
    ]
    assert collect_rows(matches_df) == sorted(expected)


def test_nearest_spelling_matches_brute_force_with_many_similar_names(spark):
    rng = Random(6)
    candidates, queries = (
        {"N" + "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(300)}
        for alphabet in ("ABCDEFG", "ABXYZ")
    )
    nearest = {
        word: min((edit_distance(word, name), name) for name in candidates)
        for word in queries
    }
    matches_df = find_nearest_spelling(
        *(
            make_df(spark, "scope int, word string", [(0, word) for word in words])
            for words in (queries, candidates)
        ),
        ["scope"],
        "word",
    )
    assert collect_rows(matches_df) == sorted(
        (0, word, name, distance)
        for word, (distance, name) in nearest.items()
        if distance <= 2
    )


CELLS = [
    ("13,228", "$1,000.125", "$2.5", "x"),
    ("100.5", "pending", "#DIV/0!", "y"),
    ("<10", " ", None, "z"),
]
CONVERSIONS = {"cases": COUNT, "paid": AMOUNT, "average": AVERAGE}


def test_each_conversion_type_applies_its_own_invalid_value_policy(spark):
    df = make_df(spark, "cases string, paid string, average string, note string", CELLS)
    converted_df = convert_columns(df, {**CONVERSIONS, "absent": COUNT})
    assert collect_rows(
        converted_df,
        "note",
        "cases",
        col("paid").cast("string"),
        "average",
        "error_columns",
    ) == [
        ("x", 13228, "1000.12", 2.5, ""),
        ("y", None, None, None, "cases,paid"),
        ("z", None, None, None, ""),
    ]
    assert collect_rows(count_conversion_outcomes(df, CONVERSIONS, [])) == [
        ("average", 1, 1, 1, 0),
        ("cases", 0, 1, 1, 1),
        ("paid", 1, 1, 0, 1),
    ]


def test_each_expectation_type_counts_and_lists_violations(spark):
    models = {
        "parent": make_df(spark, "key int", [(1,), (1,), (1,), (None,), (None,)]),
        "child": make_df(
            spark, "key int, size int", [(1, 1), (2, -1), (2, None), (None, 1)]
        ),
    }
    checks = [
        expectations.not_null("parent", "key"),
        expectations.unique("parent", "key"),
        expectations.expect_unique("parent", ["key"]),
        expectations.expect_unique("child", ["key", "size"]),
        expectations.expect_no_rows("child", "positive", col("size") < 0),
        expectations.expect_relationship("child", "key", "parent"),
    ]
    assert collect_rows(
        expectations.run_expectations(models, checks),
        "model",
        "test_name",
        "failures",
        "status",
    ) == [
        ("child", "grain_unique", 0, "PASS"),
        ("child", "positive", 1, "FAIL"),
        ("child", "relationships", 2, "FAIL"),
        ("parent", "grain_unique", 2, "FAIL"),
        ("parent", "not_null", 2, "FAIL"),
        ("parent", "unique", 1, "FAIL"),
    ]
    assert collect_rows(checks[-1].offenders(models)) == [(2, 2)]
    with pytest.raises(
        expectations.ExpectationError, match="child.key fails relationships 2 times"
    ):
        expectations.assert_expectations(models, checks[-1:])


def test_profile_is_exact_except_for_approximate_distinct_count(spark):
    rng = Random(6)
    values = [
        rng.choice([None, "", "\xa0 ", *[f"é{rng.randrange(10**5)}"] * 9])
        for _ in range(60_000)
    ]
    df = make_df(
        spark,
        "filled string, void string, number int",
        [(value, None, 1) for value in values],
    )
    populated_profile, all_null_profile = collect_rows(profile_text_columns(df))
    counts = Counter(values)
    distinct_values = set(values) - {None}
    assert populated_profile[:-1] == (
        "filled",
        len(values),
        counts[None],
        counts[""] + counts["\xa0 "],
        "",
        max(distinct_values),
        6,
    )
    assert populated_profile[-1] == pytest.approx(len(distinct_values), rel=0.03)
    assert all_null_profile == (
        "void",
        len(values),
        len(values),
        0,
        None,
        None,
        None,
        0,
    )
