"""Skew-aware joins that stay parallel when one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from casemill.functions.logic import all_of
from casemill.operators.sizes import (
    estimate_input_bytes,
    is_small_input,
    get_shuffle_partitions,
    will_broadcast,
)

# Approximate size of the sample used to detect hot keys.
_SAMPLE_BYTES = 32 << 20

# Salts hash to partitions at random, so several small buckets balance better than one partition-sized bucket.
_SALTS_PER_PARTITION = 4

_HELPER_COLUMNS = ("_hot", "_salts", "_origin")


def join_on(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti join, preserving the column order of `rows`."""
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = (
        equal_null(*pair) if nulls_match else col(pair[0]) == col(pair[1])
        for pair in key_aliases.items()
    )
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), all_of(conditions), how
    ).drop(*key_aliases.values())


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join like `join_on`, salting hot keys to handle inputs of any size and skew.

    No broadcast is forced: Spark chooses one when the lookup is under its size threshold. Otherwise,
    the input is sampled eagerly to find the keys that would overload a shuffle partition, and those
    keys are salted. Sampling only affects partitioning; the result is always exact. It executes
    the plan of `rows`, and for an inner join that of `lookup`, so filter them first and pass the
    result of another join through `materialize_if_large`.

    Adaptive query execution alone is not enough. It measures compressed bytes, so it misses skew
    from identical rows, and it cannot split a join whose lookup was just aggregated by the same key.
    """
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*on).distinct()
    if is_small_input(rows) or will_broadcast(lookup):
        return join_on(rows, lookup, on, how, nulls_match)
    # Align the join key types so that both sides produce the same hash.
    lookup = lookup.withColumns(
        {name: col(name).cast(rows.schema[name].dataType) for name in on}
    )
    left_hot_keys = _hot_keys(rows, on)
    # Salting the lookup requires replicating `rows`, which is only safe in an inner join.
    right_hot_keys = _hot_keys(lookup, on) if how == "inner" else {}
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("_first_salt")
        rows, lookup = _salt_hot_keys(rows, lookup, on, left_hot_keys, salt_columns[-1])
    if right_hot_keys:
        salt_columns.append("_second_salt")
        lookup, rows = _salt_hot_keys(
            lookup, rows, on, right_hot_keys, salt_columns[-1]
        )
    return join_on(rows, lookup, [*on, *salt_columns], how, nulls_match).drop(
        *salt_columns
    )


def flag_matches(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    flag_column: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column marking rows whose key exists in `lookup`. Duplicate lookup keys cause no fan-out."""
    keys = lookup.select(*on).distinct().withColumn(flag_column, lit(True))
    return spread_join(rows, keys, on, "left", nulls_match).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def _hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map key hash to salt count for each key with more than one partition's share of the rows.

    There are always fewer hot keys than partitions.
    """
    num_partitions = get_shuffle_partitions(rows)
    sample = rows.sample(
        _SAMPLE_BYTES / max(estimate_input_bytes(rows), _SAMPLE_BYTES), seed=0
    )
    # The rollup adds the grand total, which sorts first.
    counts = sample.select(xxhash64(*on).alias("key")).rollup("key").count()
    top_counts = counts.orderBy(desc("count"), asc_nulls_first("key")).take(
        num_partitions
    )
    skew_factors = {
        key: count * num_partitions / top_counts[0]["count"]
        for key, count in top_counts[1:]
    }
    return {
        key: math.ceil(skew * _SALTS_PER_PARTITION)
        for key, skew in skew_factors.items()
        if skew > 1
    }


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_counts: dict[int, int],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row of `skewed_df`, and replicate `other_df` rows once per salt of their key."""
    values_sql = ", ".join(f"({key}L, {count})" for key, count in salt_counts.items())
    hot_keys = broadcast(
        skewed_df.sparkSession.sql(f"VALUES {values_sql} AS hot(_hot, _salts)")
    )
    num_salts = coalesce("_salts", lit(1))
    salt_exprs = (col("_origin") % num_salts, explode(sequence(lit(0), num_salts - 1)))
    return tuple(
        side.join(hot_keys, xxhash64(*on) == col("_hot"), "left")
        .withColumn(name, salt)
        .drop(*_HELPER_COLUMNS)
        for side, salt in zip((_add_origin_id(skewed_df), other_df), salt_exprs)
    )


def _add_origin_id(rows: DataFrame) -> DataFrame:
    """Add `_origin`, an integer that distributes even identical rows and is stable across task retries.

    For rows read directly from Parquet, it is derived from their position in the file. The partition ID
    would work, but Spark treats it as nondeterministic, which blocks predicate pushdown to the scan.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        position_hash = xxhash64(metadata["file_size"], metadata["row_index"])
        return rows.withColumn("_origin", pmod(position_hash, lit(1 << 30)).cast("int"))
    except AnalysisException:
        return rows.withColumn("_origin", spark_partition_id())
