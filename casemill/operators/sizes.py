"""DataFrame size estimates, used to choose between execution strategies that give the same result."""

from pyspark.sql import DataFrame

from casemill.sources.store import materialize


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source files and tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input size is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def will_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's estimate of the output size is within the broadcast threshold."""
    return _estimate_plan_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(df)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose input is large, so that it is computed once and its actual size is known.

    Spark estimates an aggregate to be about as large as its input. Joining it back to that input
    would shuffle the entire input, even if the aggregate turns out to have only a few rows.
    """
    return df if is_small_input(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
