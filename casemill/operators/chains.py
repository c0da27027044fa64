"""Resolve chains of links of any depth by pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    zeroifnull,
)

from casemill.operators.combine import union_all
from casemill.operators.joins import spread_join
from casemill.operators.sizes import will_broadcast
from casemill.sources.store import materialize

# When the links are small enough to broadcast, extra jumps per iteration need no shuffle and save whole iterations.
_SMALL_INPUT_JUMPS = 3


def resolve_chains(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each node to the end of its chain.

    `links` has one row per `scope` and `node`, pointing to a non-null `target`. A chain ends at a
    target that is not itself a node. The result has one row per node, with that `end` and the number
    of `hops` to it; both are null if the chain leads into a cycle.

    Each iteration advances the unresolved nodes along paths that other nodes have already traversed, so
    the iteration count is logarithmic in the length of the longest chain. Chains of every length up to
    the longest exist, so once an iteration resolves no nodes, only cycles remain.
    """
    unresolved = links.select(
        *scope,
        "node",
        "target",
        lit(1).cast("long").alias("hops"),
        lit(False).alias("finished"),
    )
    resolved_dfs = []
    while True:
        pointers = union_all(unresolved, *resolved_dfs).select(
            *scope,
            col("node").alias("target"),
            struct("target", "hops", "finished").alias("onward"),
        )
        for _ in range(_SMALL_INPUT_JUMPS if will_broadcast(pointers) else 1):
            unresolved = _jump_pointers(unresolved, pointers, scope)
        advanced = materialize(unresolved)
        resolved_dfs.append(advanced.filter("finished"))
        unresolved = advanced.filter(~col("finished"))
        any_resolved, all_resolved = advanced.agg(
            bool_or("finished"), bool_and("finished")
        ).first()
        if all_resolved or not any_resolved:
            resolved = union_all(*resolved_dfs).select(
                *scope, "node", col("target").alias("end"), "hops"
            )
            return union_all(resolved, unresolved.select(*scope, "node"))


def _jump_pointers(
    nodes: DataFrame, pointers: DataFrame, scope: Sequence[str]
) -> DataFrame:
    return spread_join(nodes, pointers, [*scope, "target"], "left").select(
        *scope,
        "node",
        coalesce("onward.target", "target").alias("target"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
        coalesce("onward.finished", lit(True)).alias("finished"),
    )
