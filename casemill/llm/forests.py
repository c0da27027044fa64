"""Link similar members within groups of any size, without enumerating all pairs.

Each task receives tiles (sets of rows with bounded total weight), compares their members in memory,
and returns only a spanning forest. A group that exceeds one tile is hash-partitioned into slices, and
a small sample of its members, the hub, is replicated to every slice. Members that connect to the hub's
largest component are thereby connected across slices, so a large cluster of near-duplicates takes
linear work. The remaining members (`is_stray`) are then compared with every slice, so no link is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from casemill.operators.joins import join_on, spread_join
from casemill.sources.store import materialize

# Takes a batch of complete tiles and returns a vectorized predicate for whether pairs of row indices are
# linked. Pairs never cross tiles, and within one call all pairs from a tile have the same first row.
Linker = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_HUB_MEMBERS = 32


def link_within_groups(members: DataFrame, linker: Linker) -> DataFrame:
    """Return edges (node, root) with the same connected components as the set of all linked pairs within groups.

    `members` must have `group`, `node`, the member's `weight` as a fraction of one tile, the group's
    `size` and `group_weight`, and any columns that `linker` reads. It is scanned more than once.
    """
    num_slices = ceil("group_weight")
    slice_id = pmod(xxhash64("node"), num_slices)
    target_slices = when(_is_hub_member(), sequence(lit(0), num_slices - 1)).otherwise(
        array(slice_id)
    )
    sliced = members.withColumn("slice", explode(target_slices))
    forests = materialize(
        _build_tile_forests(sliced, xxhash64("group", "slice"), linker)
    )
    unresolved = forests.filter("is_stray").select("group", "node")
    if unresolved.isEmpty():
        return forests.select("node", "root")

    large_group_members = members.filter(num_slices > 1)
    unresolved = materialize(
        join_on(large_group_members, unresolved, ["group", "node"], "left_semi")
    )
    bundle_counts = materialize(
        unresolved.groupBy("group").agg(ceil(F.sum("weight")).alias("bundles"))
    )
    replicated_unresolved = spread_join(
        unresolved, bundle_counts, ["group"]
    ).withColumns(
        {
            "slice": explode(sequence(lit(0), num_slices - 1)),
            "bundle": pmod(xxhash64("node"), "bundles"),
        }
    )
    replicated_members = spread_join(
        large_group_members, bundle_counts, ["group"]
    ).withColumns(
        {"slice": slice_id, "bundle": explode(sequence(lit(0), col("bundles") - 1))}
    )
    cross_slice_forests = _build_tile_forests(
        replicated_unresolved.unionByName(replicated_members),
        xxhash64("group", "slice", "bundle"),
        linker,
    )
    return forests.union(cross_slice_forests).select("node", "root")


def build_spanning_forest(
    tile_ids: np.ndarray, row_indices: np.ndarray, are_linked: Callable
) -> np.ndarray:
    """Return the first row of the connected component for each row in `row_indices`, and -1 for all other rows.

    Runs a breadth-first search in all tiles at once. Each row is compared only with rows that are
    still unvisited.
    """
    roots = np.full(len(tile_ids), -1)
    unvisited, frontier = row_indices, row_indices[:0]
    while len(unvisited):
        frontier = frontier[np.isin(tile_ids[frontier], tile_ids[unvisited])]
        queue = np.concatenate([frontier, unvisited])
        active_tiles, heads = np.unique(tile_ids[queue], return_index=True)
        pivots = queue[heads]
        roots[pivots] = np.where(roots[pivots] < 0, pivots, roots[pivots])
        unvisited = unvisited[roots[unvisited] < 0]
        row_pivots = pivots[np.searchsorted(active_tiles, tile_ids[unvisited])]
        is_linked = are_linked(row_pivots, unvisited)
        roots[unvisited[is_linked]] = roots[row_pivots[is_linked]]
        frontier = np.concatenate(
            [np.delete(frontier, heads[heads < len(frontier)]), unvisited[is_linked]]
        )
        unvisited = unvisited[~is_linked]
    return roots


def _is_hub_member() -> Column:
    return pmod(xxhash64("group", "node"), "size") < _HUB_MEMBERS


def _build_tile_forests(
    members: DataFrame, tile_key: Column, linker: Linker
) -> DataFrame:
    partitioned = (
        members.withColumn("tile", tile_key)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    flagged = partitioned.withColumns(
        {"in_hub": _is_hub_member(), "is_sliced": col("group_weight") > 1}
    )
    return flagged.mapInArrow(
        partial(_link_tiles, linker),
        "group long, node long, root long, is_stray boolean",
    )


def _link_tiles(
    linker: Linker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        _, tile_ids = np.unique(batch["tile"].to_numpy(), return_inverse=True)
        is_sliced, in_hub = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_sliced", "in_hub")
        )
        are_linked = linker(batch)
        row_indices = np.arange(len(batch))
        roots = build_spanning_forest(tile_ids, row_indices, are_linked)

        # All slices of a group share the same hub, so they pick the same representative of its largest component.
        hub_rows = row_indices[is_sliced & in_hub]
        hub_roots, component_sizes = np.unique(
            build_spanning_forest(tile_ids, hub_rows, are_linked)[hub_rows],
            return_counts=True,
        )
        roots_by_size = hub_roots[np.argsort(-component_sizes, kind="stable")]
        representatives = roots_by_size[
            np.unique(tile_ids[roots_by_size], return_index=True)[1]
        ]
        is_unresolved = is_sliced & ~np.isin(roots, roots[representatives])

        edges = {
            "group": batch["group"],
            "node": batch["node"],
            "root": batch["node"].take(roots),
            "is_stray": is_unresolved,
        }
        yield pa.record_batch(edges).filter((roots != row_indices) | is_unresolved)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `tile` so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)
