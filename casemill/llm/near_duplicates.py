"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node's signature is split into chunks, and each chunk yields one key per omitted symbol. Every
   pair within the index's Hamming radius shares a key and lands in the same bucket.
3. Pairs within the radius connect the nodes into candidate clusters. Full shingle sets are
   materialized only for these nodes.
4. In each candidate cluster, pairs within the radius are verified by exact Jaccard similarity, and the
   verified links define the final connected components.

`forests` handles buckets and clusters of any size exactly, without materializing pairs as rows. A true
link is missed only if its signatures fall outside the radius, with probability at most `miss_rate`.

Null, empty and wordless texts have no shingles and never match. Texts are shingled without truncation.
Rows with equal texts are linked regardless of id; rows that share only an id are not. A null doc_id
sorts last, so it becomes the component_id only if the component has no other id. Empty input produces
empty output. Other columns are ignored by `find_near_duplicates` and passed through by
`drop_near_duplicates`.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from casemill.llm.components import connected_components
from casemill.llm.documents import (
    KEY_COLUMNS,
    document_key_columns,
    map_batches,
    alias_columns,
    pack,
    apply_text_udf,
    to_struct_array,
    text,
    unpack,
)
from casemill.llm.forests import link_within_groups
from casemill.llm.minhash import HammingIndex, shingle_sets
from casemill.llm.shared_keys import lanes, filter_duplicate_keys
from casemill.llm.words import (
    matrix_to_binary,
    binary_to_matrix,
    expand_ranges,
    splitmix64,
)
from casemill.operators.joins import join_on, spread_join
from casemill.sources.store import materialize

# Each member is weighted as at least this many shingles, which bounds a tile's row count as well as its byte size.
_SHINGLES_PER_MEMBER = 1024


class SimilarityConfig(NamedTuple):
    """Matching settings. Texts match if their `shingle_words`-word shingles have at least `percent`% Jaccard similarity.

    `tile_members` limits how many members one task compares at a time and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-4
    tile_members: int = 1024

    @property
    def hamming_index(self) -> HammingIndex:
        return HammingIndex.for_similarity(self.percent / 100, self.miss_rate)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum doc_id) and a `kept` flag for each row."""
    component_id = when(isnull("keeper"), col("doc_id")).otherwise(col("keeper.doc_id"))
    result_columns = alias_columns(
        component_id=component_id, kept=equal_null("doc_id", component_id)
    )
    return _assign_representatives(docs, similarity).select(
        "doc_id", "n_shingles", *result_columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per component: the one with the minimum doc_id, with its duplicates removed.

    To avoid skew, duplicate rows are salted in the joins and partially deduplicated before being
    shuffled to the same task.
    """
    is_representative = (col("id") == col("keeper.id")) & (
        col("digest") == col("keeper.digest")
    )
    clustered = (
        _assign_representatives(docs, similarity)
        .where(isnotnull("keeper"))
        .select(*KEY_COLUMNS, is_representative.alias("is_keeper"))
    )
    duplicate_keys = materialize(
        clustered.groupBy(*KEY_COLUMNS, "is_keeper")
        .count()
        .where("NOT is_keeper OR count > 1")
    )
    rows = pack(docs, **document_key_columns())
    if duplicate_keys.where("count > 1").isEmpty():
        return unpack(join_on(rows, duplicate_keys, KEY_COLUMNS, "left_anti"))
    duplicated_representatives = spread_join(
        rows, duplicate_keys.where("is_keeper"), KEY_COLUMNS, "left_semi"
    )
    return unpack(
        spread_join(rows, duplicate_keys, KEY_COLUMNS, "left_anti").unionByName(
            duplicated_representatives.dropDuplicates(KEY_COLUMNS)
        )
    )


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ids, n_shingles and `keeper`: its component's first document, or null for singletons."""
    index = similarity.hamming_index
    sketch = apply_text_udf(
        partial(_compute_sketches, similarity, index),
        "n_shingles long, content binary, signature binary",
    )
    with_sketches = docs.select(
        "doc_id",
        *alias_columns(
            **document_key_columns(), sketch=sketch, place=monotonically_increasing_id()
        )
    )
    rows = materialize(
        with_sketches.select("doc_id", *KEY_COLUMNS, "place", "sketch.*")
    )
    first_doc = F.min(struct(*KEY_COLUMNS, "doc_id"))
    nodes = materialize(
        rows.where("n_shingles > 0")
        .groupBy("content", "n_shingles", "signature")
        .agg(*alias_columns(node=F.min("place"), first=first_doc, rows=count("*")))
    )
    candidate_clusters = connected_components(
        _find_candidate_links(nodes, similarity, index)
    )
    components = connected_components(
        _verify_candidate_links(docs, nodes, candidate_clusters, similarity, index)
    )

    duplicate_nodes = join_on(
        nodes, _add_root_members(components), ["node"], "left"
    ).where("root IS NOT NULL OR rows > 1")
    clustered = materialize(
        duplicate_nodes.select(
            "content", "first", coalesce("root", "node").alias("root")
        )
    )
    representatives = spread_join(
        clustered,
        clustered.groupBy("root").agg(F.min("first").alias("keeper")),
        ["root"],
        "left",
    )
    return spread_join(
        rows,
        materialize(representatives.select("content", "keeper")),
        ["content"],
        "left",
    )


def _find_candidate_links(
    nodes: DataFrame, similarity: SimilarityConfig, index: HammingIndex
) -> DataFrame:
    signatures = nodes.select("node", "signature")
    keys = map_batches(
        signatures, partial(_keys, index), "key long, lane int, node long"
    )
    bucket_entries = materialize(filter_duplicate_keys(keys))
    # Similar signatures share many keys, so buckets with the same minimum node are searched as one group.
    bucket_groups = bucket_entries.groupBy("key").agg(F.min("node").alias("group"))
    group_nodes = materialize(
        spread_join(bucket_entries, bucket_groups, ["key"], "left")
        .select("group", "node")
        .distinct()
    )
    with_sizes = spread_join(
        group_nodes,
        group_nodes.groupBy("group").agg(count("*").alias("size")),
        ["group"],
        "left",
    )
    members = materialize(join_on(with_sizes, signatures, ["node"]))
    weights = {
        "weight": lit(1 / similarity.tile_members),
        "group_weight": col("size") / similarity.tile_members,
    }
    return link_within_groups(
        members.withColumns(weights), partial(_make_signature_matcher, index)
    )


def _verify_candidate_links(
    docs: DataFrame,
    nodes: DataFrame,
    candidate_clusters: DataFrame,
    similarity: SimilarityConfig,
    index: HammingIndex,
) -> DataFrame:
    weight = (
        greatest(col("n_shingles") / _SHINGLES_PER_MEMBER, lit(1))
        / similarity.tile_members
    )
    candidates = materialize(
        join_on(nodes, _add_root_members(candidate_clusters), ["node"]).select(
            "node",
            "signature",
            "first.id",
            "first.digest",
            *alias_columns(group=col("root"), weight=weight)
        )
    )
    group_totals = candidates.groupBy("group").agg(
        *alias_columns(size=count("*"), group_weight=F.sum("weight"))
    )
    texts = docs.select(*alias_columns(**document_key_columns(), text=text()))
    members = join_on(
        texts,
        materialize(spread_join(candidates, group_totals, ["group"], "left")),
        KEY_COLUMNS,
    )
    with_shingles = (
        members.dropDuplicates(KEY_COLUMNS)
        .withColumn("shingles", _compute_shingles(similarity))
        .drop("text", *KEY_COLUMNS)
    )
    return link_within_groups(
        materialize(with_shingles), partial(_make_jaccard_matcher, similarity, index)
    )


def _add_root_members(components: DataFrame) -> DataFrame:
    """Add a row for each root so that it is listed as a member of its own component."""
    return components.union(
        components.select(col("root").alias("node"), "root").distinct()
    )


def _compute_shingles(similarity: SimilarityConfig) -> Column:
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(texts, similarity.shingle_words)
            ]
        )

    return apply_text_udf(shingle_texts, "array<long>")


def _compute_sketches(
    similarity: SimilarityConfig, index: HammingIndex, texts: pa.Array
) -> pa.StructArray:
    sets = shingle_sets(texts, similarity.shingle_words)
    return to_struct_array(
        n_shingles=[len(shingles) for shingles in sets],
        content=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
        signature=matrix_to_binary(index.signatures(sets)),
    )


def _keys(index: HammingIndex, nodes: pa.RecordBatch) -> Iterator[dict]:
    keys = index.keys(binary_to_matrix(nodes["signature"], np.uint8)).ravel()
    yield {
        "key": keys,
        "lane": lanes(keys),
        "node": np.repeat(nodes["node"].to_numpy(), index.length),
    }


def _make_signature_matcher(index: HammingIndex, members: pa.RecordBatch) -> Callable:
    signatures = binary_to_matrix(members["signature"], np.uint8)
    return (
        lambda left, right: np.count_nonzero(
            signatures[left] != signatures[right], axis=1
        )
        <= index.radius
    )


def _make_jaccard_matcher(
    similarity: SimilarityConfig, index: HammingIndex, members: pa.RecordBatch
) -> Callable:
    are_within_radius = _make_signature_matcher(index, members)
    sizes = members["shingles"].value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    # Salt the shingles by tile so that a single mask can represent one set from every tile at once.
    tile_salts = np.repeat(splitmix64(members["tile"].to_numpy()).view(np.int64), sizes)
    codes, unique_shingles = pd.factorize(
        members["shingles"].flatten().to_numpy() ^ tile_salts
    )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = are_within_radius(left, right)
        left, right = left[is_match], right[is_match]
        pivots = np.unique(left)
        pivot_mask = np.zeros(len(unique_shingles), bool)
        pivot_mask[codes[expand_ranges(starts[pivots], sizes[pivots])]] = True
        in_pivot = pivot_mask[codes[expand_ranges(starts[right], sizes[right])]]
        intersection_sizes = np.add.reduceat(
            in_pivot, np.cumsum(sizes[right]) - sizes[right], dtype=np.int64
        )
        is_match[is_match] = 100 * intersection_sizes >= similarity.percent * (
            sizes[left] + sizes[right] - intersection_sizes
        )
        return is_match

    return are_similar
