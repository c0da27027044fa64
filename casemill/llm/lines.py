"""Remove lines shared by many documents, using an incremental index that supports inserts and deletes.

A line's key is the 128-bit hash of the line after trimming ASCII whitespace and lowercasing A-Z. An
exact table tracks each key's document frequency. Keys that reach `min_documents` are also stored in
sharded cuckoo filters. Cleaning probes the filters first and verifies only the few positives against
the exact table. Deleting documents decrements the counts and removes keys that fall below the threshold
from the filters, so cleaning the original texts again restores those lines.

Null or empty text is treated as one empty line and returned as an empty string. Blank lines are always
kept. Texts are never truncated. Rows with the same doc_id and text count as one document, but all are
returned; a null doc_id is treated like any other id. Empty input produces empty output. Other columns
pass through unless an output column of the same name replaces them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    get,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
)

from casemill.llm.cuckoo import CuckooFilter
from casemill.llm.documents import (
    KEY_COLUMNS,
    document_key_columns,
    take_keys,
    to_list_array,
    map_blocks,
    alias_columns,
    pack,
    apply_text_udf,
    text,
    unpack,
)
from casemill.operators.joins import join_on, spread_join
from casemill.session import resolve_output_dir
from casemill.sources.store import (
    get_latest_version,
    materialize,
    new_release,
    write_parquet,
)

MIN_DOCUMENTS = 10
NUM_SHARDS = 256
MAX_BROADCAST_BYTES = 32 << 20

# Each index generation stores deltas for the first two tables and full snapshots of the other three.
_TABLE_SCHEMAS = {
    "documents": "id long, digest long, change long",
    "references": "key binary, change long",
    "frequent": "key binary, documents long",
    "filters": "shard int, filter binary",
    "settings": "min_documents int, shards int",
}
_LINES_SCHEMA = "id long, digest long, line int, key binary"
_LANES = 64
_KEY_BYTES = 16
_PROBE_BYTES = 8 << 20


class LineIndex:
    """Incremental index of line document frequencies, stored at `path`. Supports one writer at a time.

    Each update commits a new generation atomically and is idempotent, so it is safe to retry.
    Choose `shards` so that one shard's frequent keys fit in a task's memory. An existing index
    keeps the settings it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = MIN_DOCUMENTS,
        shards: int = NUM_SHARDS,
    ):
        self.spark, self.path = spark, path
        self.min_documents, self.shards = self._read(
            "settings", latest=True
        ).first() or (min_documents, shards)

    def insert(self, docs: DataFrame) -> None:
        """Add documents to the index, skipping those already indexed."""
        self._update(docs, +1)

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index if present. Their texts must match the ones inserted."""
        self._update(docs, -1)

    def compact(self) -> None:
        """Merge all generations into one so that later updates read less data."""
        with new_release(self.spark, self.path) as generation_dir:
            write_parquet(
                _sum_net_changes(self._read("documents")), f"{generation_dir}/documents"
            )
            write_parquet(
                _sum_net_changes(self._read("references")),
                f"{generation_dir}/references",
            )
            for name in ("frequent", "filters", "settings"):
                write_parquet(self._read(name, latest=True), f"{generation_dir}/{name}")

    def frequent_keys(self) -> DataFrame:
        """Return the keys of the lines to drop, with their exact document frequency in `documents`."""
        return self._read("frequent", latest=True)

    def clean(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove frequent lines from `text`, and add `n_lines` and `dropped_lines` (zero-based line numbers).

        If the filters and their false positives each fit in `max_broadcast_bytes`, both are broadcast and the
        texts are not shuffled. Otherwise, line keys are shuffled for the lookup and the results are joined back.
        """
        annotated_df = self._with_dropped_lines(docs, max_broadcast_bytes).select(
            "row", "row.text", "dropped"
        )
        split_df = annotated_df.select(
            "row",
            *alias_columns(
                lines=split(text(), "\n"), dropped=coalesce("dropped", array())
            ),
        )
        kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned_text = array_join(
            transform(kept_line_numbers, lambda line_number: get("lines", line_number)),
            "\n",
        )
        return unpack(
            split_df,
            text=cleaned_text,
            n_lines=size("lines").cast("long"),
            dropped_lines=col("dropped"),
        )

    def _with_dropped_lines(
        self, docs: DataFrame, max_broadcast_bytes: int
    ) -> DataFrame:
        texts = docs.select(*alias_columns(**document_key_columns(), text=text()))
        filters = self._read("filters", latest=True)
        broadcast = self.spark.sparkContext.broadcast
        if (
            filters.agg(F.sum(length("filter"))).first()[0] or 0
        ) <= max_broadcast_bytes:
            filters_by_shard = {
                shard: CuckooFilter(data) for shard, data in filters.collect()
            }
            broadcast_filters = broadcast(
                [filters_by_shard.get(shard) for shard in range(self.shards)]
            )
            candidates_df = materialize(
                map_blocks(
                    texts,
                    partial(_find_candidate_lines, broadcast_filters),
                    _LINES_SCHEMA,
                    _PROBE_BYTES,
                )
            )
            false_positives_df = materialize(
                candidates_df.select("key")
                .distinct()
                .join(self.frequent_keys(), "key", "left_anti")
            )
            if false_positives_df.count() * _KEY_BYTES <= max_broadcast_bytes:
                broadcast_false_positives = broadcast(
                    {bytes(key) for (key,) in false_positives_df.collect()}
                )
                dropped_lines = apply_text_udf(
                    partial(
                        _find_lines_to_drop,
                        broadcast_filters,
                        broadcast_false_positives,
                    ),
                    "array<int>",
                    _PROBE_BYTES,
                )
                return pack(docs, dropped=dropped_lines)
        else:
            candidates_df = materialize(self._probe_at_shards(texts, filters))
        confirmed_df = spread_join(
            candidates_df, self.frequent_keys(), ["key"], "left_semi"
        )
        dropped_lines = materialize(
            confirmed_df.groupBy(*KEY_COLUMNS).agg(
                sort_array(collect_set("line")).alias("dropped")
            )
        )
        return join_on(
            pack(docs, **document_key_columns()), dropped_lines, KEY_COLUMNS, "left"
        )

    def _probe_at_shards(self, texts: DataFrame, filters: DataFrame) -> DataFrame:
        # Replicate each filter across salt values ("lane") so that a hot key does not skew a single task.
        salted_filters_df = filters.withColumn(
            "lane", explode(sequence(lit(0), lit(_LANES - 1)))
        )
        lines_df = map_blocks(
            texts,
            lambda block: _attach_document_keys(
                block, _explode_line_keys(block["text"])
            ),
            _LINES_SCHEMA,
        )
        lines_df = lines_df.withColumns(
            {"shard": self._shard(), "lane": pmod(F.hash(*KEY_COLUMNS), lit(_LANES))}
        )
        partitioned_df = lines_df.unionByName(
            salted_filters_df, allowMissingColumns=True
        ).repartition("shard", "lane")
        return partitioned_df.sortWithinPartitions(
            "shard", isnull("filter")
        ).mapInArrow(_probe_partitioned_filters, _LINES_SCHEMA)

    def _update(self, docs: DataFrame, delta: int) -> None:
        incoming_df = docs.select(
            *alias_columns(
                **document_key_columns(),
                keys=apply_text_udf(_distinct_line_keys, "array<binary>"),
            )
        ).distinct()
        indexed_df = _sum_net_changes(self._read("documents"))
        references_df = self._read("references")
        old_frequent_df = self.frequent_keys()
        affected_df = materialize(
            join_on(
                incoming_df,
                indexed_df,
                KEY_COLUMNS,
                "left_anti" if delta > 0 else "left_semi",
            )
        )
        affected_df = affected_df.withColumn("change", lit(delta).cast("long"))
        with new_release(self.spark, self.path, keep_earlier=True) as generation_dir:
            write_parquet(affected_df.drop("keys"), f"{generation_dir}/documents")
            deltas_df = write_parquet(
                _sum_net_changes(
                    affected_df.select(explode("keys").alias("key"), "change")
                ),
                f"{generation_dir}/references",
            )
            updated_counts_df = _sum_net_changes(
                join_on(references_df, deltas_df, ["key"], "left_semi").union(deltas_df)
            ).toDF("key", "documents")
            unchanged_frequent_df = join_on(
                old_frequent_df, deltas_df, ["key"], "left_anti"
            )
            updated_frequent_df = updated_counts_df.where(
                col("documents") >= self.min_documents
            )
            new_frequent_df = write_parquet(
                unchanged_frequent_df.union(updated_frequent_df),
                f"{generation_dir}/frequent",
            )
            write_parquet(
                self._updated_filters(old_frequent_df, new_frequent_df),
                f"{generation_dir}/filters",
            )
            settings = alias_columns(
                min_documents=lit(self.min_documents), shards=lit(self.shards)
            )
            write_parquet(
                self.spark.range(1, numPartitions=1).select(*settings),
                f"{generation_dir}/settings",
            )

    def _updated_filters(
        self, old_frequent_df: DataFrame, new_frequent_df: DataFrame
    ) -> DataFrame:
        keys_df = old_frequent_df.select("key", lit(False).alias("is_current")).union(
            new_frequent_df.select("key", lit(True))
        )
        keys_by_shard = keys_df.withColumn("shard", self._shard()).groupBy("shard")
        filters_by_shard = self._read("filters", latest=True).groupBy("shard")
        return keys_by_shard.cogroup(filters_by_shard).applyInArrow(
            _update_filter, _TABLE_SCHEMAS["filters"]
        )

    def _shard(self) -> Column:
        return (
            conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long") % self.shards
        ).cast("int")

    def _read(self, table: str, latest: bool = False) -> DataFrame:
        generations = list(get_latest_version(self.spark, self.path).folders)[
            : 1 if latest else None
        ]
        df = self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            *(f"{self.path}/{name}/{table}" for name in generations)
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if generations else df.limit(0)


def build_line_index(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, path: str | None = None
) -> LineIndex:
    """Build a line index for `docs` at `path`, or in the shared directory by default."""
    index = LineIndex(
        docs.sparkSession, resolve_output_dir(docs.sparkSession, path), min_documents
    )
    index.insert(docs)
    return index


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove common lines from `text`, keeping all rows and columns. Recomputes `n_chars` if present."""
    cleaned_df = build_line_index(docs, min_documents).clean(
        pack(docs, doc_id=col("doc_id"), text=text())
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _sum_net_changes(deltas_df: DataFrame) -> DataFrame:
    """Sum `change` grouped by all other columns, dropping groups that net to zero."""
    return (
        deltas_df.groupBy(deltas_df.columns[:-1])
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )


def _hash_lines(texts: pa.Array) -> Iterator[list[tuple[int, bytes]]]:
    for text_bytes in texts.cast(pa.binary()).to_pylist():
        normalized_lines = map(bytes.strip, text_bytes.lower().split(b"\n"))
        yield [
            (line_number, xxhash.xxh3_128_digest(line))
            for line_number, line in enumerate(normalized_lines)
            if line
        ]


def _distinct_line_keys(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sorted({key for _, key in lines}) for lines in _hash_lines(texts)],
        pa.list_(pa.binary()),
    )


def _explode_line_keys(texts: pa.Array) -> pa.RecordBatch:
    """Return one row per non-blank line with its `text` index, `line` number and `key`."""
    hashed_lines = list(_hash_lines(texts))
    columns = {
        "text": np.repeat(
            np.arange(len(texts)), [len(lines) for lines in hashed_lines]
        ),
        "line": pa.array(
            [line_number for lines in hashed_lines for line_number, _ in lines],
            pa.int32(),
        ),
        "key": pa.array(
            [key for lines in hashed_lines for _, key in lines], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _attach_document_keys(block: pa.RecordBatch, lines: pa.RecordBatch) -> dict:
    return {
        **take_keys(block, lines["text"]),
        "line": lines["line"],
        "key": lines["key"],
    }


def _parts(keys: list[bytes]) -> np.ndarray:
    """Split each key into the prefix that selects its shard and the hash used by that shard's filter."""
    return np.frombuffer(
        b"".join(keys), [("shard", ">u4"), ("unused", ">u4"), ("hash", "<u8")]
    )


def _check_filter_membership(
    keys: pa.Array, shards: np.ndarray, get_filter: Callable[[int], CuckooFilter | None]
) -> np.ndarray:
    hashes = _parts(keys.to_pylist())["hash"]
    is_match = np.zeros(len(keys), bool)
    for shard, row_indices in pd.Series(shards).groupby(shards).indices.items():
        if cuckoo_filter := get_filter(shard):
            is_match[row_indices] = cuckoo_filter.contains(hashes[row_indices])
    return is_match


def _probe_filters(
    filters: list[CuckooFilter | None], texts: pa.Array
) -> pa.RecordBatch:
    """Return the lines whose keys match their shard's filter. May include false positives."""
    lines = _explode_line_keys(texts)
    shards = _parts(lines["key"].to_pylist())["shard"] % len(filters)
    return lines.filter(
        _check_filter_membership(lines["key"], shards, filters.__getitem__)
    )


def _find_candidate_lines(filters: Broadcast, block: pa.RecordBatch) -> dict:
    return _attach_document_keys(block, _probe_filters(filters.value, block["text"]))


def _find_lines_to_drop(
    filters: Broadcast, cleared: Broadcast, texts: pa.Array
) -> pa.Array:
    candidates = _probe_filters(filters.value, texts)
    frequent_lines = candidates.filter(
        np.array(
            [key not in cleared.value for key in candidates["key"].to_pylist()], bool
        )
    )
    return to_list_array(
        frequent_lines["line"], frequent_lines["text"].to_numpy(), len(texts)
    )


def _probe_partitioned_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter. Rows must be sorted by shard, with filters before lines."""
    filters = {}
    for batch in batches:
        filters = dict(list(filters.items())[-1:])
        for row in batch.filter(batch["filter"].is_valid()).to_pylist():
            filters[row["shard"]] = CuckooFilter(row["filter"])
        lines = batch.filter(batch["filter"].is_null())
        is_match = _check_filter_membership(
            lines["key"], lines["shard"].to_numpy(), filters.get
        )
        yield lines.filter(is_match).select([*KEY_COLUMNS, "line", "key"])


def _update_filter(
    shard: tuple[pa.Scalar], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply key deletions and insertions to a shard's filter, rebuilding it with more capacity if it is full."""
    key_rows = list(zip(keys["key"].to_pylist(), keys["is_current"].to_pylist()))
    old_keys, new_keys = (
        {key for key, is_current in key_rows if is_current is flag}
        for flag in (False, True)
    )
    removed_hashes, added_hashes, current_hashes = (
        _parts(sorted(key_set))["hash"].copy()
        for key_set in (old_keys - new_keys, new_keys - old_keys, new_keys)
    )
    cuckoo_filter = (
        CuckooFilter(stored["filter"][0].as_py())
        if len(stored)
        else CuckooFilter.of(current_hashes[:0])
    )
    cuckoo_filter.delete(removed_hashes)
    if not cuckoo_filter.insert(added_hashes):
        cuckoo_filter = CuckooFilter.of(current_hashes)
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "filter": [cuckoo_filter.to_bytes()]}
    )
