"""Remove repeated passages using a sparse suffix array.

Each window of `min_words` words selects a minimiser: the start position of its lowest-hashed "head", an
n-gram of half the window length. Identical windows select the same minimiser, so only suffixes at those
positions (about one in fourteen) are kept, and only if their head occurs more than once. Spark sorts
them into a suffix array. Each suffix is compared with its neighbours, and matches are extended in both
directions.

An adjacent suffix is the best match to the right but not always to the left, and it may fall in another
partition. Windows left unresolved for either reason are compared by fingerprint. The result is therefore
the same as comparing all windows, even when a frequent head spans many partitions.

Words are split on ASCII whitespace and compared by case-sensitive hash. Null and empty texts have no
words and are returned empty. Texts are searched in full, including for repeats within the same text.
The first occurrence is the one with the lowest doc_id (nulls last), then the lowest offset. Rows with
the same doc_id and text count as one document and get the same result. Empty input produces empty
output. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    isnull,
    struct,
    xxhash64,
)

from casemill.llm.documents import (
    KEY_COLUMNS,
    block_slices,
    document_key_columns,
    take_keys,
    to_list_array,
    map_batches,
    map_blocks,
    alias_columns,
    to_struct_array,
    text,
    text_blocks,
)
from casemill.llm.shared_keys import lanes, filter_duplicate_keys
from casemill.llm.words import (
    Words,
    matrix_to_binary,
    binary_to_matrix,
    rolling_hashes,
    splitmix64,
    split_words,
)
from casemill.operators.sizes import get_shuffle_partitions

MIN_WORDS = 50

_POSITION_SCHEMA = "id long, digest long, start int"
_SUFFIX_BATCH_SIZE = 20_000

# Larger than any text's word count, so one integer can encode both a text index and a word offset.
_TEXT_STRIDE = 1 << 32


class _Minimisers(NamedTuple):
    """Each minimiser's word `position` in a block, its `head` hash, and the first and last windows that select it."""

    position: np.ndarray
    head: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove all but the first occurrence of each repeated `min_words`-word window.

    Returns doc_id, n_words, n_repeated_words (words in any repeated window, including first occurrences),
    n_removed_words, the `removed` spans as (start, end) word offsets, and the remaining `text`.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words")
    # Both joins below reuse the same shuffle of these rows.
    texts = docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), **document_key_columns(), text=text()
        )
    )
    minimiser_keys = map_batches(
        texts,
        partial(_emit_minimiser_keys, min_words),
        f"key long, lane int, {_POSITION_SCHEMA}",
    )
    candidate_starts = (
        filter_duplicate_keys(minimiser_keys)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("start").alias("starts"))
    )
    suffixes = map_batches(
        texts.join(candidate_starts, KEY_COLUMNS),
        partial(_extract_suffixes, min_words),
        f"head long, after binary, before binary, {_POSITION_SCHEMA}",
    )
    # Pin the partition count: repeats compress so well that AQE would otherwise coalesce their range partitions.
    sort_keys = ["head", "after", "before", *KEY_COLUMNS, "start"]
    suffix_array = suffixes.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    spans = map_batches(
        suffix_array,
        partial(_compare_adjacent_suffixes, min_words),
        f"{_POSITION_SCHEMA}, end int, is_later boolean, window long",
    )
    repeated_spans = (
        _resolve_boundary_windows(spans)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("start", "end", "is_later")).alias("spans"))
    )
    counts_schema = "n_words long, n_repeated_words long, n_removed_words long"
    output_schema = f"doc_id long, {counts_schema}, removed array<struct<start:int,end:int>>, text string"
    return map_blocks(
        texts.join(repeated_spans, KEY_COLUMNS, "left"), _remove_spans, output_schema
    )


def _find_minimisers(words: Words, min_words: int) -> _Minimisers:
    heads_per_window = min_words // 2 + 1
    heads = rolling_hashes(words.hashes, min_words - heads_per_window + 1)
    rolling_min = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
    covered = 1
    while covered < heads_per_window:
        step = min(covered, heads_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    window_starts = np.flatnonzero(
        words.owners[: len(rolling_min)] == words.owners[min_words - 1 :]
    )
    positions = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    run_ends = np.flatnonzero(np.diff(positions, append=-1))
    return _Minimisers(
        positions[run_starts],
        heads[positions[run_starts]].view(np.int64),
        window_starts[run_starts],
        window_starts[run_ends],
    )


def _emit_minimiser_keys(min_words: int, batch: pa.RecordBatch) -> Iterator[dict]:
    block_results = []
    for block in text_blocks(batch["text"]):
        words = split_words(batch["text"][block])
        minimisers = _find_minimisers(words, min_words)
        doc_indices = words.owners[minimisers.position]
        block_results.append(
            (
                minimisers.head,
                doc_indices + block.start,
                minimisers.position - words.firsts[doc_indices],
            )
        )
    heads, rows, starts = map(np.concatenate, zip(*block_results))
    yield {
        "key": heads,
        "lane": lanes(heads),
        **take_keys(batch, rows),
        "start": starts,
    }


def _extract_suffixes(min_words: int, batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield candidate suffixes with the word codes `after` and `before` (reversed) the head, limited to its windows."""
    context_words = min_words // 2
    for block in (batch[rows] for rows in text_blocks(batch["text"])):
        words = split_words(block["text"])
        doc_indices = block["starts"].value_parent_indices().to_numpy()
        starts = block["starts"].flatten().to_numpy()
        minimisers, codes = (
            _find_minimisers(words, min_words),
            words.hashes.astype(np.uint32) | 1,
        )
        minimiser_indices = np.searchsorted(
            minimisers.position, words.firsts[doc_indices] + starts
        )
        for chunk in block_slices(np.ones_like(minimiser_indices), _SUFFIX_BATCH_SIZE):
            position, head, first_window, last_window = (
                column[minimiser_indices[chunk], None] for column in minimisers
            )
            after = position + min_words - context_words + np.arange(context_words)
            before = position - 1 - np.arange(context_words)
            yield {
                "head": head.ravel(),
                "after": matrix_to_binary(
                    codes.take(after, mode="clip") * (after < last_window + min_words)
                ),
                "before": matrix_to_binary(
                    codes.take(before, mode="clip") * (before >= first_window)
                ),
                **take_keys(block, doc_indices[chunk]),
                "start": starts[chunk],
            }


def _compare_adjacent_suffixes(min_words: int, batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the repeated spans in one batch of the suffix array, and the windows that may repeat in other batches.

    The masks have one row per suffix. Column j represents the window that starts j words before the suffix.
    """
    positions = np.column_stack(
        [batch[name].to_numpy() for name in (*KEY_COLUMNS, "start")]
    )
    is_distinct = np.append(True, (positions[1:] != positions[:-1]).any(axis=1))
    batch, positions = batch.filter(is_distinct), positions[is_distinct]
    position_order = np.lexsort(positions.T[::-1])
    is_new_doc = np.append(
        True, np.diff(positions[position_order, :-1], axis=0).any(axis=1)
    )
    rank = np.argsort(position_order)
    doc_indices = np.cumsum(is_new_doc)[rank] - 1
    doc_first_rows = position_order[is_new_doc]
    head = batch["head"].to_numpy()
    start = positions[:, -1]
    after = binary_to_matrix(batch["after"], np.uint32)
    before = binary_to_matrix(batch["before"], np.uint32)

    def build_window_mask(
        right_lengths: np.ndarray, left_lengths: np.ndarray
    ) -> np.ndarray:
        shifts = np.arange(after.shape[1] + 1)
        return (shifts[::-1] <= right_lengths[:, None]) & (
            shifts <= left_lengths[:, None]
        )

    right_lcp = np.where(head[1:] == head[:-1], _common_prefix_lengths(after), -1)
    matches_next = build_window_mask(right_lcp, _common_prefix_lengths(before))
    is_ascending = (rank[1:] > rank[:-1])[:, None]
    is_repeated = np.pad(matches_next, [(1, 0), (0, 0)]) | np.pad(
        matches_next, [(0, 1), (0, 0)]
    )
    is_later = np.pad(matches_next & is_ascending, [(1, 0), (0, 0)]) | np.pad(
        matches_next & ~is_ascending, [(0, 1), (0, 0)]
    )

    # The longer common prefix (LCP) with the two adjacent suffixes is an upper bound on any match to the right.
    padded_lcp = np.pad(right_lcp, 1, constant_values=after.shape[1])
    max_right_lcp = np.minimum(
        np.maximum(padded_lcp[:-1], padded_lcp[1:]), np.count_nonzero(after, axis=1)
    )
    rows, shifts = np.nonzero(
        build_window_mask(max_right_lcp, np.count_nonzero(before, axis=1)) & ~is_later
    )
    context_hashes = rolling_hashes(
        np.hstack([after[:, ::-1], before]).astype(np.uint64), after.shape[1]
    )
    fingerprints = (
        context_hashes[rows, shifts] + splitmix64(head[rows] + shifts)
    ).view(np.int64)
    order = np.lexsort((rank[rows], fingerprints))
    rows, shifts, fingerprints = rows[order], shifts[order], fingerprints[order]
    duplicates = np.flatnonzero(fingerprints[1:] == fingerprints[:-1]) + 1
    is_later[rows[duplicates], shifts[duplicates]] = is_repeated[
        rows[duplicates - 1], shifts[duplicates - 1]
    ] = True

    for mask, later_flag in ((is_later, True), (is_repeated & ~is_later, False)):
        matched_rows = np.flatnonzero(mask.any(axis=1))
        min_shift = mask[matched_rows].argmax(axis=1)
        max_shift = after.shape[1] - mask[matched_rows, ::-1].argmax(axis=1)
        # A repetitive text produces many overlapping spans in one batch, so merge them before emitting.
        offset = doc_indices[matched_rows] * _TEXT_STRIDE + start[matched_rows]
        span_starts, span_ends = _merge_intervals(
            offset - max_shift, offset - min_shift + min_words
        )
        span = {
            "start": span_starts % _TEXT_STRIDE,
            "end": span_ends % _TEXT_STRIDE,
            "is_later": np.full(len(span_starts), later_flag),
        }
        yield {
            **take_keys(batch, doc_first_rows[span_starts // _TEXT_STRIDE]),
            **span,
            "window": pa.nulls(len(span_starts)),
        }
    is_unresolved = ~is_later[rows, shifts] & np.isin(head[rows], head[[0, -1]])
    rows, window_starts = rows[is_unresolved], (start[rows] - shifts)[is_unresolved]
    span = {"start": window_starts, "end": window_starts + min_words}
    yield {
        **take_keys(batch, rows),
        **span,
        "is_later": pa.nulls(len(rows)),
        "window": fingerprints[is_unresolved],
    }


def _common_prefix_lengths(codes: np.ndarray) -> np.ndarray:
    """Return the length in words of the longest common prefix of each row and the next."""
    return np.logical_and.accumulate(
        (codes[1:] == codes[:-1]) & (codes[1:] != 0), axis=1
    ).sum(axis=1)


def _resolve_boundary_windows(spans: DataFrame) -> DataFrame:
    """Resolve batch-boundary windows by fingerprint. A batch emits each at most once, so there are no hot keys."""
    position = struct(*KEY_COLUMNS, "start")
    by_fingerprint = Window.partitionBy(coalesce("window", xxhash64(position)))
    with_bounds = spans.withColumns(
        {
            "first": F.min(position).over(by_fingerprint),
            "last": F.max(position).over(by_fingerprint),
        }
    )
    repeated_spans = with_bounds.filter(
        isnull("window") | (col("first") != col("last"))
    )
    return repeated_spans.withColumn(
        "is_later", coalesce("is_later", position != col("first"))
    )


def _remove_spans(block: pa.RecordBatch) -> dict:
    words = split_words(block["text"])
    spans = block["spans"].flatten()
    word_offsets = words.firsts[block["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        spans.field(name).to_numpy() + word_offsets for name in ("start", "end")
    )
    is_later = spans.field("is_later").to_numpy(zero_copy_only=False)

    def count_words_per_doc(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            words.owners[span_starts], span_ends - span_starts, len(block)
        )

    removed_starts, removed_ends = _merge_intervals(starts[is_later], ends[is_later])
    doc_indices = words.owners[removed_starts]
    cut_offsets = to_list_array(
        np.column_stack(
            [words.starts[removed_starts], words.ends[removed_ends - 1]]
        ).ravel(),
        doc_indices.repeat(2),
        len(block),
    )
    cleaned_texts, byte_offset = [], 0
    for text_bytes, boundaries in zip(
        block["text"].cast(pa.binary()).to_pylist(), cut_offsets.to_pylist()
    ):
        boundaries = [byte_offset, *boundaries, byte_offset + len(text_bytes)]
        cleaned_texts.append(
            b"".join(
                words.data[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        )
        byte_offset += len(text_bytes) + 1
    removed_spans = to_struct_array(
        start=removed_starts - words.firsts[doc_indices],
        end=removed_ends - words.firsts[doc_indices],
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_repeated_words": count_words_per_doc(*_merge_intervals(starts, ends)),
        "n_removed_words": count_words_per_doc(removed_starts, removed_ends),
        "removed": to_list_array(removed_spans, doc_indices, len(block)),
        "text": pa.array(cleaned_texts, pa.binary()),
    }


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = np.flatnonzero(starts[1:] < ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)
