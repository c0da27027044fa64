"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in every shard to find its longest exact match and
that match's position. The corpus is never shuffled, so shared passages and duplicates cause no skew.
The benchmark is broadcast in blocks of bounded size, and each block takes one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, and are
compared exactly. Null and empty texts, on either side, have no words and match nothing. A text is
never split across shards, whatever its length. Each document row is checked independently of its id.
Items that share an item_id count as one item, and a null item_id is treated as "". An empty corpus
produces no rows and an empty benchmark no matches. Other columns pass through; only
`find_contamination` overwrites those whose names collide with its output columns.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    min_by,
    nullif,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from casemill.llm.documents import (
    NULL_ID_SENTINEL,
    document_key_columns,
    to_list_array,
    map_blocks,
    alias_columns,
    pack,
    apply_text_udf,
    to_struct_array,
    text,
    unpack,
)
from casemill.llm.suffix_array import SuffixArray
from casemill.llm.words import expand_ranges, split_words
from casemill.sources.store import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCHES_SCHEMA = "array<struct<start:long,length:long,item_id:string>>"


class _CodedTexts:
    """Texts dictionary-encoded as a flat array of word codes starting at 1, with a 0 terminating each text."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, _SEPARATORS, lower=True)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.counts = words.counts
        self.firsts = words.firsts + np.arange(len(texts))
        self.codes = np.zeros(len(words) + len(texts), np.int64)
        self.codes[np.arange(len(words)) + words.owners] = (
            encoded.indices.to_numpy() + 1
        )

    def in_codes_of(self, other: "_CodedTexts") -> np.ndarray:
        """Re-encode these texts with `other`'s vocabulary, using -1 for out-of-vocabulary words and terminators."""
        vocab_indices = (
            pc.index_in(other.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        code_map = np.full(len(self.vocabulary) + 1, -1)
        code_map[vocab_indices[vocab_indices >= 0] + 1] = (
            np.flatnonzero(vocab_indices >= 0) + 1
        )
        return code_map[self.codes]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the text containing each position, and the word offset within that text."""
        text_indices = np.searchsorted(self.firsts, positions, side="right") - 1
        return text_indices, positions - self.firsts[text_indices]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` (item_id, text).

    `matches` lists the maximal exact matches (start, length, item_id), measured in words, that are at
    least `window` words long or cover a whole item. `n_hit` counts how many of the `n_words` words are
    covered by a match, `item_ids` lists the matched items in sorted order, and `contaminated` is true
    if there is any match.
    """
    matches = array_sort("matches")
    return unpack(
        _search_benchmark(docs, benchmark, window, block_bytes),
        n_words=col("n_words"),
        matches=matches,
        n_hit=_count_covered_words(matches),
        item_ids=array_sort(array_distinct("matches.item_id")),
        contaminated=size("matches") > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, and return the rest unchanged."""
    return unpack(
        _search_benchmark(docs, benchmark, window, BENCHMARK_BLOCK_BYTES).filter(
            size("matches") == 0
        )
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match, with no minimum length, for each item that shares a word with the corpus.

    Returns item_id, length, and the location of one occurrence: doc_id, start and item_start, in words.
    Tie-breaking between equally long matches may depend on how the corpus is partitioned.
    """
    texts = docs.select(*alias_columns(id=document_key_columns()["id"], text=text()))
    output_schema = "item_id string, length long, id long, start long, item_start long"
    block_results = [
        materialize(
            map_blocks(
                texts,
                partial(_find_longest_in_shard, items),
                output_schema,
                SHARD_BYTES,
            )
        )
        for items, _ in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    best_match = min_by(
        struct("length", "id", "start", "item_start"),
        struct(-col("length"), "id", "start"),
    )
    longest = (
        reduce(DataFrame.union, block_results)
        .groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )
    return longest.select(
        "item_id",
        "length",
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "start",
        "item_start",
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    with_matches = pack(docs, matches=array().cast(_MATCHES_SCHEMA))
    for items, is_last in _broadcast_benchmark_blocks(benchmark, block_bytes):
        block_matches = apply_text_udf(
            partial(_find_matches_in_shard, items, window),
            f"n_words long, matches {_MATCHES_SCHEMA}",
            SHARD_BYTES,
        )
        with_matches = (
            with_matches.select("row", "row.text", "matches")
            .withColumn("found", block_matches)
            .select(
                "row",
                "found.n_words",
                concat("matches", "found.matches").alias("matches"),
            )
        )
        if not is_last:
            with_matches = materialize(with_matches)
    return with_matches


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield (broadcast, is_last) for each block of items. All but the last are destroyed as iteration advances."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(*alias_columns(item_id=item_id, text=text()))
    total_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text") + 1)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        block = (
            items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
            )
            .distinct()
            .toArrow()
        )
        ids, texts = (column.combine_chunks() for column in block.columns)
        broadcast_block = benchmark.sparkSession.sparkContext.broadcast(
            (ids, _CodedTexts(texts))
        )
        yield broadcast_block, block_index == num_blocks - 1
        if block_index < num_blocks - 1:
            broadcast_block.destroy()


def _find_matches_in_shard(
    benchmark: Broadcast, window: int, texts: pa.Array
) -> pa.StructArray:
    item_ids, items = benchmark.value
    shard = _CodedTexts(texts)
    suffix_array = SuffixArray(shard.codes)
    candidates = suffix_array.search(items.in_codes_of(shard), items.owners())
    item_index, _ = items.locate(candidates.pattern)
    is_hit = candidates.length >= np.minimum(items.counts[item_index], window)

    # Offset the suffix array slots per item, so that ranges are nested or disjoint and never shared between items.
    shard_size = len(shard.codes)
    low = item_index * shard_size + candidates.low
    high = item_index * shard_size + candidates.high
    slots, length = _max_length_per_slot(
        low[is_hit], high[is_hit], candidates.length[is_hit]
    )
    item_index = slots // shard_size
    position = suffix_array.positions[slots % shard_size]

    order = np.lexsort((position, item_index))
    maximal = order[
        np.diff((item_index * shard_size + position + length)[order], prepend=-1) > 0
    ]
    maximal = maximal[np.argsort(position[maximal])]
    doc_indices, starts = shard.locate(position[maximal])
    matches = to_struct_array(
        start=starts, length=length[maximal], item_id=item_ids.take(item_index[maximal])
    )
    return to_struct_array(
        n_words=shard.counts, matches=to_list_array(matches, doc_indices, len(texts))
    )


def _max_length_per_slot(
    low: np.ndarray, high: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots in the nested ranges and the maximum length at each. `length` must be ascending."""
    order = np.lexsort((-high, low))
    outermost = order[np.diff(np.maximum.accumulate(high[order]), prepend=0) > 0]
    slots = expand_ranges(low[outermost], high[outermost] - low[outermost])
    max_lengths = np.zeros_like(slots)
    for start, count, match_length in zip(
        np.searchsorted(slots, low).tolist(), (high - low).tolist(), length.tolist()
    ):
        max_lengths[start : start + count] = match_length
    return slots, max_lengths


def _find_longest_in_shard(benchmark: Broadcast, block: pa.RecordBatch) -> dict:
    item_ids, items = benchmark.value
    shard = _CodedTexts(block["text"])
    suffix_array = SuffixArray(shard.codes)
    pattern, low, _, length = (
        column[::-1]
        for column in suffix_array.search(items.in_codes_of(shard), items.owners())
    )
    item_index, item_start = items.locate(pattern)
    item_index, best = np.unique(item_index, return_index=True)
    doc_indices, starts = shard.locate(suffix_array.positions[low[best]])
    location = {
        "id": block["id"].take(doc_indices),
        "start": starts,
        "item_start": item_start[best],
    }
    return {"item_id": item_ids.take(item_index), "length": length[best], **location}


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return struct(
            *alias_columns(
                end=end, words=acc["words"] + end - greatest(acc["end"], match["start"])
            )
        )

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(*alias_columns(end=zero, words=zero)), merge_match
    )["words"]
