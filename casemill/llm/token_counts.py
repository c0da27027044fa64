"""Exact token counts for every prefix of each text, and column expressions built on them.

`with_prefix_tokens` tokenizes once and adds an array of counts that can be persisted. Counting, truncation
and token budgets are then column expressions that work for any limit without the tokenizer. Counts match
SentencePiece without BOS and EOS tokens; strings such as `<s>` are treated as plain text. A longer prefix
can have fewer tokens than a shorter one, so the full array is kept.

Null text is treated as empty, and empty text yields [0]. Texts are counted in full. Rows are processed
independently without a shuffle, so null ids and duplicate rows need no special handling. Empty input
produces empty output. Other columns pass through, but an existing `prefix_tokens` column is overwritten.
"""

import os
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    least,
    left,
    lit,
    reverse,
    transform,
    when,
)

from casemill.llm.bpe import PrefixTokenCounter
from casemill.llm.documents import pack, apply_text_udf, text, unpack

MODEL_FILE = "piece_bpe_32k.model"

_load_counter = cache(PrefixTokenCounter)


def get_default_model_path() -> str:
    """Return the path to `MODEL_FILE` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def with_prefix_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `prefix_tokens`, where element i is the token count of the text's first i code points.

    The model is loaded on the driver, and its lookup tables (a few megabytes) are broadcast.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        _load_counter(model_path or get_default_model_path())
    )
    with_counts = pack(
        docs, table=apply_text_udf(partial(_count_prefix_tokens, counter), "array<int>")
    )
    return unpack(with_counts, prefix_tokens=col("table"))


def token_count() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_tokens", -1).cast("long")


def prefix_token_count(length: Column | int) -> Column:
    """Return the token count of the first `length` code points, or of the full text if it is shorter."""
    return get(
        "prefix_tokens", least(lit(length).cast("int"), F.size("prefix_tokens") - 1)
    ).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens, or null if `budget` < 0."""
    size = F.size("prefix_tokens").cast("long")
    position_from_end = array_position(
        reverse(transform("prefix_tokens", lambda count: count <= budget)), True
    )
    return when(token_count() <= budget, size - 1).when(
        lit(budget) >= 0, size - position_from_end
    )


def truncated_to(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return left(text(), longest_prefix_within(budget).cast("int"))


def _count_prefix_tokens(counter: Broadcast, texts: pa.Array) -> pa.ListArray:
    strings = texts.to_pylist()
    offsets = np.cumsum([0, *(len(string) + 1 for string in strings)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, counter.value.count_prefixes(strings))
