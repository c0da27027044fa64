"""Text quality filtering with a short-circuiting cascade of rules.

Each rule's cost and rejection rate are profiled on a sample. The rules then run on the full input in
descending order of rejections per second, each on the texts that passed the previous ones. The order
affects the amount of work and which rule is reported, but never whether a text is kept.

Null text is treated as empty and has no words. Texts are measured in full regardless of length. Rows
are evaluated independently, so null ids and duplicate rows need no special handling. Empty input
produces empty output. Other columns pass through, except that `evaluate_quality` overwrites any that
share a name with its output columns.
"""

import string
import time
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from casemill.llm.documents import (
    map_blocks,
    pack,
    apply_text_udf,
    to_struct_array,
    text,
    unpack,
)
from casemill.llm.words import (
    WHITE_SPACE,
    Words,
    byte_mask,
    concat_utf8,
    splitmix64,
    split_words,
)
from casemill.operators.sizes import estimate_input_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Common insults in English, French, German and Spanish. A corpus in other languages needs its own list.
INSULTS = """
    asshole bastard bitch disgusting dumb idiot imbecile jerk loser moron pathetic scum stupid worthless
    abruti connard crétin débile imbécile salaud stupide
    arschloch blöd depp dumm dummkopf trottel
    cabrón estúpido gilipollas idiota imbécil tonto
""".split()


class Measures:
    """Lazily computed quality metrics for a batch of texts, with one array per metric."""

    def __init__(self, texts: pa.Array, words: Words | None = None):
        self.texts = texts
        self.words = split_words(texts) if words is None else words
        self.n_words = self.words.counts

    def of_texts(self, mask: np.ndarray) -> "Measures":
        """Return the metrics for the texts selected by a boolean mask, preserving cached values."""
        subset = Measures(self.texts.filter(mask), self.words.of_texts(mask))
        vars(subset).update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if isinstance(cached, np.ndarray)
            }
        )
        return subset

    def count_characters(self, characters: bytes) -> np.ndarray:
        data, offsets = concat_utf8(self.texts)
        positions = np.flatnonzero(byte_mask(data, characters))
        ends = np.append(offsets[1:], len(data)) - 1
        return np.searchsorted(positions, ends) - np.searchsorted(positions, offsets)

    def count_listed(self, word_list: Sequence[str]) -> np.ndarray:
        """Count occurrences of the lowercase words in `word_list`, ignoring ASCII case and surrounding punctuation."""
        words = split_words(
            self.texts, WHITE_SPACE + string.punctuation.encode(), lower=True
        )
        is_match = pc.is_in(words.strings(), pa.array(word_list, pa.large_string()))
        return np.bincount(
            words.owners[is_match.to_numpy(zero_copy_only=False)],
            minlength=len(self.texts),
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of non-whitespace code points."""
        return pc.utf8_length(self.texts).to_numpy() - self.count_characters(
            WHITE_SPACE
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count_characters(SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.count_characters(string.ascii_uppercase.encode())

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self.count_characters(string.digits.encode())

    @property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._all_and_distinct_lines[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - self._all_and_distinct_lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by n-grams of `REPEAT_WINDOW` words that occur more than once in the text."""
        ngram_starts, hashes = self.words.windows(REPEAT_WINDOW)
        ngram_keys = hashes + splitmix64(self.words.owners[ngram_starts])
        sorted_keys = np.sort(ngram_keys)
        repeat_starts = ngram_starts[
            pd.Index(ngram_keys).isin(
                sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
            )
        ]
        newly_covered = np.minimum(
            np.diff(repeat_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
        )
        return np.bincount(
            self.words.owners[repeat_starts], newly_covered, len(self.texts)
        ).astype(np.int64)

    @cached_property
    def _all_and_distinct_lines(self) -> np.ndarray:
        texts = self.texts.cast(pa.binary()).to_pylist()
        non_blank_lines = (
            list(filter(bytes.strip, raw_text.split(b"\n"))) for raw_text in texts
        )
        return np.array(
            [(len(lines), len(set(lines))) for lines in non_blank_lines], np.int64
        ).reshape(-1, 2)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], np.ndarray]


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 20)
REPEATED_WORDS = Rule(
    "repeated_words", lambda m: 100 * m.n_repeat_words > 30 * m.n_words
)
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("symbols", lambda m: 4 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: 3 * m.n_capitals > m.word_chars),
    Rule("digits", lambda m: 2 * m.n_digits > m.word_chars),
    Rule(
        "word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
    ),
    Rule(
        "insults", lambda m: m.count_listed(INSULTS) > np.maximum(1, m.n_words // 500)
    ),
)


class RuleProfile(NamedTuple):
    """A rule's rejection rate and CPU seconds per text, measured on the sample."""

    rule: Rule
    rejection: float
    cost: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_bytes: int = 4 << 20,
) -> list[RuleProfile]:
    """Profile the rules on about `sample_bytes` of input and sort them by descending rejection rate per cost.

    `measures` are computed for every text anyway, so they are excluded from rule costs. Rules that reject
    nothing come last, cheapest first. If the sample is empty, the given order is preserved.
    """
    fraction = sample_bytes / max(estimate_input_bytes(docs), sample_bytes)
    sample = docs.select(text().alias("text")).sample(fraction, seed=0)
    block_stats = map_blocks(
        sample,
        partial(_profile_block, rules, measures),
        "rule int, texts long, rejected long, cpu double",
    )
    totals = block_stats.groupBy("rule").sum("texts", "rejected", "cpu").collect()
    stats_by_rule = {
        rule: (rejected / texts, cpu / texts) for rule, texts, rejected, cpu in totals
    }
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(index, (0.0, 1.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda profile: (-profile.rejection / profile.cost, profile.cost)
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Add columns for the requested `measures`, `rejected_by` (the first failed rule, or null) and `kept`."""
    evaluated = pack(docs, verdict=_apply_rules(docs, rules, measures))
    result_columns = {name: col("verdict")[name] for name in (*measures, "rejected_by")}
    return unpack(evaluated, **result_columns, kept=col("verdict.rejected_by").isNull())


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged and without a shuffle."""
    return unpack(
        pack(docs, verdict=_apply_rules(docs, rules, ())).where(
            col("verdict.rejected_by").isNull()
        )
    )


def run_cascade(
    rules: Sequence[Rule], measures: Sequence[str], texts: pa.Array
) -> pa.StructArray:
    """Apply the rules to a batch in the given order, skipping texts that an earlier rule rejected."""
    remaining, row_indices = Measures(texts), np.arange(len(texts))
    metrics = {name: getattr(remaining, name) for name in measures}
    rejected_by = np.full(len(texts), None)
    for rule in rules:
        rejected = rule.rejects(remaining)
        rejected_by[row_indices[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            remaining, row_indices = (
                remaining.of_texts(~rejected),
                row_indices[~rejected],
            )
    return to_struct_array(rejected_by=pa.array(rejected_by, pa.string()), **metrics)


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str]
) -> Column:
    ordered_rules = [profile.rule for profile in profile_rules(docs, rules, measures)]
    schema = ", ".join(["rejected_by string", *(f"{name} long" for name in measures)])
    return apply_text_udf(partial(run_cascade, ordered_rules, measures), schema)


def _profile_block(
    rules: Sequence[Rule], measures: Sequence[str], block: pa.RecordBatch
) -> dict:
    shared_measures = Measures(block["text"])
    for name in measures:
        getattr(shared_measures, name)
    rejected_counts, cpu_seconds = [], []
    for rule in rules:
        rule_measures = shared_measures.of_texts(np.ones(len(block), bool))
        start_time = time.thread_time()
        rejected_counts.append(int(rule.rejects(rule_measures).sum()))
        cpu_seconds.append(
            max(
                time.thread_time() - start_time,
                time.get_clock_info("thread_time").resolution,
            )
        )
    return {
        "rule": np.arange(len(rules)),
        "texts": [len(block)] * len(rules),
        "rejected": rejected_counts,
        "cpu": cpu_seconds,
    }
