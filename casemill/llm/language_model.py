"""Train a GRU language model on the corpus with Spark and use it to score documents.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network's
vocabulary holds the most frequent words. All out-of-vocabulary (OOV) words map to one unknown token,
whose probability is divided among them by corpus count, with add-one smoothing and one slot for unseen
words. Scores are therefore true probabilities over a vocabulary that grows with the corpus and stays
in a DataFrame.

Training is a single epoch split into phases. In each phase, every task trains a replica of the network
on its partition of that phase's documents, and Spark averages the replicas. The network therefore
depends on how the corpus is partitioned; counts and `base_score` do not.

Null text is treated as empty, and an empty text consists of just the end token. Texts are never truncated.
Every row is counted and scored independently, regardless of its id. With no training documents, each token
has unigram probability 1. Empty input produces empty output. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.llm.documents import (
    to_list_array,
    map_blocks,
    alias_columns,
    apply_text_udf,
    to_struct_array,
    text,
    text_blocks,
)
from casemill.llm.gru import END_TOKEN, Network, Trainer
from casemill.llm.words import split_words
from casemill.operators.joins import spread_join
from casemill.sources.store import materialize

# Words are identified by their 64-bit hashes; this value is the end-of-text sentinel.
_END_WORD = 0
_UNKNOWN_TOKEN = 1
_BLOCK_BYTES = 16 << 20
# Scoring runs one time step per token of a block's longest text, and holds only that block's tokens in memory.
_SCORING_BLOCK_BYTES = 64 << 20
_PARAMETER_SHARDS = 64


class LanguageModelConfig(NamedTuple):
    """Network size and training hyperparameters.

    Counts for the `lookup_words` most frequent words are broadcast, and the rest are joined. This setting
    does not affect results as long as the broadcast words cover the network's `vocabulary`.
    """

    vocabulary: int = 4096
    classes: int = 48
    hidden: int = 24
    window: int = 16
    lanes: int = 256
    learning_rate: float = 0.02
    phases: int = 3
    lookup_words: int = 1 << 19


class WordCountLookup:
    """Lookup table of the most frequent words and their counts. Ties at a cutoff are broken by word hash."""

    def __init__(self, frequent: pa.Table, n_texts: int, vocabulary: int):
        sorted_counts = frequent.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self.words = pd.Index(np.append(_END_WORD, sorted_counts["word"].to_numpy()))
        # The extra trailing slot holds the defaults for lookup misses (index -1).
        self.counts = np.concatenate(
            [[n_texts], sorted_counts["count"].to_numpy(), [0]]
        )
        self.n_named = min(vocabulary, len(sorted_counts))
        self.tokens = np.full(len(self.counts), _UNKNOWN_TOKEN, np.int32)
        self.tokens[: self.n_named + 1] = [
            END_TOKEN,
            *range(_UNKNOWN_TOKEN + 1, _UNKNOWN_TOKEN + 1 + self.n_named),
        ]


class LanguageModel(NamedTuple):
    """A trained network and the `counts` (word, count) of its `n_tokens` training tokens (`n_distinct` unique)."""

    network: Network
    lookup: Broadcast
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    other_mass: int


def train_language_model(
    docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Compute word counts and train the network on all of `docs`."""
    texts = docs.select("doc_id", text().alias("text"))
    partial_counts = map_blocks(
        texts.select("text"), _count_words, "word long, count long", _BLOCK_BYTES
    )
    counts_df = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    end_token_count = F.sum(when(col("word") == _END_WORD, col("count")))
    n_tokens, n_distinct, n_texts = (
        value or 0
        for value in counts_df.agg(F.sum("count"), count("*"), end_token_count).first()
    )
    lookup = WordCountLookup(
        _get_most_frequent_words(counts_df.where(col("word") != _END_WORD), settings),
        n_texts,
        settings.vocabulary,
    )

    smoothed_vocab_counts = lookup.counts[: lookup.n_named + 1] + 1
    oov_mass = max(n_tokens + n_distinct + 1 - int(smoothed_vocab_counts.sum()), 1)
    network = Network.from_counts(
        np.insert(smoothed_vocab_counts, _UNKNOWN_TOKEN, oov_mass),
        settings.classes,
        settings.hidden,
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
    # Each phase uses three times the data of the previous one, so replicas are averaged early, before they diverge.
    bucket = pmod(xxhash64("doc_id", "text"), lit((3**settings.phases - 1) // 2))
    for phase in range(settings.phases):
        phase_df = texts.where(
            bucket.between((3**phase - 1) // 2, (3 ** (phase + 1) - 3) // 2)
        ).select("text")
        phase_settings = settings._replace(
            learning_rate=settings.learning_rate / 2**phase
        )
        network = _train_and_average_replicas(
            phase_df, network, broadcast_lookup, phase_settings
        )
    return LanguageModel(
        network, broadcast_lookup, counts_df, n_tokens, n_distinct, oov_mass
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training) and two log10 probabilities for each row.

    `score` comes from the full model, and `base_score` from the add-one smoothed unigram counts alone.
    """
    score_schema = "network double, n_tokens long, n_known long, n_other long, counts double, other_counts double"
    scores = apply_text_udf(
        partial(_score_texts, model.network, model.lookup),
        f"{score_schema}, unlisted array<long>",
        _SCORING_BLOCK_BYTES,
    )
    scored_df = docs.select(
        "doc_id", *alias_columns(scores=scores, place=monotonically_increasing_id())
    )
    scored_df = materialize(scored_df.select("doc_id", "place", "scores.*"))
    rare_word_stats_df = (
        spread_join(
            scored_df.select("place", explode("unlisted").alias("word")),
            model.counts,
            ["word"],
        )
        .groupBy("place")
        .agg(
            *alias_columns(
                n_rare=count("*"), rare_counts=F.sum(log10(col("count") + 1))
            )
        )
    )
    rare_log_counts = zeroifnull("rare_counts")
    total_mass = lit(model.n_tokens + model.n_distinct + 1)
    oov_mass = lit(model.other_mass)
    output_columns = alias_columns(
        n_known=col("n_known") + zeroifnull("n_rare"),
        base_score=col("counts")
        + rare_log_counts
        - col("n_tokens") * log10(total_mass),
        score=col("network")
        + col("other_counts")
        + rare_log_counts
        - col("n_other") * log10(oov_mass),
    )
    return scored_df.join(rare_word_stats_df, "place", "left").select(
        "doc_id", "n_tokens", *output_columns
    )


def _get_most_frequent_words(
    counts_df: DataFrame, settings: LanguageModelConfig
) -> pa.Table:
    """Collect at most `lookup_words` of the most frequent words, excluding all words tied at the cutoff count."""
    histogram = counts_df.groupBy(col("count").alias("times")).count()
    cumulative_words, cutoff = 0, 0
    for frequency, n_words in histogram.orderBy(desc("times")).take(
        settings.lookup_words + 1
    ):
        cumulative_words += n_words
        if cumulative_words > settings.lookup_words:
            cutoff = frequency
            break
    return counts_df.where(col("count") > cutoff).toArrow()


def _train_and_average_replicas(
    texts: DataFrame, network: Network, lookup: Broadcast, settings: LanguageModelConfig
) -> Network:
    """Train one replica per partition and average them weighted by token count, in parallel by parameter shard."""
    replicas_df = texts.mapInArrow(
        partial(_train_partition, network, lookup, settings),
        "piece long, tokens long, values array<float>",
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(col("values")), col("tokens").cast("double")
    )
    shards = dict(replicas_df.groupBy("piece").agg(weighted_mean).collect())
    if not shards:
        return network
    return network.with_vector(
        np.concatenate(
            [shards[shard_id].toArray() for shard_id in range(_PARAMETER_SHARDS)],
            dtype=np.float32,
        )
    )


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, with an end sentinel after each text, and each text's token count."""
    sequences, lengths = [], []
    for block in text_blocks(texts):
        words = split_words(texts[block], lower=True)
        sequences.append(
            np.insert(words.hashes.view(np.int64), np.cumsum(words.counts), _END_WORD)
        )
        lengths.append(words.counts + 1)
    return np.concatenate(sequences), np.concatenate(lengths)


def _count_words(block: pa.RecordBatch) -> dict:
    return dict(
        zip(
            ("word", "count"),
            np.unique(_tokenize_texts(block["text"])[0], return_counts=True),
        )
    )


def _train_partition(
    network: Network,
    lookup: Broadcast,
    settings: LanguageModelConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(network, settings.window, settings.lanes, settings.learning_rate)
    n_tokens = 0
    # Training only distinguishes in-vocabulary words, whose index is small enough to fit in the CPU cache.
    vocab_index = lookup.value.words[: lookup.value.n_named + 1]
    for batch in batches:
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            words, _ = _tokenize_texts(batch["text"][block])
            trainer.learn(lookup.value.tokens[vocab_index.get_indexer(words)])
            n_tokens += len(words)
    if n_tokens:
        shards = np.array_split(trainer.network.vector, _PARAMETER_SHARDS)
        yield pa.record_batch(
            {
                "piece": np.arange(_PARAMETER_SHARDS),
                "tokens": [n_tokens] * _PARAMETER_SHARDS,
                "values": shards,
            }
        )


def _score_texts(
    network: Network, lookup: Broadcast, texts: pa.Array
) -> pa.StructArray:
    log_counts = np.log10(lookup.value.counts + 1)
    tokens, stats = zip(
        *(
            _encode_texts(lookup.value, log_counts, texts[block])
            for block in text_blocks(texts)
        )
    )
    tokens, stats = np.concatenate(tokens), pa.concat_arrays(stats)
    return to_struct_array(
        network=network.log_likelihoods(tokens, stats.field("n_tokens").to_numpy())
        / np.log(10),
        **{field.name: stats.field(field.name) for field in stats.type},
    )


def _encode_texts(
    lookup: WordCountLookup, lookup_log_counts: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the concatenated token ids of all texts and the unigram statistics of each text."""
    words, lengths = _tokenize_texts(texts)
    lookup_indices = lookup.words.get_indexer(words)
    tokens = lookup.tokens[lookup_indices]
    log_counts = lookup_log_counts[lookup_indices]
    offsets = np.cumsum(lengths) - lengths
    miss_positions = np.flatnonzero(lookup_indices < 0)
    return tokens, to_struct_array(
        n_tokens=lengths,
        n_known=np.add.reduceat(log_counts > 0, offsets, dtype=np.int64),
        n_other=np.add.reduceat(tokens == _UNKNOWN_TOKEN, offsets, dtype=np.int64),
        counts=np.add.reduceat(log_counts, offsets),
        other_counts=np.add.reduceat(log_counts * (tokens == _UNKNOWN_TOKEN), offsets),
        unlisted=to_list_array(
            words[miss_positions],
            np.searchsorted(offsets, miss_positions, side="right") - 1,
            len(texts),
        ),
    )
