"""Corpus-level report jobs, one per operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from casemill.llm import (
    chat,
    decontamination,
    language_model,
    lines,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    quality,
    token_counts,
)
from casemill.llm.documents import alias_columns, text
from casemill.llm.tables import read_corpus_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occurred earlier, and report the removed spans per document."""
    return passages.remove_repeated_passages(_read_documents(spark, data_dir))


def token_budget(
    spark: SparkSession, data_dir: str, limit: int = 4096, model_path: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds `limit`, and how many code points fit."""
    output_columns = alias_columns(
        n_bytes=octet_length(text()).cast("long"),
        n_tokens=token_counts.token_count(),
        over_limit=token_counts.token_count() > limit,
        chars_within_limit=token_counts.longest_prefix_within(limit),
    )
    return token_counts.with_prefix_tokens(
        _read_documents(spark, data_dir), model_path
    ).select("doc_id", *output_columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of the strict-format matches."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    spans_df = personal_data.find_personal_data(_read_documents(spark, data_dir))
    count_columns = {
        f"n_{kind}": (size("base") - size(array_remove("base.kind", kind))).cast("long")
        for kind in personal_data.SEED_FORMATS
    }
    output_columns = alias_columns(
        **count_columns,
        base_sha256=sha2(serialize_spans(col("base")), 256),
        spans=serialize_spans(col("spans")),
    )
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select("doc_id", *output_columns)


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the quality rules.

    `base_failed` flags texts that are too short or highly repetitive.
    """
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality.evaluate_quality(
        _read_documents(spark, data_dir), measures=metrics
    )
    base_failed = quality.TOO_SHORT.rejects(
        quality_df
    ) | quality.REPEATED_WORDS.rejects(quality_df)
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained on 6/7 of the corpus; the rest is held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = equal_null(crc32(col("doc_id").cast("string")) % 7, lit(2))
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 3-word shingles and an 85% similarity threshold."""
    similarity_config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_near_duplicates(
        _read_documents(spark, data_dir), similarity_config
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by 10 or more documents, and report each document's drop count and cleaned-text digest."""
    docs = _read_documents(spark, data_dir)
    output_columns = alias_columns(
        n_dropped=size("dropped_lines").cast("long"), kept_sha256=sha2("text", 256)
    )
    return (
        lines.build_line_index(docs)
        .clean(docs)
        .select("doc_id", "n_lines", *output_columns)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the chat template and compute its loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(
        turns.withColumn("parts", chat.text_to_parts(col("text")))
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, parse the output back, and return digests of the result per conversation."""
    round_trip_df = chat.round_trip(
        turns.withColumn("parts", chat.text_to_parts(col("text")))
    )
    digest_columns = alias_columns(
        turns_sha256=sha2("transcript", 256),
        loss_chars=length("loss_text").cast("long"),
        loss_sha256=sha2("loss_text", 256),
    )
    return round_trip_df.select(
        "conv_id",
        "n_turns",
        *digest_columns,
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, a digest of the matched item ids, and the longest match."""
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each document is sampled, with source weights cycling 3, 1, 2 and a budget of 150% of all words."""
    plan_df = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
