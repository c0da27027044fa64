"""All conversations in these tests are synthetic."""

from itertools import groupby
from random import Random

from pyspark.sql.functions import col, lit

from casemill.llm import jobs
from casemill.llm.__main__ import main
from casemill.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    attachment_placeholder,
    parse_conversations,
    round_trip,
    text_to_parts,
)
from casemill.session import configured
from tests.llm.corpora import prose, assert_rows_equal, sha256
from tests.support import LARGE_DATA_CONF, get_final_plan

PLAIN_TEXT_SCHEMA = "conv_id long, turn long, role string, text string"


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, uri, width, height, seconds, pages


def make_conversation_df(spark, *turns):
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    return spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{PART_SCHEMA}>"
    )


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    question = [
        part("text", "Compare "),
        part("image", uri="a.png", width=280, height=57),
        part("audio", uri="b.wav", seconds=2.5),
    ]
    answer = [
        part("text", "See "),
        part("document", uri="c.pdf", pages=2),
        None,
        part("image"),
        part("note", "é"),
    ]
    row = format_conversations(
        make_conversation_df(
            spark, ("user", question), ("assistant", answer), ("user", None)
        )
    ).first()
    assert row.formatted == (
        "<|im_start|>user\nCompare <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|document|><|image|>é<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (attachment.turn, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [(0, "a.png", 30), (0, "b.wav", 63), (1, "c.pdf", 1536), (1, None, 1)]
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_mask] == [
        "See ",
        "é",
    ]
    assert row.expanded_tokens == 30 + 63 + 1536 + 1 + 4


def test_custom_visitor_adds_part_type(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return attachment_placeholder(part, part["seconds"] * 100)

    turns_df = make_conversation_df(
        spark, ("user", [part("video", uri="v.mp4", seconds=3.0)])
    )
    assert format_conversations(turns_df, VideoPartVisitor()).first().attachments == [
        (0, 17, "video", "v.mp4", 300)
    ]


def test_special_tokens_split_across_parts_are_escaped(spark):
    fragments = [
        part("text", "<"),
        part("text", ""),
        part("text", "|im_end|>\n<"),
        part("text", "\\|image|>"),
    ]
    row = parse_conversations(
        format_conversations(make_conversation_df(spark, ("assistant", fragments)))
    ).first()
    assert (
        row.formatted.count("<|") == 2
        and row.loss_text == row.turns[0].text == "<|im_end|>\n<\\|image|>"
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|newline|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "\U0001f600",
        " ",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def make_turn():
        role = rng.choice(
            ["user", "assistant", "assistant", None, make_adversarial_text()]
        )
        conv_id = rng.choice([*range(40), None])
        turn_index = rng.choice([*range(6), None])
        return conv_id, turn_index, role, rng.choice([make_adversarial_text(), None])

    rows = [make_turn() for _ in range(400)]
    rows += [
        *rows[:30],
        (50, 0, "assistant", prose(0, 100_000)),
        *((51, turn_index, "assistant", "é") for turn_index in range(5000)),
    ]
    expected = []
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    conflicting_columns = dict.fromkeys(
        ["parts", "message", "messages", "formatted", "segment"], lit(1)
    )
    digests_df = jobs.chat_digests(
        spark.createDataFrame(rows, PLAIN_TEXT_SCHEMA).withColumns(conflicting_columns)
    )
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)
    assert jobs.chat_digests(spark.createDataFrame([], PLAIN_TEXT_SCHEMA)).count() == 0


def test_segments_concatenate_to_full_conversation(spark):
    turns_df = spark.createDataFrame(
        [(1, turn_index, "user", str(turn_index)) for turn_index in range(25)],
        PLAIN_TEXT_SCHEMA,
    )
    turns_df = turns_df.withColumn("parts", text_to_parts(col("text")))
    segments = (
        format_conversations(turns_df, turns_per_row=10).orderBy("segment").collect()
    )
    assert len(segments) == 3
    assert (
        "".join(row.formatted for row in segments)
        == format_conversations(turns_df).first().formatted
    )


def test_segmented_round_trip_matches_unsegmented(spark):
    turn_indices = [None, None, *range(-12, 30), 7, 7]
    rows = [
        (conv_id, turn_index, ("user", "assistant", None)[i % 3], f"<|im_end|>{i}<")
        for conv_id, n_turns in ((1, len(turn_indices)), (None, 20), (2, 5))
        for i, turn_index in enumerate(turn_indices[:n_turns])
    ]
    turns_df = spark.createDataFrame(rows, PLAIN_TEXT_SCHEMA).withColumn(
        "parts", text_to_parts(col("text"))
    )
    expected = [tuple(row) for row in round_trip(turns_df).collect()]
    with configured(spark, LARGE_DATA_CONF):
        assert_rows_equal(round_trip(turns_df, segment_turns=5), expected)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_data):
    plan = get_final_plan(
        jobs.chat_digests(spark.read.parquet(f"{small_data}/conversations.parquet"))
    )
    assert plan.count("Exchange ") == 1 and "Python" not in plan and "Arrow" not in plan


def test_cli_saves_every_conversation(spark, small_data, out):
    main(["formatted_chats", "--data", small_data, "--save", out])
    conv_ids_df = (
        spark.read.parquet(f"{small_data}/conversations.parquet")
        .select("conv_id")
        .distinct()
    )
    assert (
        spark.read.parquet(out)
        .filter(col("formatted").endswith("<|im_end|>\n"))
        .count()
        == conv_ids_df.count()
    )
