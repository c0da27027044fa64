"""Format conversations of typed content parts for training, using only built-in DataFrame functions.

A turn has a role and a list of parts: text, image, audio or document. A visitor renders the parts in
order. Text is rendered inline, and each attachment is replaced by a placeholder and recorded with its
URI and the number of tokens that the model will expand it to. Each turn is formatted as

    <|im_start|>role
    content<|im_end|>

Roles and texts are escaped by inserting a backslash after every `<` that precedes `|`, a backslash or
the end of its part. This prevents special token injection, and unescaping restores the text exactly.

Turns are ordered by `turn` (nulls last), then by role and parts. Duplicate rows are separate turns.
A null role or text is treated as empty, null parts are dropped, unknown part types are treated as text,
and missing attachment sizes default to the minimum. Rows with a null conv_id form one conversation.
Texts are never truncated. Empty input produces empty output. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    isnull,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from casemill.llm.arrays import let, cumulative_sum
from casemill.llm.documents import alias_columns
from casemill.operators.joins import spread_join
from casemill.sources.store import materialize

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 1024

_ROLE_NEWLINE_TOKEN = "<|newline|>"


@dataclass(frozen=True)
class PartVisitor:
    """Render content parts by type. Subclass to override a `visit_<type>` method or to add a type.

    Text token counts are estimated from byte length; use `token_counts` on the output for exact counts.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Render a part as a struct (rendered, tokens, type, uri). `type` is null except for attachments."""
        methods = {
            name.removeprefix("visit_"): getattr(self, name)
            for name in dir(self)
            if name.startswith("visit_")
        }
        branches = (
            when(part["type"] == part_type, method(part))
            for part_type, method in methods.items()
            if part_type != "text"
        )
        return coalesce(*branches, self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        return _build_rendered_part(
            escape(text),
            ceil(octet_length(text) / self.bytes_per_token),
            lit(None),
            lit(None),
        )

    def visit_image(self, part: Column) -> Column:
        return attachment_placeholder(
            part,
            _to_unit_count(part["width"] / self.patch_pixels)
            * _to_unit_count(part["height"] / self.patch_pixels),
        )

    def visit_audio(self, part: Column) -> Column:
        return attachment_placeholder(
            part, _to_unit_count(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return attachment_placeholder(
            part, _to_unit_count(part["pages"]) * self.tokens_per_page
        )


def attachment_placeholder(part: Column, tokens: Column) -> Column:
    """Render an attachment as a placeholder for its type, such as <|image|>, with the given token count."""
    return _build_rendered_part(
        concat(lit("<|"), part["type"], lit("|>")), tokens, part["type"], part["uri"]
    )


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format turns (conv_id, turn, role, parts) into one row per conversation, using a single shuffle.

    Returns conv_id, `formatted`, the `loss_mask` spans (turn, start, end) over the assistant's texts, the
    `attachments` (turn, start, type, uri, tokens) and the total `expanded_tokens` of all parts. `turn` is
    the zero-based index within the row. Offsets are zero-based code points, with the end exclusive.

    Each row must fit in a task's memory. For larger conversations, set `turns_per_row` to split them by
    turn number into rows with a `segment` column. Segments are formatted independently and concatenate
    to the same text.
    """
    group_keys = {"conv_id": col("conv_id")}
    if turns_per_row:
        group_keys["segment"] = floor(col("turn") / turns_per_row)
    role = coalesce("role", lit(""))
    parts = coalesce(array_compact("parts"), array())
    message = struct(isnull("turn"), "turn", *alias_columns(role=role, parts=parts))
    # Repartition first to avoid a map-side partial aggregation, which would not reduce the shuffle size.
    messages = turns.select(*alias_columns(**group_keys, message=message)).repartition(
        *group_keys
    )
    ordered = messages.groupBy(*group_keys).agg(
        sort_array(collect_list("message")).alias("messages")
    )
    pieces = flatten(
        transform("messages", lambda msg, turn_index: _pieces(visitor, msg, turn_index))
    )
    return ordered.select(
        *group_keys,
        inline(transform(array(let(pieces, _add_offsets)), _assemble_pieces)),
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add the unescaped `turns` (role, text) and `loss_text`, parsed from `formatted` and `loss_mask` only."""

    def parse_turn(block: Column) -> Column:
        lines = split(left(block, length(block) - len(TURN_END)), "\n", 2)
        role = unescape(replace(lines[0], lit(_ROLE_NEWLINE_TOKEN), lit("\n")))
        return struct(*alias_columns(role=role, text=unescape(lines[1])))

    def parse_blocks(blocks: Column) -> Column:
        # Indexing by code point is a linear scan, so extract each span from its turn instead of the full text.
        def extract_span(ends: Column, span: Column) -> Column:
            block = blocks[span["turn"]]
            offset = span["start"] - ends[span["turn"]] + length(block)
            return unescape(
                substring(
                    block,
                    (offset + 1).cast("int"),
                    (span["end"] - span["start"]).cast("int"),
                )
            )

        block_ends = cumulative_sum(
            transform(blocks, lambda block: length(block) + len(TURN_START))
        )
        span_texts = let(
            block_ends,
            lambda ends: transform("loss_mask", lambda span: extract_span(ends, span)),
        )
        return struct(
            *alias_columns(
                turns=transform(blocks, parse_turn),
                loss_text=array_join(span_texts, ""),
            )
        )

    blocks = F.filter(
        split("formatted", rf"\Q{TURN_START}\E"), lambda _, index: index > 0
    )
    return conversations.drop("turns", "loss_text").select(
        "*", inline(transform(array(blocks), parse_blocks))
    )


def round_trip(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format the turns, parse the output back, and return one row per conversation.

    Returns the `transcript` (role and text of each turn, each followed by a newline), the `loss_text`,
    n_turns, formatted_chars, n_attachments and expanded_tokens. Conversations with more than
    `segment_turns` turns are formatted and parsed in parallel segments. Only their `transcript` and
    `loss_text` are concatenated afterwards; the counts are summed.
    """
    turns = turns.select("conv_id", "turn", "role", "parts")
    long_conv_ids = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > segment_turns)
    )
    if long_conv_ids.isEmpty():
        return _extract_contents(format_conversations(turns, visitor), "conv_id")
    short_conv_turns = spread_join(
        turns, long_conv_ids, ["conv_id"], "left_anti", nulls_match=True
    )
    long_conv_turns = spread_join(
        turns, long_conv_ids, ["conv_id"], "left_semi", nulls_match=True
    )
    segments = _extract_contents(
        format_conversations(long_conv_turns, visitor, segment_turns),
        "conv_id",
        "segment",
    )

    def concat_segments(name: str) -> Column:
        sorted_segments = sort_array(
            collect_list(struct(isnull("segment"), "segment", name))
        )
        return array_join(sorted_segments[name], "")

    content_dtypes = segments.drop("conv_id", "segment").dtypes
    merged = segments.groupBy("conv_id").agg(
        *(
            (concat_segments(name) if dtype == "string" else F.sum(name)).alias(name)
            for name, dtype in content_dtypes
        )
    )
    return _extract_contents(
        format_conversations(short_conv_turns, visitor), "conv_id"
    ).unionByName(merged)


def _extract_contents(formatted: DataFrame, *key_columns: str) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    results = alias_columns(
        transcript=array_join(lines, ""),
        n_turns=size("turns").cast("long"),
        formatted_chars=length("formatted").cast("long"),
        n_attachments=size("attachments").cast("long"),
    )
    return parse_conversations(formatted).select(
        *key_columns, *results, "loss_text", "expanded_tokens"
    )


def _build_rendered_part(
    rendered: Column, tokens: Column, part_type: Column, uri: Column
) -> Column:
    return struct(
        *alias_columns(
            rendered=rendered,
            tokens=tokens.cast("long"),
            type=part_type.cast("string"),
            uri=uri.cast("string"),
        )
    )


def _to_unit_count(amount: Column) -> Column:
    """Round an amount up, defaulting to 1 if it is null or outside the range [1, 2**24]."""
    return when(amount.between(1, 1 << 24), ceil(amount)).otherwise(1)


def _pieces(visitor: PartVisitor, message: Column, turn_index: Column) -> Column:
    """Render a turn as an array of its header, content parts and footer."""

    def build_piece(rendered_part: Column, is_trained: Column) -> Column:
        return struct(
            *alias_columns(part=rendered_part, turn=turn_index, is_trained=is_trained)
        )

    def build_markup(rendered: Column) -> Column:
        return array(
            build_piece(
                _build_rendered_part(rendered, lit(0), lit(None), lit(None)), lit(False)
            )
        )

    role = replace(escape(message["role"]), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
    rendered_parts = transform(message["parts"], lambda part: visitor.visit(part))
    content = transform(
        rendered_parts,
        lambda part: build_piece(
            part, (message["role"] == TRAINED_ROLE) & part["type"].isNull()
        ),
    )
    return concat(
        build_markup(concat(lit(TURN_START), role, lit("\n"))),
        content,
        build_markup(lit(TURN_END)),
    )


def _add_offsets(pieces: Column) -> Column:
    """Add `start` and `end` offsets to each piece."""

    def set_offsets(piece: Column, end: Column) -> Column:
        return piece.withField(
            "start", end - length(piece["part"]["rendered"])
        ).withField("end", end)

    return zip_with(
        pieces,
        cumulative_sum(
            transform(pieces, lambda piece: length(piece["part"]["rendered"]))
        ),
        set_offsets,
    )


def _assemble_pieces(pieces: Column) -> Column:
    def to_span(piece: Column) -> Column:
        return piece.dropFields("part", "is_trained")

    def to_attachment(piece: Column) -> Column:
        metadata = {name: piece["part"][name] for name in ("type", "uri", "tokens")}
        return struct(
            *alias_columns(turn=piece["turn"], start=piece["start"], **metadata)
        )

    results = alias_columns(
        formatted=array_join(pieces["part"]["rendered"], ""),
        loss_mask=transform(
            F.filter(pieces, lambda piece: piece["is_trained"]), to_span
        ),
        attachments=transform(
            F.filter(pieces, lambda piece: piece["part"]["type"].isNotNull()),
            to_attachment,
        ),
        expanded_tokens=aggregate(
            pieces["part"]["tokens"], lit(0).cast("long"), lambda acc, x: acc + x
        ),
    )
    return struct(*results)
