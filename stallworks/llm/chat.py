"""Format conversations as training text with a loss mask, and parse that text back into turns.

Everything here is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    format_string,
    get,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from stallworks.llm.frames import join_summary, text_or_empty
from stallworks.operators.ordered import OrderedGroups, RowNumber
from stallworks.scratch import materialize

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The message format: `start`, role, `body`, the turns separated by `more`, and `end`.

    Where a text or role contains one of these delimiters or a `reserved` control string, it is
    escaped with a backslash after its first character. If backslashes are already there, one more
    is added, so escaping is reversible. No other text is changed.
    """

    start: str = "<s>"
    body: str = "[TEXT]"
    more: str = "[MORE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self.control_strings
        if any(len(token) < 2 or "\\" in token for token in tokens):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for token in tokens:
            if any(other[0] in token[1:] for other in tokens):
                raise ValueError(f"another control string could begin inside {token!r}")
            if sum(other.startswith(token) for other in tokens) > 1:
                raise ValueError(f"another control string begins with {token!r}")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.start, self.body, self.more, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(r"\\+") + r"\\", "$1")

    def _openers(self, escape_pattern: str) -> str:
        """Build a regex for a control string's first character when `escape_pattern` follows it."""
        patterns = (
            f"{_regex_quote(s[0])}(?={escape_pattern}{_regex_quote(s[1:])})"
            for s in self.control_strings
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `segment` (from 0), `n_segments`, the `formatted` text and its `loss_spans`:
    the `start` and `length`, in code points, of each turn of a trained role. Adjacent turns of one
    role are merged into one message. Each conversation produces one row, unless it has more than
    `turns_per_segment` turns. It is then split across rows, so that no task has to hold all of it.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text becomes an empty string, and rows with a null `conv_id` form
    one conversation. Texts are never truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be positive")
    turns = turns.select(
        struct("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    group_cols = "key", "segment", "n_segments"
    segments = (
        _assign_segments(turns, turns_per_segment)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
    )
    parts = flatten(
        transform(
            _merge_adjacent_turns(col("turns")),
            lambda message: _message_parts(message, template),
        )
    )
    return segments.select(*group_cols, parts.alias("parts")).select(
        "key.conv_id",
        "segment",
        "n_segments",
        array_join("parts.text", "").alias("formatted"),
        _loss_spans(col("parts")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into its original turns: an array of `role` and `text` structs."""

    def parse_message(fields: Column) -> Column:
        role = template.unescape(substr(fields[0], lit(len(template.start) + 1)))
        return transform(
            split(fields[1], _regex_quote(template.more)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split(formatted, _regex_quote(template.end)), "")
    fields = transform(
        messages, lambda message: split(message, _regex_quote(template.body))
    )
    return flatten(transform(fields, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(substr(formatted, span["start"] + 1, span["length"]))

    return array_join(transform(loss_spans, extract_span), "")


def audit_formatted(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted text and return counts and checksums for each conversation.

    `turns_sha256` covers role, line feed, text and line feed of each turn, and `loss_sha256` the
    trained text. Compare them with the source to verify that formatting is lossless. Partial
    SHA-256 digests cannot be combined, so a conversation's segments are collected into one row.
    """
    turns = parse_turns(col("formatted"), template)
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed = segments.withColumn("turns", turns).select(
        *("conv_id", "segment", "n_segments"),
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        extract_loss_text(col("formatted"), col("loss_spans"), template).alias(
            "trained"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

    def concat_segments(column: str) -> Column:
        sorted_segments = sort_array(collect_list(struct("segment", column)))
        return array_join(sorted_segments[column], "").alias(column)

    reassembled = (
        parsed.where("n_segments > 1")
        .groupBy("conv_id")
        .agg(
            *(F.sum(column).alias(column) for column in ("n_turns", "formatted_chars")),
            *map(concat_segments, ("transcript", "trained")),
        )
    )
    return reassembled.union(
        parsed.where("n_segments = 1").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `segment` and `n_segments`. Only conversations over `max_turns` need row numbers."""
    segment_counts = turns.groupBy("key").agg(
        ceil(count("*") / max_turns).alias("n_segments")
    )
    long_convs = materialize(segment_counts.where("n_segments > 1"))
    single_segment_cols = {
        "segment": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
    }
    if long_convs.isEmpty():
        return turns.withColumns(single_segment_cols)
    # The input partition id breaks ties between identical turns, whose order does not matter.
    long_conv_turns = join_summary(
        turns.withColumn("split", spark_partition_id()), long_convs, "key"
    )
    numbered = OrderedGroups.of(
        long_conv_turns, ["key"], [*_TURN_ORDER, "split"]
    ).annotate(n=RowNumber())
    segmented = numbered.rows().withColumn("segment", expr(f"(n - 1) div {max_turns}"))
    short_conv_turns = join_summary(turns, long_convs, "key", "left_anti").withColumns(
        single_segment_cols
    )
    return short_conv_turns.unionByName(segmented.drop("split", "n"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with the `texts` of adjacent turns of one `role`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return array(struct(turn.role.alias("role"), texts.alias("texts")))

        last = get(messages, size(messages) - 1)
        num_preceding = size(messages) - 1
        extended = make_message(concat(last.texts, array(turn.text)))
        return when(
            last.role == turn.role,
            concat(F.slice(messages, 1, num_preceding), extended),
        ).otherwise(concat(messages, make_message(array(turn.text))))

    return aggregate(turns, array().cast(_MESSAGES), append_turn)


def _message_parts(message: Column, template: ChatTemplate) -> Column:
    """Render a message as an array of `text` parts, each with a `trained` flag."""

    def make_part(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        prefix = when(index == 0, header).otherwise(template.more)
        is_trained = message.role.isin(list(template.trained_roles))
        return array(make_part(prefix), make_part(template.escape(text), is_trained))

    header = concat(
        lit(template.start), template.escape(message.role), lit(template.body)
    )
    turns = flatten(transform(message.texts, render_turn))
    return concat(turns, array(make_part(lit(template.end))))


def _loss_spans(parts: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_part(acc: Column, part: Column) -> Column:
        length = F.length(part.text).cast("long")
        span = array(struct(acc.position.alias("start"), length.alias("length")))
        spans = when(part.trained, concat(acc.spans, span)).otherwise(acc.spans)
        return make_state(acc.position + length, spans)

    initial_state = make_state(lit(0).cast("long"), array().cast(_SPANS))
    return aggregate(parts, initial_state, add_part, lambda acc: acc.spans)


def _regex_quote(literal: str) -> str:
    return rf"\Q{literal}\E"
