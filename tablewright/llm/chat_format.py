r"""Format conversations as training text with a loss mask, using only Spark SQL functions.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST][IMAGE]
    What is this?[/INST][ASSISTANT]A cat.</s>

Message parts are joined with newlines, with a placeholder for each attachment. Custom roles are
rendered as ``[ROLE]name[SAYS]text[/ROLE]``. Special tokens in message text are escaped with a
backslash after the first character, as in ``<\/s>``; already escaped ones get an extra backslash.
This prevents turn injection, is reversible, and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tablewright.llm.content_parts import (
    ATTACHMENT_TYPES,
    PartTokenCounter,
    PartVisitor,
)

BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(token for delimiters in TURN_DELIMITERS.values() for token in delimiters),
    *CUSTOM_ROLE_DELIMITERS,
    *PLACEHOLDERS.values(),
)
PART_SEPARATOR = "\n"


class PartTextRenderer(PartVisitor):
    """Render a content part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        return lit(PLACEHOLDERS["image"])

    def audio(self, part: Column) -> Column:
        return lit(PLACEHOLDERS["audio"])

    def document(self, part: Column) -> Column:
        return lit(PLACEHOLDERS["document"])


def escape(text: Column) -> Column:
    """Escape all special tokens in the text."""
    return regexp_replace(
        text, rf"([<\[])(?=\\*{_SPECIAL_TOKEN_SUFFIX_PATTERN})", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(
        text, rf"([<\[])\\(?=\\*{_SPECIAL_TOKEN_SUFFIX_PATTERN})", "$1"
    )


def format_conversations(
    messages_df: DataFrame,
    token_counter: PartVisitor = PartTokenCounter(),
    train_on_end: bool = False,
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format messages from ``conv_id``, ``turn``, ``role`` and ``parts``, ignoring other columns.

    Returns ``conv_id``, ``segment``, ``text``, ``loss_spans`` (start and end of each assistant
    message, including its EOS token if ``train_on_end``), ``attachments`` (type, uri, placeholder
    position and expanded token count, in order) and ``attachment_tokens``. Positions are zero-based
    code point offsets with exclusive ends. Each row holds the turns starting at ``segment`` times
    ``turns_per_segment``, so a very long conversation is split across many rows and tasks.

    Every message is a turn, including duplicates. Ties on turn number are broken by role and then
    content, and null turn numbers sort last in segment 0. Null roles, parts and texts are treated
    as empty, and all null ids form one conversation. An empty input produces an empty output.
    """
    parts = coalesce(col("parts"), array())
    turns_df = messages_df.select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_segment), lit(0)).alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(parts, PartTextRenderer().visit).alias("pieces"),
        transform(
            parts, lambda part: _build_attachment_reference(part, token_counter)
        ).alias("references"),
    )
    prefix, suffix = _get_turn_delimiters(col("role"))
    turn_text = concat(prefix, array_join("pieces", PART_SEPARATOR), suffix)
    window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(col("turn").asc_nulls_last(), "role", "pieces", "references")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = turns_df.withColumn(
        "end", len(BOS_TOKEN) + F.sum(length(turn_text)).over(window)
    )

    body_start = col("end") - length(turn_text) + length(prefix)
    loss_end = col("end") if train_on_end else col("end") - length(suffix)
    loss_span = struct(body_start.alias("start"), loss_end.alias("end"))
    turn = struct(
        "end",
        turn_text.alias("text"),
        when(col("role") == "assistant", loss_span).alias("loss"),
        _locate_attachments(col("pieces"), col("references"), body_start).alias(
            "attachments"
        ),
    )
    segments_df = offsets_df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    attachments = flatten("turns.attachments")
    return segments_df.select(
        "conv_id",
        "segment",
        concat(lit(BOS_TOKEN), array_join("turns.text", "")).alias("text"),
        array_compact("turns.loss").alias("loss_spans"),
        attachments.alias("attachments"),
        _array_sum(attachments["tokens"]).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""
    custom_prefix, role_separator, custom_suffix = CUSTOM_ROLE_DELIMITERS
    prefixes = [*(prefix for prefix, _ in TURN_DELIMITERS.values()), custom_prefix]
    raw_turns = split(text, f"(?={_build_regex_alternation(prefixes)})")

    def parse_turn(turn: Column) -> Column:
        role_and_body = split(
            _strip_delimiters(turn, custom_prefix, custom_suffix),
            re.escape(role_separator),
        )
        role = unescape(get(role_and_body, 0))
        body = get(role_and_body, 1)
        for name, (prefix, suffix) in TURN_DELIMITERS.items():
            role = when(turn.startswith(prefix), name).otherwise(role)
            body = when(
                turn.startswith(prefix), _strip_delimiters(turn, prefix, suffix)
            ).otherwise(body)
        return struct(role.alias("role"), unescape(body).alias("text"))

    return transform(F.slice(raw_turns, 2, size(raw_turns)), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(substring(text, span["start"] + 1, span["end"] - span["start"]))

    return array_join(transform(spans, extract_span), "")


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the formatted text and compute counts and digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text in the loss spans. Hashing requires the whole conversation in a single task.
    """
    turns = parse_turns(col("text"))
    parsed_df = formatted_df.withColumn("turns", turns).select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        array_join(transform("turns", _serialize_turn), "").alias("transcript"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").alias("chars"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sort_array(collect_list(struct("segment", "transcript", "loss"))).alias(
            "segments"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    loss_text = array_join("segments.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.transcript", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _build_regex_alternation(literals) -> str:
    return f"(?:{'|'.join(map(re.escape, literals))})"


_SPECIAL_TOKEN_SUFFIX_PATTERN = _build_regex_alternation(
    token[1:] for token in SPECIAL_TOKENS
)


def _get_turn_delimiters(role: Column) -> tuple[Column, Column]:
    custom_prefix, role_separator, custom_suffix = map(lit, CUSTOM_ROLE_DELIMITERS)
    prefix = concat(custom_prefix, escape(role), role_separator)
    suffix = custom_suffix
    for name, (role_prefix, role_suffix) in TURN_DELIMITERS.items():
        prefix = when(role == name, role_prefix).otherwise(prefix)
        suffix = when(role == name, role_suffix).otherwise(suffix)
    return prefix, suffix


def _build_attachment_reference(part: Column, token_counter: PartVisitor) -> Column:
    reference = struct(
        part["type"].alias("type"),
        part["uri"].alias("uri"),
        token_counter.visit(part).cast("bigint").alias("tokens"),
    )
    return when(part["type"].isin(*ATTACHMENT_TYPES), reference)


def _locate_attachments(
    rendered_parts: Column, references: Column, body_start: Column
) -> Column:
    def add_position(reference: Column, index: Column) -> Column:
        offset = _array_sum(transform(F.slice(rendered_parts, 1, index), length))
        return reference.withField(
            "position", body_start + offset + index * len(PART_SEPARATOR)
        )

    return array_compact(transform(references, add_position))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _strip_delimiters(turn: Column, prefix: str, suffix: str) -> Column:
    return substring(turn, len(prefix) + 1, length(turn) - len(prefix) - len(suffix))


def _serialize_turn(turn: Column) -> Column:
    return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
