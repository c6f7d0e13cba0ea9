"""Chat formatting: conversations as one marked-up training text each, with a loss mask.

The template opens a message with ``<|im_start|>role`` and a line feed and
closes it with ``<|im_end|>``. Adjacent turns of one role share a message;
``<|im_cont|>`` stands between their texts, so merging loses nothing.

Markers can only be opened by the two characters ``<|``. Inside roles and
texts every ``<|`` is written ``<||``, which no marker contains, so a text
that spells a marker stays text and :func:`parse_turns` restores it exactly.

Everything is built from array expressions: turns are collected and sorted
per conversation, runs of one role are cut out as slices, and the pieces
are joined. A conversation is one output value, so its turns must fit in a
row; their number does not otherwise matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, CONTINUE, LINE_FEED = "<|im_start|>", "<|im_end|>", "<|im_cont|>", "<|im_lf|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``loss_spans`` lists the code point ranges (start, end; end exclusive)
    of the texts spoken by ``loss_roles``, without markers.

    Turns are ordered by turn, a NULL turn first; turns with equal numbers
    by role, then text; repeated rows are repeated turns. A NULL role or
    text counts as empty. Turns with a NULL conv_id form one conversation.
    An empty table gives no rows.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn_at = lambda i: F.get("turns", i)
    new_role = lambda i: ~turn_at(i).role.eqNullSafe(turn_at(i - 1).role)
    run_end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("turns"))

    def message(start: Column, k: Column) -> Column:
        role = turn_at(start).role
        texts = F.slice("turns", start + 1, run_end(k) - start)
        header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"))
        spoken = F.transform(
            texts,
            lambda t, i: F.struct(
                F.when(i == 0, header).otherwise(F.lit(CONTINUE)).alias("marker"),
                escape(t.text).alias("text"),
                F.when(i == F.size(texts) - 1, F.lit(END + "\n")).otherwise(F.lit("")).alias("close"),
                role.isin(*loss_roles).alias("loss"),
            ),
        )
        return spoken

    def add_span(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece.marker)
        end = start + F.length(piece.text)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + F.length(piece.close)).alias("at"),
            F.when(piece.loss, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"),
        )

    no_spans = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    return (
        turns.select("conv_id", said.alias("said"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
        .withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), new_role))
        .withColumn("pieces", F.flatten(F.transform("starts", message)))
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: F.concat(p.marker, p.text, p.close)), "").alias("formatted"),
            F.aggregate("pieces", no_spans, add_span, lambda state: state.spans).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, in order: an array of (role, text)."""

    def read(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring_index(F.substring(message, F.length(role) + 2, F.length(message)), END, 1)
        name = unescape(F.replace(role, F.lit(LINE_FEED), F.lit("\n")))
        return F.transform(
            F.split(body, r"<\|im_cont\|>"), lambda text: F.struct(name.alias("role"), unescape(text).alias("text"))
        )

    messages = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(messages, read))


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between its spans.

    In UTF-32 every character takes four bytes, so a span is cut out without
    counting characters from the start. A byte order mark stands before each
    piece for the decoder to remove, which keeps one that the text begins with.
    """
    mark = F.lit(bytes([0, 0, 0xFE, 0xFF]))
    cut = lambda wide, span: F.substring(wide, span.start * 4 + 1, (span.end - span.start) * 4)
    join = lambda wide: F.array_join(F.transform(spans, lambda span: unescape(F.decode(F.concat(mark, cut(wide, span)), "UTF-32"))), "")
    # The text is converted once: as an element of an array it is a value, not an expression to repeat per span.
    return F.transform(F.array(F.encode(formatted, "UTF-32")), join)[0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read every formatted conversation back and digest its turns and its loss text.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed for each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    lines = F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (
        formatted.withColumn("read", parse_turns(F.col("formatted")))
        .withColumn("loss", masked_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
