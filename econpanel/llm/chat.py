"""Chat formatting: conversations as one training string each, with the loss mask of the replies.

A conversation becomes blocks `<|im_start|>role<|im_sep|>text<|im_end|>`. Adjacent turns of one role
share a block, with `<|im_sep|>` between their texts. Inside texts and roles every `<|`, also with
backslashes between its characters, gets one more backslash, so that no text can open or close a
turn, and removing that backslash restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per `conv_id` with `segments`, in order, and `formatted`, their concatenation.

    Each segment has a `text` and `in_loss`, true where a model is trained to produce it: on the
    texts of `trained_role`, not on control strings. `turns` holds conv_id, turn, role and text;
    other columns are left out. Turns are sorted by turn, role and text, with null turns first, so
    ties and repeated rows have one order; a repeated row is a turn of its own. Null roles and texts
    count as empty, and rows with a null conv_id form one conversation. No rows give no rows. A
    conversation is one output string, so it has to fit in a row.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opens_block(i: Column) -> Column:
        return (i == 0) | (F.get("turns", i).role != F.get("turns", i - 1).role)

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", start + 1, end - start), lambda t: escape(t.text))
        return F.struct(F.get("turns", start).role.alias("role"), texts.alias("texts"))

    blocks = sorted_turns.withColumn(
        "starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens_block)
    ).select("conv_id", F.transform("starts", block).alias("blocks"))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def block_segments(b: Column) -> Column:
        def with_lead(text: Column, i: Column) -> Column:
            lead = F.when(i == 0, F.concat(F.lit(OPEN), escape(b.role), F.lit(BODY)))
            return F.array(
                segment(lead.otherwise(F.lit(BODY)), F.lit(False)),
                segment(text, b.role == trained_role),
            )

        return F.concat(
            F.flatten(F.transform(b.texts, with_lead)),
            F.array(segment(F.lit(CLOSE), F.lit(False))),
        )

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of (role, text) structs."""

    def turns(block: Column) -> Column:
        parts = F.split(block, rf"\Q{BODY}\E")
        role = unescape(F.substring(F.get(parts, F.lit(0)), len(OPEN) + 1, 2**31 - 1))
        texts = F.slice(parts, F.lit(2), F.size(parts) - 1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, rf"\Q{CLOSE}\E"), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back, as digests to compare with the source.

    Per conversation: conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped), and formatted_chars.
    """
    trained = F.filter("segments", lambda s: s.in_loss)
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(trained, lambda s: unescape(s.text)), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
