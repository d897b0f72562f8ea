"""Chat formatting: turns of a conversation become one training text with a loss mask.

A block of one speaker reads ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Adjacent turns of one role share a block; ``<|im_cont|>`` stands between their
texts, so the turns can be read back.  Inside roles and texts every backslash
is doubled and ``<|`` becomes ``<\\|``: no text can forge a control string, and
``unescape`` restores it exactly.

Everything is a Spark expression: collected turn structs are sorted and turned
into segments with array functions, linear in the length of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, CONT, END = "<|im_start|>", "<|im_sep|>", "<|im_cont|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``segments``.

    ``segments`` is an array of (text, loss); their texts joined are
    ``formatted``, and ``loss`` marks the texts of ``loss_role``.

    Null roles and texts count as empty.  Turns sort by ``order`` with null
    first; turns of equal order sort by role, then text, and repeated rows are
    kept as turns of their own.  Rows without a key form one conversation.
    Other columns are ignored; no rows give no conversations.
    """
    turn = F.struct(
        F.col(order).alias("at"),
        escape(F.coalesce(F.col("role"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments_of(t: Column, i: Column) -> Column:
        role_at = lambda k: F.get(F.col("turns"), k)["role"]
        continues = F.coalesce((i > 0) & (role_at(i - 1) == t["role"]), F.lit(False))
        ends = F.coalesce(role_at(i + 1) != t["role"], F.lit(True))
        return F.array(
            segment(F.when(continues, F.lit(CONT)).otherwise(F.concat(F.lit(START), t["role"], F.lit(SEP))), F.lit(False)),
            segment(t["text"], t["role"] == loss_role),
            segment(F.when(ends, F.lit(END)).otherwise(F.lit("")), F.lit(False)),
        )

    segments = sorted_turns.select(key, F.flatten(F.transform("turns", segments_of)).alias("segments"))
    return segments.select(key, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), as they were given."""

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, SEP, 1)
        role = unescape(F.replace(head, F.lit(START), F.lit("")))
        body = F.replace(block, F.concat(head, F.lit(SEP)), F.lit(""))
        return F.transform(F.split(body, r"<\|im_cont\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    under_mask = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under_mask, lambda s: unescape(s["text"])), "")


def digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the formatted texts hold, read back from them: counts and SHA-256 digests per conversation."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(key, "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")).select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
