"""Chat training text: one string per conversation, with a loss mask.

A conversation is written as blocks, one for each run of turns by the same role::

    <|turn|>role<|text|>first text<|text|>second text<|end|>

Inside roles and texts ``\\`` is written ``\\\\`` and ``<|`` is written ``<\\|``,
so no text can pass for a marker and every turn can be read back. The mask
covers the assistant's texts and nothing else. Only Spark expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.llm.expressions import bind

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def formatted(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
              text: str = "text") -> DataFrame:
    """One row per conversation: its id and ``segments``, pieces of text with their place in the loss mask.

    The training string is all segment texts in order. Turns are sorted by
    number, then role, then text; a null number comes first; repeated rows
    stay. Null roles and texts count as empty, and a null id is one
    conversation. An assistant is a role called ``assistant``.
    """
    parts = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation).alias("conv_id")).agg(F.collect_list(parts).alias("turns"))

    def pieces(all_turns: Column) -> Column:
        def written(t: Column, i: Column) -> Column:
            opens = ~F.get(all_turns, i - 1)["role"].eqNullSafe(t["role"])
            closes = ~F.get(all_turns, i + 1)["role"].eqNullSafe(t["role"])
            head = F.when(opens, F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))).otherwise(F.lit(TEXT))
            return F.array(segment(head, F.lit(False)), segment(escaped(t["text"]), t["role"] == TRAINED_ROLE),
                           segment(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)))

        return F.flatten(F.transform(all_turns, written))

    return grouped.select("conv_id", bind(F.sort_array("turns"), pieces).alias("segments"))


def read_back(segments: Column) -> Column:
    """The turns, as ``role`` and ``text``, parsed from the training string alone."""
    blocks = F.filter(F.split(F.array_join(F.transform(segments, lambda s: s["text"]), ""), r"<\|end\|>", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        return bind(F.split(F.substr(block, F.lit(len(TURN) + 1)), r"<\|text\|>", -1), lambda parts: F.transform(
            F.slice(parts, F.lit(2), F.size(parts)),
            lambda text: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(text).alias("text"))))

    return F.flatten(F.transform(blocks, turns))


def digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their training strings and masks."""
    under_loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        conversations.withColumn("turns", read_back(F.col("segments"))).withColumn("_loss", under_loss)
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                F.length("_loss").cast("long").alias("loss_chars"), F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
                F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.length(s["text"])).alias("formatted_chars"))
    )
