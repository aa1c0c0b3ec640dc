"""Chat transcripts for training, rebuilt from event logs.

A log holds what happened to a conversation in sequence: messages that begin,
streamed pieces of text, edits, and regenerated answers. An edit or a
regeneration replaces the message in its slot and drops all that followed. The
log is folded by one pass over each conversation in reverse, which tells for
each event whether a later one replaced it; what is left is joined into messages
and rendered with a template whose control strings cannot occur in texts.

Everything is a DataFrame expression. Rendered turns stay apart, one row each,
so even a very long conversation is never held as one value here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events that replace the message in their slot and everything after it.
REPLACING = ("edit", "regenerate")

#: Template strings. Inside texts, a backslash after the first character keeps them apart.
ANSWER, ANSWER_END, TURN, TURN_END = "<s>", "</s>", "[INST]", "[/INST]"
CONTROL = r"([<\[]){}(\\*)(/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """The text with one more backslash in everything that looks like a control string."""
    return F.regexp_replace(text, CONTROL.format(""), r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.format(r"\\"), "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Rows (conv_id, slot, role, text): the messages that a conversation ends with.

    ``events`` has conv_id, ``seq`` (the order of events), ``slot`` (the place of
    the message in the conversation), ``kind`` (message, delta, edit or
    regenerate), role and text. A null role or text is empty; the role comes from
    the last event that has one. An event that was delivered more than once counts
    once.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    replaced_from = F.min(F.when(F.col("kind").isin(*REPLACING), F.col("slot"))).over(later)
    standing = events.select("conv_id", "seq", "slot", "kind", "role", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("replaced_from", replaced_from) \
        .where("replaced_from is null or replaced_from > slot")
    parts = F.array_sort(F.collect_set(F.struct("seq", "text")))
    return standing.groupBy("conv_id", "slot").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda x: x["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Rows (conv_id, slot, piece, loss_start, loss_chars): each turn as training text.

    Joined by slot, a conversation's pieces are its formatted text. The loss mask
    covers ``loss_chars`` code points of a piece from ``loss_start`` (from 0),
    which are the assistant's text; other turns have an empty mask.
    """
    answer = F.col("role") == "assistant"
    text = escaped(F.col("text"))
    piece = F.when(answer, F.concat(F.lit(ANSWER), text, F.lit(ANSWER_END))) \
        .otherwise(F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"), text, F.lit(TURN_END)))
    return messages.select("conv_id", "slot", piece.alias("piece"), F.lit(len(ANSWER)).alias("loss_start"),
                           F.when(answer, F.char_length(text)).otherwise(0).alias("loss_chars"))


def parse(rendered: DataFrame) -> DataFrame:
    """The messages of rendered turns (conv_id, slot, role, text), with ``loss_text`` and ``chars``."""
    answer = F.startswith("piece", F.lit(ANSWER))
    size = F.char_length("piece")
    inner = F.substring("piece", F.lit(len(TURN) + 1), size - len(TURN) - len(TURN_END))
    role = F.substring_index(inner, "\n", 1)
    masked = unescaped(F.substring("piece", F.col("loss_start") + 1, F.col("loss_chars")))
    told = F.substring("piece", F.lit(len(ANSWER) + 1), size - len(ANSWER) - len(ANSWER_END))
    return rendered.select(
        "conv_id", "slot", F.when(answer, F.lit("assistant")).otherwise(F.url_decode(role)).alias("role"),
        unescaped(F.when(answer, told).otherwise(F.substring(inner, F.char_length(role) + 2, size))).alias("text"),
        masked.alias("loss_text"), size.cast("long").alias("chars"))


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation, read from its rendered turns.

    ``turns_sha256`` hashes role, line feed, text and line feed of every turn in
    order; ``loss_sha256`` all text under the loss mask, ``loss_chars`` long;
    ``formatted_chars`` is the length of the formatted text.
    """
    turns = F.array_sort(F.collect_list(F.struct("slot", "role", "text", "loss_text")))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda x: x["loss_text"]), "")
    return parse(rendered).groupBy("conv_id") \
        .agg(turns.alias("turns"), F.count("*").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
             F.sum(F.char_length("loss_text")).alias("loss_chars")) \
        .select("conv_id", "n_turns", F.sha2(told, 256).alias("turns_sha256"), "loss_chars",
                F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
