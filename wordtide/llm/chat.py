"""Rebuild conversations from their event logs and render them for training.

A log holds one row per event: ``conv_id``, ``turn``, ``seq`` (order within
the conversation), ``kind``, ``role`` and ``text``. Events are folded in order:

* ``delta`` adds its text to the message,
* ``edit`` replaces the message's text,
* ``regenerate`` discards what the message held; later deltas write it anew.

The template writes a message as ``<turn ROLE>TEXT</turn>`` and a newline. Inside
roles and texts ``\\``, ``<`` and ``>`` are written ``\\b``, ``\\l`` and ``\\g``, so no text can
imitate a mark and the original can always be read back.

Rows: a null text is empty, a null role is the empty role, an unknown kind
counts as a delta. Events repeated with equal ``seq`` and content apply once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def turn_events(conversations: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as a log of one delta each.
    Rows of one conversation that share a turn number become turns of their own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.withColumn("seq", F.row_number().over(order))
            .select("conv_id", F.col("seq").alias("turn"), "seq", F.lit("delta").alias("kind"), "role", "text"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, turn, role (of the message's last event), text."""
    event = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("log"))
    # only what follows the last edit or regeneration still shows
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0)))
    shown = F.transform(F.filter("log", lambda e, i: i >= last),
                        lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    return log.select("conv_id", "turn", F.element_at("log", -1)["role"].alias("role"), F.array_join(shown, "").alias("text"))


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` (its marked-up text) and
    ``segments``, the same text cut into (text, loss) pieces, where ``loss`` marks
    the texts of ``loss_role`` that count for the training loss."""
    turn = F.struct("turn", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")).alias("head"),
                    escape(F.col("text")).alias("body"), (F.col("role") == loss_role).alias("loss"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    plain = F.lit(False)
    pieces = F.transform("turns", lambda t: F.array(
        segment(t["head"], plain), segment(t["body"], t["loss"]), segment(F.lit(END), plain)))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(pieces).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(F.substring_index(p, ">", 1), len("<turn ") + 1, 2**31 - 1)).alias("role"),
        unescape(F.substring_index(p, ">", -1)).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
