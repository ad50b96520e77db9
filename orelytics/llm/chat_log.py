"""Chat training texts from logs of streamed messages.

A log holds one event per row: ``conv_id``, ``seq`` (order within the
conversation), ``message`` (which message it belongs to), ``role``, ``kind``
and ``text``. The kinds are ``delta`` (appends its text), ``edit`` (replaces
what the message said so far) and ``regenerate`` (discards it). Each message's
events are folded in order, then every conversation is rendered as::

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped (``<|`` becomes ``<\\|`` and
a backslash is doubled), so a text can't end its own turn, and reading back
restores it exactly. ``loss_spans`` say which characters a model learns to
write: the assistant's texts.

Defined results: NULL texts are empty; a NULL role is empty; an event logged
twice counts once; a message without events doesn't exist. Line breaks in a
role become spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """One row per message: its final role and text."""
    logged = F.sort_array(F.array_distinct(F.collect_list(F.struct(
        "seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")))))
    resets = F.transform(F.col("_events"), lambda event, i: F.when(event["kind"] != "delta", i + 1).otherwise(0))
    return (events.groupBy("conv_id", "message").agg(logged.alias("_events"))
            .withColumn("_from", F.array_max(resets))
            .withColumn("_live", F.slice("_events", F.greatest("_from", F.lit(1)), F.size("_events")))
            .select("conv_id", "message", F.element_at("_events", -1)["role"].alias("role"),
                    F.array_join(F.transform("_live", lambda event: F.when(
                        event["kind"] == "regenerate", "").otherwise(event["text"])), "").alias("text")))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``loss_spans``
    (first character from 0, and length)."""
    header = F.concat(F.lit(TURN_START), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    turns = messages.select("conv_id", "message", "role", header.alias("_header"), escape(F.col("text")).alias("_text"))
    turns = turns.withColumn("_turn", F.concat("_header", "_text", F.lit(TURN_END)))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum(F.length("_turn")).over(earlier), F.lit(0))
    span = F.when(F.col("role") == learned_role, F.struct(
        (begins + F.length("_header")).alias("start"), F.length("_text").cast("long").alias("length")))
    turns = turns.withColumn("_span", span)
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "_turn", "_span"))).alias("_turns"))
    return ordered.select(
        "conv_id", F.array_join("_turns._turn", "").alias("formatted"),
        F.filter("_turns._span", lambda span: span.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as ``array<struct<role, text>>``."""
    turns = F.filter(F.split(formatted, "<\\|im_end\\|>\n", -1), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(F.replace(turn, F.lit(TURN_START), F.lit("")), "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(
            turn, F.length(role) + len(TURN_START) + 2, F.length(turn))).alias("text"))

    return F.transform(turns, read)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of a log and read turns and learned text back
    from the result: counts and digests, one row per conversation."""
    rendered = render(fold_messages(events)).withColumn("_turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform("loss_spans", lambda span: unescape(F.substring(
        F.col("formatted"), (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
    return rendered.withColumn("_learned", learned).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))),
                            "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
