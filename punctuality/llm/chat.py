"""Chat conversations from event logs, rendered for training and read back.

A log has one event per row. Events of a message are folded in the order of
`seq`: `delta` appends text, `edit` puts a new text in place of what there is,
and `regenerate` discards it for the deltas to come. The template

    <|turn|>role<|text|>text<|end|>

marks turns. Where a role or text itself holds a control string, a backslash
after its first character breaks it, and goes again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What comes after the first character of control strings: those of this template and of common others.
_CONTROL = r"\|(?:turn|text|end|endoftext|im_start|im_end)\|>|/?s>|/?INST\]|/?SYS>>"


def escaped(text: Column) -> Column:
    """Breaks control strings; backslashes that stand at such a place gain one."""
    return F.regexp_replace(text, rf"(?<=[<\[])(?=\\*(?:{_CONTROL}))", r"\\")


def unescaped(text: Column) -> Column:
    """The text before it was escaped."""
    return F.regexp_replace(text, rf"(?<=[<\[])\\(?=\\*(?:{_CONTROL}))", "")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the final messages of a log.

    `events` needs `conv_id`, `message` (the message's place in its
    conversation), `seq`, `kind` and `text`, and `role`, of which a message's
    first non-null one counts. Null texts are empty. Equal `seq` within a message
    are taken in the order of kind and text. Other kinds of events are ignored.
    """
    known = events.where(F.col("kind").isin("delta", "edit", "regenerate"))
    log = known.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))).alias("log"),
    )
    resets = F.transform("log", lambda x, i: F.when(x.kind != "delta", i).otherwise(F.lit(0)))
    log = log.withColumn("last", F.array_max(resets))
    parts = F.filter("log", lambda x, i: (i >= F.col("last")) & (x.kind != "regenerate"))
    return log.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(parts, lambda x: x.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted): each conversation as one text, its messages in order."""
    turn = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")), F.lit(END))
    turns = messages.select("conv_id", F.struct("message", turn.alias("turn")).alias("x"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("x")).alias("turns"))
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda x: x.turn), "").alias("formatted"))


def parse(formatted: DataFrame) -> DataFrame:
    """`formatted` with `turns`, an array of (role, text, start, length, loss).

    `start` and `length` say, in characters, where a turn's escaped text stands;
    `loss` is true for the texts of assistants, which training learns from.
    """
    raw = F.slice(F.split("formatted", r"<\|turn\|>"), 2, F.size(F.split("formatted", r"<\|turn\|>")))
    raw = formatted.withColumn("raw", raw)
    split = lambda x, side: F.get(F.split(F.substring(x, F.lit(1), F.length(x) - len(END)), r"<\|text\|>"), F.lit(side))
    turns = F.transform("raw", lambda x: F.struct(split(x, 0).alias("role"), split(x, 1).alias("text")))
    raw = raw.withColumn("raw", turns)
    # The running end of the turns before each one comes from one pass over their lengths.
    size = lambda x: F.length(x.role) + F.length(x.text) + len(TURN + TEXT + END)
    ends = F.aggregate("raw", F.array(F.lit(0)), lambda done, x: F.array_append(done, F.element_at(done, -1) + size(x)))
    raw = raw.withColumn("ends", ends)
    return raw.select(*formatted.columns, F.transform("raw", lambda x, i: F.struct(
        unescaped(x.role).alias("role"), unescaped(x.text).alias("text"),
        (F.get("ends", i) + len(TURN + TEXT) + F.length(x.role)).alias("start"),
        F.length(x.text).alias("length"), (x.role == "assistant").alias("loss"),
    )).alias("turns"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Per conversation of an event log: its formatted text, and digests of what is read back from it."""
    turns = parse(render(fold_events(events)))
    learnt = F.array_join(F.transform(F.filter("turns", lambda x: x.loss), lambda x: unescaped(F.substring("formatted", x.start + 1, x.length))), "")
    every = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return turns.withColumn("learnt", learnt).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted",
    )
