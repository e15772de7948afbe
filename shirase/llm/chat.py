"""Chat formatting: every assistant turn as a training target after all turns before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: What may follow the first character of a control string, here and in common chat templates:
#: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>> and <|name|>.
_CONTROL_REST = r"(?=/?s>|/?INST\]|</?SYS>>|\|\w*\|>)"
TARGET_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with a ~ put into each control string, after its first character and any ~ there."""
    return F.regexp_replace(text, r"([<\[]~*)" + _CONTROL_REST, "$1~")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]~*)~" + _CONTROL_REST, "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, position (from 0), text, start, loss_start and loss_end.

    turns: columns conv_id, turn, role and text; others are ignored. A null role or text counts
    as empty, rows without conv_id as one conversation. Turns go by `turn`, nulls first; rows
    that share a turn go by role and text, and all stay.

    `text` is the turn in the template, from `start` in the conversation's text. Every assistant
    turn is an example of its own: the model reads the conversation's text up to loss_end,
    and only the code points from loss_start, that reply, are trained on. Other turns have
    null there. example_texts() writes the examples out.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    head = F.concat(F.lit(OPEN), escaped(role), F.lit(BETWEEN))
    formatted = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("raw"), head.alias("head"), F.concat(head, escaped(text), F.lit(CLOSE)).alias("text")
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "raw")
    before = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = formatted.select(
        "conv_id",
        (F.row_number().over(ordered) - 1).alias("position"),
        "role",
        "head",
        "text",
        (F.sum(F.char_length("text").cast("long")).over(before) - F.char_length("text")).alias("start"),
    )
    target = F.col("role") == TARGET_ROLE
    return placed.select(
        "conv_id",
        "position",
        "text",
        "start",
        F.when(target, F.col("start") + F.char_length("head")).alias("loss_start"),
        F.when(target, F.col("start") + F.char_length("text") - len(CLOSE)).alias("loss_end"),
    )


def written_out(examples: DataFrame) -> DataFrame:
    """What the rows of prefix_examples() stand for: conv_id, position, example, loss_start, loss_end and conversation.

    ``example`` is the text of all turns before a reply, and the reply. A conversation's last turn has its
    whole text in ``conversation``. Both are null elsewhere, and turns that have neither are left out.
    """
    turns = Window.partitionBy("conv_id").orderBy("position")
    so_far = F.array_join(F.collect_list("text").over(turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "")
    read = examples.withColumns({"text": so_far, "last": F.lead("position").over(turns).isNull()})
    return read.where("last or loss_end is not null").select(
        "conv_id",
        "position",
        F.expr("substring(text, 1, cast(loss_end as int))").alias("example"),
        "loss_start",
        "loss_end",
        F.when(F.col("last"), F.col("text")).alias("conversation"),
    )


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples written out: conv_id, position, text (context and reply), loss_start and loss_end."""
    replies = written_out(examples).where("loss_end is not null")
    return replies.select("conv_id", "position", F.col("example").alias("text"), "loss_start", "loss_end")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from the texts as written out.

    Per conversation: conv_id, n_turns, turns_sha256 (of role, newline, text, newline by turn),
    loss_chars and loss_sha256 (of all replies, each from its own example's loss span) and
    formatted_chars (of the conversation's text in the template).
    """
    loss = F.expr("substring(example, cast(loss_start as int) + 1, cast(loss_end - loss_start as int))")
    read = written_out(prefix_examples(turns)).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("position", unescaped(loss).alias("text")).alias("loss"), "conversation"
    )
    replies = F.array_join(F.transform(F.array_sort(F.collect_list("loss")), lambda x: x["text"]), "")
    whole = read.groupBy("conv_id").agg(F.max("conversation").alias("conversation"), replies.alias("replies"))
    quoted = {x: x.replace("|", r"\|") for x in (BETWEEN, CLOSE)}
    told = F.transform(
        F.filter(F.split("conversation", quoted[CLOSE]), lambda x: x != ""),
        lambda x: F.transform(F.split(F.substring(x, len(OPEN) + 1, 1 << 30), quoted[BETWEEN], 2), unescaped),
    )
    return whole.withColumn("turns", told).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x[0], F.lit("\n"), x[1], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        F.char_length("conversation").cast("long").alias("formatted_chars"),
    )
