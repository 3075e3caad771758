"""Chat transcripts as training examples, one for every assistant turn.

An example's ``context`` holds all turns before the reply and the opening mark of
the reply's turn; only ``reply`` is trained on.  Turns are marked as

    <|im_start|>ROLE
    TEXT<|im_end|>

and every control string inside a text gets a backslash after its first character
(a backslash becomes two), so no text can open or close a turn and every text can
be restored.  Roles are URL-encoded, which leaves plain words as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Where a control string of a common chat template begins: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_OPENS = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up every control string in a text; ``unescape`` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({_OPENS})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """One training example for every assistant turn.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; rows are put in order
    of ``turn`` (nulls first), then role and text.  Null roles and texts are empty;
    repeated rows stay; other columns are ignored; empty tables give no rows.
    Returns ``conv_id``, ``target`` (position of the reply's turn, from 0), ``text``
    (all turns up to the reply) and ``loss_start`` and ``loss_end``, the range of
    characters of ``text`` to train on, which is the reply.  Turns after the last
    reply come as one more example with an empty range.

    Every example repeats the turns before it, so the output of a conversation grows
    with the square of its number of turns, and one conversation must fit into a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns")
    )
    marked = whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("opening"),
        escape(t["text"]).alias("body"),
    )).alias("turns"))
    ends = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: F.element_at("turns", i + 1)["reply"] | (i == F.size("turns") - 1),
    )
    each = marked.select("conv_id", "turns", F.explode(ends).alias("target"))
    whole_turn = lambda t: F.concat(t["opening"], t["body"], F.lit(END + "\n"))
    target = F.element_at("turns", F.col("target") + 1)
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target")), whole_turn), "")
    parts = each.select("conv_id", "target", before.alias("before"), target.alias("last"))
    start = F.char_length("before") + F.char_length("last.opening")
    return parts.select(
        "conv_id", "target", F.concat("before", whole_turn(F.col("last"))).alias("text"),
        start.alias("loss_start"),
        (start + F.when(F.col("last.reply"), F.char_length("last.body")).otherwise(0)).alias("loss_end"),
    )


def read_conversations(examples: DataFrame) -> DataFrame:
    """Restore the conversations from their examples.

    Returns per conversation ``conv_id``, ``turns`` (array of role and text),
    ``trained`` (all text under the loss ranges, in order, unescaped) and
    ``formatted_chars``, the length of the whole conversation with its marks.
    """
    trained = F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = examples.select("conv_id", "target", "text", trained.alias("trained")).groupBy("conv_id").agg(
        F.max_by("text", "target").alias("text"),
        F.array_sort(F.collect_list(F.struct("target", "trained"))).alias("trained"),
    )
    turn = lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.substring_index(F.substr(part, F.position(F.lit("\n"), part) + 1), END, 1)).alias("text"),
    )
    turns = F.transform(F.filter(F.split("text", r"<\|im_start\|>"), lambda part: part != ""), turn)
    return whole.select(
        "conv_id", turns.alias("turns"),
        unescape(F.array_join(F.transform("trained", lambda t: t["trained"]), "")).alias("trained"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations as examples and describe what is read back from them.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line
    break, text, line break for each turn), ``loss_chars`` and ``loss_sha256`` of all
    trained text, and ``formatted_chars``.
    """
    each = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(chat_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(each, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
