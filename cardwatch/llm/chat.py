"""Format conversations as training examples, one per assistant reply.

Each assistant turn becomes an example of its own: all turns before it are the
context, and only its text is trained on. A turn is written as

    <|im_start|>role
    text<|im_end|>

A ``<|`` inside a text gets a backslash between its two characters (one more if
some are there), so no text can open or close a turn, and reading takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def examples(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``example`` (from 0), ``formatted``, the trained span
    ``loss_start`` to ``loss_end`` (code points, end exclusive) and ``whole``.

    Turns stand in order of ``turn`` (nulls first, ties by role and text). Null
    texts and roles count as empty. A conversation that does not end with an
    assistant turn gives one more example with an empty span, so that nothing is
    lost; ``whole`` marks the example that holds all turns. Repeated rows are
    repeated turns. Other columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _role_out(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == ASSISTANT).alias("reply"))).alias("turns"), F.size("turns").alias("n"))
    each = written.select("conv_id", "turns", "n", F.posexplode("turns").alias("at", "t")).where("t.reply or at = n - 1")
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    placed = each.select("conv_id", F.col("at").alias("example"), before.alias("before"), "t", (F.col("at") == F.col("n") - 1).alias("whole"))
    start = F.length("before") + F.length("t.head")
    return placed.select("conv_id", "example", F.concat("before", "t.head", "t.body", F.lit(END)).alias("formatted"), start.alias("loss_start"),
                         (start + F.when(F.col("t.reply"), F.length("t.body")).otherwise(0)).alias("loss_end"), "whole")


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) that a formatted text holds."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")
    inner = F.transform(parts, lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p)))
    cut = F.transform(inner, lambda p: F.struct(F.substring_index(p, "\n", 1).alias("role"), p.alias("all")))
    return F.transform(cut, lambda c: F.struct(_role_in(c["role"]).alias("role"),
                                               unescape(F.substring(c["all"], F.length(c["role"]) + 2, F.length(c["all"]))).alias("text")))


def read_back(made: DataFrame) -> DataFrame:
    """Per conversation digests of what its examples hold, to compare with the source."""
    reply = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    own = made.select("conv_id", "example", reply.alias("reply"), F.length("formatted").alias("chars"), F.when(F.col("whole"), F.col("formatted")).alias("last"))
    joined = own.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"), F.max("last").alias("last"),
                                        F.sum("chars").cast("long").alias("formatted_chars"))
    read = joined.select("conv_id", read_turns(F.col("last")).alias("turns"), F.array_join("replies.reply", "").alias("loss"), "formatted_chars")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
