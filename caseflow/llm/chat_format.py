"""Conversations as one marked-up training text each, proven by reading it back.

A turn becomes ``<s>[role]``, a line break, its text and ``</s>``. A conversation whose text
already parses back to the same turns stays as written. If its texts hold the marks themselves,
they are escaped: a mark in a text gets one more backslash behind its ``<``, whatever number it
has, so that reading takes exactly one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = r"<(\\*)(/?s>)"
ESCAPED_MARK = r"<\\(\\*)(/?s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "<$1$2")


def rendered(turns: Column, text_form) -> Column:
    """The formatted text of an array of (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<s>["), F.url_encode(t["role"]), F.lit("]\n"), text_form(t["text"]), F.lit("</s>"))), "")


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text, as (role, text, start, length): where the written text stands
    and how long it is, in characters."""
    pieces = F.filter(F.split(formatted, "</s>"), lambda piece: piece != "")
    header = lambda piece: F.instr(piece, "]\n")
    empty = F.expr("named_struct('at', 1, 'turns', "
                   "cast(array() as array<struct<role: string, text: string, start: int, length: int>>))")

    def add(state: Column, piece: Column) -> Column:
        written = piece.substr(header(piece) + 2, F.char_length(piece))
        turn = F.struct(F.url_decode(piece.substr(F.lit(5), header(piece) - 5)).alias("role"), unescape(written).alias("text"),
                        (state["at"] + header(piece) + 1).alias("start"), F.char_length(written).alias("length"))
        return F.struct((state["at"] + F.char_length(piece) + 4).alias("at"),
                        F.concat(state["turns"], F.array(turn)).alias("turns"))
    return F.aggregate(pieces, empty, add)["turns"]


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and what a parser reads from it.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns come in the order
    of ``turn``, with ties by role and text; equal rows are turns of their own. Null roles and
    texts are empty, a null turn comes first, and rows without conv_id form one conversation.
    ``turns`` is an array of (role, text, start, length), where start (from 1) and length give the
    place of the written text in ``formatted``; ``loss_texts`` are the assistant's texts, cut out of
    ``formatted`` at these places and unescaped; ``escaped`` tells whether marks had to be escaped;
    ``round_trip`` whether the turns read back are those of the source.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    source = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("source")).select(
        "conv_id", plain(F.col("source")).alias("source"))
    raw = source.withColumn("raw", rendered(F.col("source"), lambda text: text))
    same = lambda turns: plain(turns).eqNullSafe(F.col("source"))
    held = F.exists("source", lambda t: t["text"].contains("s>"))  # no mark, nothing that could conflict
    chosen = raw.withColumn("escaped", held & ~same(parsed(F.col("raw")))).select(
        "conv_id", "source", "escaped",
        F.when(F.col("escaped"), rendered(F.col("source"), escape)).otherwise(F.col("raw")).alias("formatted"))
    read = chosen.withColumn("turns", parsed(F.col("formatted")))
    loss = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                       lambda t: unescape(F.col("formatted").substr(t["start"], t["length"])))
    return read.select("conv_id", "formatted", "turns", loss.alias("loss_texts"), "escaped",
                       same(F.col("turns")).alias("round_trip"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Lengths and digests of formatted conversations, all read back from the formatted text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return formatted_conversations(rows).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "escaped", "round_trip")
