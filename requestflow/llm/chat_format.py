"""Chat formatting with a grammar round trip, in DataFrame operations.

A conversation is written as one text of turns:

    <|im_start|>role NEWLINE text<|im_end|> NEWLINE

The text is parsed again and compared with its source. Content that the parser reads
differently, because it holds control strings or escapes, is escaped, and only then.
Escaping puts one backslash after the "<" of every "<|", "<\\|", "<\\\\|" and so on, and
the parser takes one away, so it can always be undone and leaves no control string. A role
is one line; a line break in it is then written as "<|n|>", which no escaped text holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|n|>"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(BREAK))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(BREAK), F.lit("\n")))


def render(turns: Column) -> Column:
    """The formatted text of an array of turns (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t.role, F.lit("\n"), t.text, F.lit(END + "\n"))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text.

    A turn runs from a start mark to the first end mark. Whatever else stands between
    turns is kept as a turn with a null role, so that it can't equal any source.
    """
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END, 1)
        role = F.substring_index(body, "\n", 1)
        whole = F.concat(body, F.lit(END + "\n")) == piece
        return F.struct(F.when(whole, unescape_role(role)).alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text).

    Returns one row per conv_id: conv_id, formatted, turns (parsed back from formatted)
    and escaped, whether any content had to be. Rows follow ``turn``, ties go by role and
    text; repeated rows are repeated turns. Null roles and texts are empty. Rows with a
    null conv_id form one conversation. Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    plain = rows.groupBy("conv_id").agg(turns.cast(TURNS).alias("source")).withColumn("formatted", render(F.col("source")))
    checked = plain.withColumn("escaped", ~parse(F.col("formatted")).eqNullSafe(F.col("source")))
    safe = F.transform("source", lambda t: F.struct(escape_role(t.role).alias("role"), escape(t.text).alias("text")))
    done = checked.withColumn("formatted", F.when(F.col("escaped"), render(safe)).otherwise(F.col("formatted")))
    return done.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), "escaped")


def loss_text(turns: Column, role: str = "assistant") -> Column:
    """All text that counts towards the loss: what ``role`` says, in order."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t.role == role), lambda t: t.text), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line break after
    either), loss_chars, loss_sha256 and formatted_chars; ``format_conversations`` says
    how odd rows are treated.
    """
    turns, loss = F.col("turns"), loss_text(F.col("turns"))
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return format_conversations(rows).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
