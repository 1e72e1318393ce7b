"""Chat formatting with Spark expressions only: turns to training text and back.

A conversation becomes one string of blocks, one per run of turns by one role:

    <turn user>first text<turn/>second text</turn>
    <turn assistant>answer</turn>

Inside texts, a backslash is put behind the ``<`` of anything that could be read
as such a tag, so any text survives the round trip. Role names are escaped like
XML attribute values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
NEXT = "<turn/>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id`` and ``formatted``, one row per conversation.

    Turns are ordered by turn number (null first), then role, then text, so
    repeated numbers and rows have one order; every row is kept. Null roles and
    texts are empty. Rows with a null id form one conversation.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    grouped = turns.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text")
        ))).alias("turns")
    )
    changes = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    located = grouped.withColumn("starts", changes)

    def block(start: Column, k: Column) -> Column:
        stop = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", start + 1, stop - start), lambda t: escape_text(t["text"]))
        return F.concat(F.lit("<turn "), escape_role(F.get("turns", start)["role"]), F.lit(">"), F.array_join(texts, NEXT), F.lit(END))

    return located.select("conv_id", F.array_join(F.transform("starts", block), "").alias("formatted"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``turns`` (role, text) in order, beside the given columns."""
    blocks = F.filter(F.split("formatted", END), lambda b: b != "")

    def read(block: Column) -> Column:
        header = F.instr(block, ">")
        role = unescape_role(F.substring(block, F.lit(len("<turn ") + 1), header - len("<turn >")))
        texts = F.split(F.substring(block, header + 1, F.length(block)), NEXT)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape_text(t).alias("text")))

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, read)))


def loss_text(turns: Column, role: str = "assistant") -> Column:
    """All text a model is trained to produce: that of ``role``, end to end."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == role), lambda t: t["text"]), "")
