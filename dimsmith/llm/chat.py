"""Conversations as training text that reads back to the same turns.

A turn is written as ``<s>role``, a newline, its text, ``</s>`` and a newline.
A text must not contain a control string itself. Each turn is therefore
written as it is, read again by the parser and compared with its source; a
turn that comes back different is written escaped, with a backslash after the
first character of each control string. The whole conversation is then parsed
and compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>\n"
# The control strings are <s>, </s>, [INST] and [/INST].
BARE = r"</?s>|\[/?INST\]"
ESCAPABLE = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """One backslash more in every control string, escaped ones included."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _encode_role(role: Column) -> Column:
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _decode_role(role: Column) -> Column:
    for char, code in (("[", "%5B"), ("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def _render(role: Column, body: Column) -> Column:
    return F.concat(F.lit(OPEN), _encode_role(role), F.lit("\n"), body, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``. The text
    of a turn that breaks the grammar is NULL."""

    def turn(piece: Column) -> Column:
        end = F.instr(piece, F.lit("\n"))
        body = piece.substr(end + 1, F.length(piece))
        sound = piece.startswith(OPEN) & (end > 0) & ~body.rlike(BARE)
        return F.struct(
            _decode_role(piece.substr(F.lit(len(OPEN) + 1), end - len(OPEN) - 1)).alias("role"),
            F.when(sound, unescape(body)).alias("text"),
        )

    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text):
    ``formatted``, the training text, and ``loss_spans``, the start and length
    in characters of each text to learn from, as it stands in ``formatted``.

    Turns are ordered by ``turn`` (NULL first), then role and text, so that
    ties and repeated rows have one order; all of them are kept. A NULL role or
    text is written as an empty one. NULL ``conv_id`` rows form one
    conversation. Other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")
    plain = _render(role, text)
    same = parse(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("body", F.when(F.coalesce(same, F.lit(False)), text).otherwise(escape(text)))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("rendered", _render(role, F.col("body")))
    end = F.sum(F.length("rendered").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn("end", end)
    start = F.col("end") - len(CLOSE) - F.length("body")
    whole = (
        rows.withColumn("span", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", "role", "text", "rendered", "span"))).alias("turns"))
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    broken = F.raise_error(F.lit("a conversation does not read back to its turns"))
    checked = F.when(parse(F.col("formatted")).eqNullSafe(source), F.col("formatted")).otherwise(broken)
    learned = F.filter("turns", lambda t: t["role"] == learn_from)
    return whole.select("conv_id", checked.alias("formatted"), F.transform(learned, lambda t: t["span"]).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, taken from the text alone: number of
    turns, digest of the turns, and length and digest of the text to learn."""
    turns = parse(F.col("formatted"))
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )
    return formatted.withColumn("learned", learned).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
