r"""Conversations as one training text each, with typed content parts.

A turn holds parts: text, images, audio and documents.  Visiting the parts in order gives the
turn's text, in which every attachment is a placeholder such as ``<|image|>``; its reference,
its place and the number of tokens that it expands to are recorded beside the text.  Turns are
written as ``<|turn|>role<|text|>...<|end|>``.

Control strings inside roles and texts, of this template and of other common ones, get a
backslash after their first character (``<\|end|>``, ``<\/s>``, ``[\INST]``).  One more is added
where backslashes stand there already, so reading removes exactly what writing has added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Tokens for each unit of an attachment: image patches, seconds of audio, document pages.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 1500}

PARTS = "array<struct<kind: string, text: string, ref: string, units: bigint>>"

#: What follows the first character of a control string.
_REST = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text before ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def text_part(text: str) -> Column:
    """A text column as content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), F.lit(None).alias("ref"),
                            F.lit(None).alias("units"))).cast(PARTS)


def _placeholder(kind: Column) -> Column:
    return F.concat(F.lit("<|"), kind, F.lit("|>"))


def _visit(seen: Column, part: Column) -> Column:
    """``seen`` (a turn's text and attachments so far) with one more part.

    Text waits in ``open`` until an attachment or the end follows, so that a control string that
    lies across two parts is escaped as well.
    """
    written = F.concat(seen["text"], escaped(seen["open"]))
    tokens = reduce(lambda rest, kind: rest.when(part["kind"] == kind, UNIT_TOKENS[kind] * part["units"]), UNIT_TOKENS, F)
    attachment = F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                          F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"), F.length(written).cast("long").alias("start"))
    is_file = F.coalesce(part["kind"].isin(*UNIT_TOKENS), F.lit(False))
    return F.struct(
        F.when(is_file, F.concat(written, _placeholder(part["kind"]))).otherwise(seen["text"]).alias("text"),
        F.when(is_file, "").otherwise(F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))).alias("open"),
        F.when(is_file, F.concat(seen["files"], F.array(attachment))).otherwise(seen["files"]).alias("files"))


FILES = "array<struct<kind: string, ref: string, tokens: bigint, start: bigint>>"


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation with its formatted text.

    Columns: the conversation's id, ``formatted``, ``n_turns``, ``loss_spans`` (start and length,
    in characters, of each assistant text in ``formatted``) and ``attachments`` (kind, reference,
    tokens and start of each placeholder).  Turns stand by number, equal numbers by role and
    text, nulls first.  A part of another kind counts as text; null parts, texts and roles are
    empty; repeated rows are repeated turns.  An empty table gives no conversation.
    """
    empty = F.struct(F.lit("").alias("text"), F.lit("").alias("open"), F.array().cast(FILES).alias("files"))

    def closed(seen: Column) -> Column:
        return F.struct(F.concat(seen["text"], escaped(seen["open"])).alias("text"), seen["files"].alias("files"))

    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.aggregate(F.coalesce(F.col(parts), F.array().cast(PARTS)), empty, _visit, closed).alias("body"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rows = rows.select("id", "turn", "role", "body.files", F.length(head).cast("long").alias("head"),
                       F.length("body.text").cast("long").alias("chars"), F.concat(head, "body.text", F.lit(END)).alias("piece"))
    earlier = Window.partitionBy("id").orderBy("turn", "role", "piece").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)))
    pieces = rows.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("start", "head", "chars", "role", "files", "piece"))).alias("turns"))
    shifted = F.transform("turns", lambda t: F.transform(
        t["files"], lambda f: f.withField("start", f["start"] + t["start"] + t["head"])))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
        (t["start"] + t["head"]).alias("start"), t["chars"].alias("length")))
    return pieces.select(F.col("id").alias(conversation), F.array_join("turns.piece", "").alias("formatted"),
                         F.size("turns").cast("long").alias("n_turns"), spans.alias("loss_spans"), F.flatten(shifted).alias("attachments"))


def turns_of(formatted: str) -> Column:
    """The roles and texts of a formatted conversation, as an array of ``(role, text)``.

    Placeholders of attachments stay in the texts.
    """
    pieces = F.split(F.col(formatted), r"<\|end\|>")
    halves = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1),
                         lambda p: F.split(F.substr(p, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def loss_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(
        F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what reads back from each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = format_conversations(turns.withColumn("parts", text_part("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chats.select("*", turns_of("formatted").alias("turns"), loss_text("formatted", "loss_spans").alias("loss"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
