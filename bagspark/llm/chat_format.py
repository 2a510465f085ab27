"""Write conversations with typed content as chat text, with a mask of what to learn from.

A turn's content is a list of parts: text, images, audio and documents. Text is written as
it is, with control marks escaped; every other part becomes a placeholder, and is recorded
with its reference and the number of tokens it will take up. All of it is Spark SQL
functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Tokens that one unit of a part takes up: an image patch, a second of audio, a page.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 600}

PART = "struct<type:string,text:string,ref:string,units:bigint>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, also when put after other such text; :func:`unescape` gives it back."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    inside = F.replace(doubled, F.lit("<|"), F.lit("<\\|"))
    return F.when(inside.startswith("|"), F.concat(F.lit("\\"), inside)).otherwise(inside)


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A list with one text part, for turns that are plain text."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units"))
    return F.array(part).cast(f"array<{PART}>")


def flatten_parts(parts: Column) -> Column:
    """The parts of a turn in order as one string: escaped text and placeholders.

    A part of any other type than text becomes ``<|type|>``, or ``<|other|>`` if its type could
    be taken for a control mark. Null parts, and text parts
    whose text is null, leave nothing.
    """

    def visit(part: Column) -> Column:
        plain = part["type"].rlike(r"\A[\w-]+\z") & ~part["type"].isin("turn", "end")
        name = F.when(plain, part["type"]).otherwise("other")
        shown = F.when(part["type"] == "text", escape(part["text"]))
        return F.coalesce(shown.when(part["type"].isNotNull(), F.concat(F.lit("<|"), name, F.lit("|>"))), F.lit(""))

    return F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit(""))


def attachments(parts: Column) -> Column:
    """The parts other than text in order, each with its reference and its token count."""
    rate = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    others = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p["type"] != "text")
    tokens = lambda p: F.coalesce(F.try_element_at(rate, p["type"]), F.lit(1)) * F.coalesce(p["units"], F.lit(1))
    return F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``attachments``, ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``. The texts of ``segments``
    joined together are the chat text; ``loss`` marks those to learn from, which are the
    contents of ``learn_from`` turns. Turns are put in order of ``turn``, null first, and
    turns of equal number by role and content; repeated rows are repeated turns. Rows
    without a ``conv_id`` form one conversation. A conversation becomes one row, so its
    turns meet in one task after each has been formatted in its own.
    """
    role = F.coalesce("role", F.lit(""))
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
            flatten_parts(F.col("parts")).alias("body"),
            (role == learn_from).alias("loss"),
            attachments(F.col("parts")).alias("attachments"),
        ).alias("turn"),
    )
    ordered = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(segment(t["head"], F.lit(False)), segment(t["body"], t["loss"]), segment(F.lit(END), F.lit(False)))
    found = ordered.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )
    return found.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def chat_text(segments: Column) -> Column:
    """The whole chat text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(chat: Column) -> Column:
    """The turns of a chat text as an array of ``role`` and ``text``, unescaped."""
    turns = F.filter(F.split(chat, r"<\|turn\|>"), lambda t: t != "")  # nothing precedes the first mark
    fields = F.transform(turns, lambda t: F.split(t, r"<\|(?:text|end)\|>"))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the chat text and its mask.

    They show that nothing was lost: ``turns_sha256`` covers every role and text, and
    ``loss_sha256`` the text to learn from. ``turns`` has a ``text`` column instead of parts;
    null texts are empty.
    """
    chats = format_conversations(turns.withColumn("parts", text_part(F.col("text")))).select("conv_id", "segments", chat_text(F.col("segments")).alias("chat"))
    back = chats.select("conv_id", "chat", read_turns(F.col("chat")).alias("back"), F.filter("segments", lambda s: s["loss"]).alias("learned"))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("learned", lambda s: unescape(s["text"])), "")
    return back.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"),
    )
