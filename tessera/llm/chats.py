"""Conversations of typed parts as training text, and back.

A turn is a list of parts. Going through them in order gives the turn's text, in which a placeholder
stands for each image, recording and document, and a list of those attachments with the tokens that a
model will put in their place. A conversation becomes one text with marks around its turns, and the
byte ranges that count for the loss. Marks inside what people wrote are escaped, so that the text can
be read back exactly. Everything is an expression of columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<s>", "\n</s>\n"
#: What stands for an attachment of each kind.
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
#: Strings that must not come from a user: this template's own, and those of others that models know.
CONTROLS = [TURN, "</s>", *PLACEHOLDERS.values(), "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
_ANY = "(?:" + "|".join(map(re.escape, CONTROLS)) + ")"
PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"


@dataclass(frozen=True)
class Expansion:
    """Tokens that stand for an attachment: one per square of an image, and so many per second and page."""

    square: int = 28
    per_second: float = 25.0
    per_page: int = 1024

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.square) * F.ceil(part["height"] / self.square)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.per_second)

    def document(self, part: Column) -> Column:
        return part["pages"] * self.per_page


def escape(text: Column) -> Column:
    """`text` with one more backslash before every control string."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*{_ANY})", r"\\$1")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*{_ANY})", "$1")


def text_part(text: Column) -> Column:
    """A list of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")))).cast(f"array<{PART}>")


def flatten(parts: Column, expansion: Expansion = Expansion()) -> tuple[Column, Column]:
    """The text of a list of parts, and its attachments as array<struct<kind, ref, tokens>>, both in order.

    Null parts and texts are empty. A part of any kind without a placeholder is text. An attachment whose size is
    unknown has 0 tokens.
    """

    def each(of: Callable[[str], Callable[[Column], Column]], other: Callable[[Column], Column]) -> Callable[[Column], Column]:
        def visit(part: Column) -> Column:
            out = None
            for kind in PLACEHOLDERS:
                out = (F if out is None else out).when(part["kind"] == kind, of(kind)(part))
            return out.otherwise(other(part))

        return visit

    text = each(lambda kind: lambda part: F.lit(PLACEHOLDERS[kind]), lambda part: F.coalesce(escape(part["text"]), F.lit("")))
    tokens = each(lambda kind: lambda part: F.coalesce(getattr(expansion, kind)(part).cast("bigint"), F.lit(0)), lambda part: F.lit(0))
    files = F.filter(parts, lambda part: part["kind"].isin(*PLACEHOLDERS))
    files = F.transform(files, lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens(part).alias("tokens")))
    return F.coalesce(F.array_join(F.transform(parts, text), ""), F.lit("")), F.coalesce(files, F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>"))


def format_chats(turns: DataFrame, learn: str = "assistant", expansion: Expansion = Expansion()) -> DataFrame:
    """One text for each conversation of `turns` (conv_id, turn, role, and parts, a list of :data:`PART`).

    Returns conv_id, text, n_turns, loss (byte ranges of what the role `learn` says, as array<struct<start, end>>),
    attachments (with their turn, from 0) and attachment_tokens. Turns go by `turn`, null first, and equal numbers by
    role and text, so equal rows are a turn each. A null role is ''. A conversation is one row and so is put together
    in one task; all others are spread by conv_id.
    """
    body, files = flatten(F.col("parts"), expansion)
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), body.alias("body"), files.alias("files"))
    head = F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"))
    rows = rows.withColumn("head", head).withColumn("size", F.octet_length("head") + F.octet_length("body") + len(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("place", F.row_number().over(order) - 1).withColumn("start", before + F.octet_length("head"))
    span = F.struct("start", (F.col("start") + F.octet_length("body")).alias("end"))
    files = F.transform("files", lambda f: F.struct(F.col("place").alias("turn"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))
    each = F.struct("place", F.concat("head", "body", F.lit(END)).alias("text"), F.when(F.col("role") == learn, span).alias("span"), files.alias("files"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(each)).alias("all"))
    attachments = F.flatten("all.files")
    return chats.select(
        "conv_id", F.array_join("all.text", "").alias("text"), F.size("all").cast("bigint").alias("n_turns"),
        F.filter("all.span", lambda s: s.isNotNull()).alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, f: n + f["tokens"]).alias("attachment_tokens"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """`chats` (text and loss as :func:`format_chats` writes them, and other columns) with what was said.

    Adds turns, array<struct<role, text>>, and learned, the texts under the loss ranges. Placeholders stay.
    """
    turns = F.slice(F.split("text", END), 1, F.size(F.split("text", END)) - 1)
    role = lambda turn: F.substring_index(turn, "\n", 1)
    said = lambda turn: F.substring(turn, F.length(role(turn)) + 2, F.length(turn))
    turns = F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring(role(t), F.lit(len(TURN) + 1), F.length(t))).alias("role"), unescape(said(t)).alias("text")))
    within = lambda s: F.substring(F.encode("text", "UTF-8"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    return chats.withColumns({"turns": turns, "learned": F.transform("loss", lambda s: unescape(F.decode(within(s), "UTF-8")))})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back, and digest what comes out.

    Per conversation: n_turns; turns_sha256 over role and text of each turn, a line break after both; loss_chars and
    loss_sha256 of all text that counts for the loss; formatted_chars, the length of the whole text.
    """
    turns = turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
