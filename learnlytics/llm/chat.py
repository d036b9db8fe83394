"""Conversations as training text with a loss mask."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that marks are made of, and what stands for them inside a role or text. The backslash comes first.
ESCAPES = (("\\", r"\s"), ("<", r"\l"), (">", r"\g"))


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow which.

    ``follows`` is the state machine: the state is the role of the last turn,
    empty at the start. A conversation is valid if every turn's role is listed
    for the state before it. Marks are made of ``<``, ``>`` and plain text.
    """

    begin: str = "<turn "
    named: str = ">\n"
    end: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over an array of roles; false if a turn is out of order."""
    edges = F.array(*[F.lit(f"{state}>{role}") for state, roles_ in template.follows.items() for role in roles_])
    last = F.aggregate(roles, F.lit(""), lambda state, role: F.when(
        F.array_contains(edges, F.concat(state, F.lit(">"), role)), role).otherwise("!"))
    return last != "!"


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), *, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Segments of each conversation: ``conv, segments, valid``.

    A segment has ``text`` and ``loss``; joined, the texts are the formatted
    conversation. Each turn gives an opening mark, its text and a closing mark,
    and only the texts of learned roles carry loss. Control characters inside
    roles and texts are escaped, so a text can't forge a mark and
    ``read_chats`` gets every turn back. Turns out of order are formatted too;
    ``valid`` tells.

    Turns go by number, null first; equal numbers by role and text. Repeated
    rows are turns of their own. A null role or text counts as empty. Rows with
    a null conversation form one. Further columns are ignored; an empty table
    gives an empty result.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(template.begin), escaped(t["role"]), F.lit(template.named)).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))

    return chats.select(F.col("conv").alias(conv_col), F.flatten(F.transform("turns", segments)).alias("segments"),
                        in_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"))


def read_chats(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role, text``) of a formatted conversation."""
    def turn(piece: Column) -> Column:
        inner = F.substr(piece, F.lit(len(template.begin) + 1))
        role = F.substring_index(inner, template.named, 1)
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.substr(inner, F.length(role) + len(template.named) + 1)).alias("text"))

    pieces = F.split(formatted, rf"\Q{template.end}\E")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of every formatted conversation, computed from what is read back from it.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` all
    text that carries loss; a change of either shows that a template or an
    escape rule altered the data.
    """
    chats = format_chats(turns, template)
    joined = chats.select(
        "conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
        .alias("learned"))
    read = joined.select("*", read_chats(F.col("formatted"), template).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")
