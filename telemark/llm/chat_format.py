"""Chat formatting: conversations to marked text with loss flags.

A declarative template names the marks around a turn, the roles whose text
is learned and the order in which roles may follow each other.  Marks that
occur inside a text are escaped, so a turn can't forge another one and the
formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learned roles and permitted turn order.

    A turn is written as ``open role body text close``.  ``order`` maps a
    state to the roles that may come next; a role's name is the state after
    its turn, and ``start`` is the state before the first.
    """

    open: str = "[INST]"
    body: str = "[/INST]"
    close: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        marks = (self.open, self.body, self.close)
        if any(len(m) < 2 or "\\" in m or m[0] in "".join(x[1:] for x in marks) for m in marks):
            raise ValueError("a mark needs two characters, no backslash, and a first character that no mark repeats")

    @property
    def _halves(self) -> tuple[str, str]:
        marks = (self.open, self.body, self.close)
        first = "|".join(sorted({re.escape(m[0]) for m in marks}))
        rest = "|".join(sorted({re.escape(m[1:]) for m in marks}))
        return first, rest

    def escape(self, text: Column) -> Column:
        """Add a backslash after the first character of every mark in ``text``."""
        first, rest = self._halves
        return F.regexp_replace(text, f"({first})(\\\\*)({rest})", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        first, rest = self._halves
        return F.regexp_replace(text, f"({first})\\\\(\\\\*)({rest})", "$1$2$3")

    def in_order(self, turns: Column) -> Column:
        """Whether the turns' roles pass the template's state machine."""
        steps = F.create_map(*[F.lit(x) for state, roles in self.order.items() for r in roles for x in (f"{state}>{r}", r)])
        end = F.aggregate(turns, F.lit("start"), lambda state, t: F.coalesce(F.try_element_at(steps, F.concat(state, F.lit(">"), t["role"])), F.lit("")))
        return end != ""


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, in_order``.

    ``segments`` are the pieces of ``formatted`` in order, each with the flag
    ``loss``: true for the (escaped) texts of learned roles alone.  Turns are
    ordered by ``turn``; null turns come first, equal ones by role and text,
    and repeated rows stay.  A null role or text counts as empty.  A
    conversation out of order is formatted too, with ``in_order`` false.
    Rows with a null ``conv_id`` form one conversation.  An empty table gives
    no rows; further columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.body))
        parts = ((head, F.lit(False)), (template.escape(t["text"]), t["role"].isin(*template.learned)), (F.lit(template.close), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    made = turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), template.in_order(F.col("turns")).alias("in_order"))
    return made.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "in_order")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The array of ``role, text`` that a formatted conversation was made from."""
    body = re.escape(template.body)
    parts = F.filter(F.split(formatted, re.escape(template.close)), lambda p: p != "")

    def turn(part: Column) -> Column:
        sides = F.split(part, body, 2)
        role = F.substring(sides[0], len(template.open) + 1, 2**31 - 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and fingerprint what is read back from the result.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline
    for each turn), ``loss_chars, loss_sha256`` (the learned texts on end),
    ``formatted_chars`` and ``in_order``, to compare a formatted corpus with
    its source without moving texts.
    """
    made = format_conversations(conversations, template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    read = made.select("conv_id", read_turns(F.col("formatted"), template).alias("turns"), learned.alias("learned"), F.length("formatted").alias("chars"), "in_order")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
        "in_order",
    )
