"""Chat formatting: conversations become one training text with a loss flag per segment.

A template declares the marks around turns, which roles are learned and which
role may follow which. A state machine walks the roles of a conversation and
reports the first turn out of order. Control strings inside texts are escaped,
so the turns can be read back from the formatted text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``before`` role ``between`` text ``after``; control strings have two characters or more."""

    before: str = "### "
    between: str = ": "
    after: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })

    def escape(self, text: Column, *more: str) -> Column:
        """Puts a backslash behind every backslash and inside every control string."""
        starts = [f"{quoted(c[0])}(?={quoted(c[1:])})" for c in (*self.controls, *more)]
        return F.regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The roles and texts that a formatted conversation holds, as an array of structs."""
        parts = F.filter(F.split(formatted, quoted(self.after)), lambda p: p != "")

        def turn(part: Column) -> Column:
            head = F.substring_index(part, self.between, 1)
            return F.struct(
                self.unescape(F.substring(head, len(self.before) + 1, F.length(head))).alias("role"),
                self.unescape(F.substring(part, F.length(head) + len(self.between) + 1, F.length(part))).alias("text"),
            )

        return F.transform(parts, turn)


def format_conversations(
    rows: DataFrame, template: Template = Template(), conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``segments`` (text and loss flag), ``formatted`` and ``first_bad_turn``.

    Turns are ordered by number, repeated numbers by role and text; a null
    number comes first, a null role or text counts as empty. Every conversation
    is formatted; ``first_bad_turn`` is the position from 1 of the first turn
    that the template does not allow there, null if all are in order. A
    conversation has to fit in one row.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = rows.groupBy(F.col(conv_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.before), template.escape(t["role"], template.between), F.lit(template.between))
        plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        body = F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss"))
        return F.array(plain(head), body, plain(F.lit(template.after)))

    allowed = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(state: Column, t: Column) -> Column:
        ok = F.array_contains(allowed, F.concat(state["role"], F.lit(">"), t["role"]))
        at = state["at"] + 1
        return F.struct(t["role"].alias("role"), at.alias("at"), F.coalesce(state["bad"], F.when(~ok, at)).alias("bad"))

    return grouped.select(
        conv_col, F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", start, step, lambda s: s["bad"]).alias("first_bad_turn"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
