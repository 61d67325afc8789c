"""Chat formatting by a declarative template, with the text a model learns from marked.

A finite-state machine over the roles checks the order of turns. Marks that a
text itself contains are escaped, so the formatted chat can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around turns, roles to learn from, and the order in which roles may follow.

    A turn is ``opening``, the role, ``divider``, the text, ``closing``. All
    three marks start with one of ``<[{`` and have a second character; that is
    where a text's own marks get a backslash. ``order`` names, for each state,
    the roles that may come next; a role's own name is the state after it.
    """

    opening: str = "[INST] "
    divider: str = "[/INST]"
    closing: str = "</s>"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def _marks(self) -> str:
        tails = "|".join(re.escape(m.rstrip()[1:]) for m in (self.opening, self.divider, self.closing))
        return rf"([<\[{{])(\\*)({tails})"

    def escape(self, text: Column) -> Column:
        """One more backslash inside everything that looks like a mark."""
        return F.regexp_replace(text, self._marks(), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marks().replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def turn_segments(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Every turn with ``segments``: its texts in order, each with a ``loss`` flag.

    Null roles and texts count as empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(template.opening), template.escape(role), F.lit(template.divider))
    parts = ((head, F.lit(False)), (template.escape(text), role.isin(*template.learnt)),
             (F.lit(template.closing), F.lit(False)))
    return turns.withColumn("segments", F.array(*(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts)))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, valid, formatted, loss_spans)``: one row per conversation, null ids as one.

    Turns are taken by ``turn``, ties and nulls (first) by role and text;
    repeated rows are repeated turns. ``valid`` tells whether their roles
    follow the template's order; chats that do not are formatted all the same.
    ``loss_spans`` has ``start`` (from 0) and ``length``, in characters, of
    each text to learn from.
    """
    chats = (turn_segments(turns.select("conv_id", "turn", "role", "text"), template)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "segments"))).alias("turns")))
    moves = [F.lit(f"{state}>{role}") for state, roles in template.order.items() for role in roles]
    end = F.aggregate(
        "turns", F.lit("start"),
        lambda state, t: F.when(F.array_contains(F.array(*moves), F.concat(state, F.lit(">"), t["role"])), t["role"])
        .otherwise("none"))
    spans = F.aggregate(
        "segments", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, s: F.struct(
            (done["at"] + F.length(s["text"])).alias("at"),
            F.when(s["loss"], F.concat(done["spans"], F.array(F.struct(
                done["at"].alias("start"), F.length(s["text"]).alias("length"))))).otherwise(done["spans"]).alias("spans")))
    return (chats.select("conv_id", end.isin(*template.last).alias("valid"),
                         F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"))
            .select("conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    spans["spans"].alias("loss_spans")))


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """``chats`` with ``turns`` (``role`` and ``text`` of each) and ``learnt``, the texts under the loss spans.

    Both come from ``formatted`` alone, with the escapes undone.
    """
    opening, divider, closing = map(re.escape, (template.opening, template.divider, template.closing))
    # A closing mark never stands inside a text, so cutting there gives the turns.
    turns = F.slice(F.split("formatted", closing, -1), 1, F.size(F.split("formatted", closing, -1)) - 1)

    def read(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(template.opening) + 1)), divider, 2)
        return F.struct(template.unescape(parts[0]).alias("role"), template.unescape(parts[1]).alias("text"))

    learnt = F.transform("loss_spans", lambda s: template.unescape(
        F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return chats.withColumn("turns", F.transform(turns, read)).withColumn("learnt", learnt)
