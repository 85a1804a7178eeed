"""Formatting of conversations for training, with a loss mask.

A template says which marks surround a turn, in which order roles may follow
each other, and whose texts a model learns to write. Marks that occur inside
roles or texts are escaped by one backslash more than they hold, so that the
output can be taken apart again without loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.frames import column, read_table


@dataclass(frozen=True)
class Template:
    """``before`` role ``between`` text ``after`` makes a turn.

    ``follows`` is a state machine: for each role, or "start", the roles that
    may come next. ``learned`` names the roles whose texts bear loss.
    """
    before: str = "<|turn|>"
    between: str = "<|text|>"
    after: str = "<|done|>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = (self.before, self.between, self.after)
        if len(set(marks)) < 3 or any(len(m) < 3 or "\\" in m for m in marks) or any(
                m[:2] in other[1:] for m in marks for other in marks):
            raise ValueError("marks must differ, have three characters or more, no backslash, "
                             "and none may begin inside another")

    def _inside(self, slashes: str) -> str:
        return "|".join(rf"(?<={re.escape(m[0])}){slashes}(?=\\*{re.escape(m[1:])})"
                        for m in (self.before, self.between, self.after))

    def escape(self, text: Column) -> Column:
        """Puts a backslash after the first character of every mark, escaped ones included."""
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Takes that backslash out again."""
        return F.regexp_replace(text, self._inside(r"\\"), "")


def format_conversations(df: DataFrame, template: Template, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``segments`` in order, ``formatted``, their concatenation, and ``bad_turn``.

    A segment has ``text`` and ``loss``, true where the model learns to write
    it. ``bad_turn`` counts, from 0, to the first turn whose role may not follow
    the one before it, and is null for a valid order. Null roles and texts count
    as empty. Turns of equal number are ordered by role, then text; repeated
    rows are turns of their own. Rows without a conversation id form one.
    """
    turns = df.groupBy(column(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        column(turn).alias("turn"), F.coalesce(column(role), F.lit("")).alias("role"),
        F.coalesce(column(text), F.lit("")).alias("text")))).alias("turns"))
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, following in template.follows.items() for b in following])
    steps = F.transform("turns", lambda t, i: F.struct(
        i.alias("i"), F.concat(F.when(i == 0, F.lit("start")).otherwise(F.element_at("turns", F.greatest(i, F.lit(1)))["role"]),
                               F.lit("\n"), t["role"]).alias("step")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.before), template.escape(t["role"]), F.lit(template.between)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.after).alias("text"), F.lit(False).alias("loss")))))
    bad = F.filter(steps, lambda s: ~F.array_contains(allowed, s["step"]))
    made = turns.select("conv_id", segments.alias("segments"), F.get(bad, F.lit(0))["i"].alias("bad_turn"))
    return made.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "")
                       .alias("formatted"), "bad_turn")


def read_back(formatted: DataFrame, template: Template) -> DataFrame:
    """Adds ``turns``, the roles and texts that the formatted string holds, and ``learned``, all text with loss."""
    parts = F.split("formatted", re.escape(template.after))
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        template.unescape(F.substring_index(F.substr(p, F.lit(len(template.before) + 1)), template.between, 1)).alias("role"),
        template.unescape(F.substring_index(p, template.between, -1)).alias("text")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: template.unescape(s["text"])), "")
    return formatted.select("*", turns.alias("turns"), learned.alias("learned"))


def conversation_digests(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """Digests of the turns and of the text with loss, read back from formatted conversations."""
    template = template or Template()
    held = read_back(format_conversations(conversations, template), template)
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return held.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "bad_turn")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """``conversation_digests`` of the table of conversations."""
    return conversation_digests(read_table(spark, folder, "conversations"))
