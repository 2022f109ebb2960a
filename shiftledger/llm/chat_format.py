r"""Format conversations for training by a declarative template, with a mask of the text that bears loss.

A template names the strings around a turn, the strings that are control
strings to a tokenizer, which roles' texts bear loss, and which role may follow
which.  The transitions are a finite-state machine over the roles: the first
turn that it doesn't allow is reported as ``bad_turn``; the conversation is
formatted all the same, so the caller decides about it.

Control strings inside texts are escaped: a backslash after their first
character breaks them up, and backslashes of the text itself are doubled.  So
every control string of the output is one of the template's, and ``read_back``
restores each turn as it was.

Turns are ordered by number, those without one last, then by role and text.  A
null role or text counts as empty; repeated turns all stay.  Further columns are
left out.  Everything runs as DataFrame operations, with one exchange by
conversation; a conversation is one row of output and has to fit in memory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """``open``, the role, ``middle``, the text, ``close``: one turn."""

    open: str = "<|im_start|>"
    middle: str = "\n"
    close: str = "<|im_end|>\n"
    #: Broken up inside texts, besides ``open`` and ``close``.
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                                 "<<SYS>>", "<</SYS>>")
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Allowed roles after each role; '' stands for the start.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for mark in (self.open, self.close):
            if not any(len(c) > 1 and mark.startswith(c) for c in self.controls):
                raise ValueError(f"{mark!r} must start with a control string of two characters or more")
        if any(_ESCAPE in c for c in (*self.controls, self.middle)) or len(self.middle) != 1:
            raise ValueError("control strings can't hold a backslash, and the role ends with one character")
        if any(self.close.startswith(c[k:]) for c in self.controls for k in range(1, len(c))):
            raise ValueError("the end of a text and the mark after it could form a control string")


def escaped(text: Column, template: Template) -> Column:
    """Double backslashes and put one after the first character of each control string."""
    broken = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls)
    return F.regexp_replace(F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2)), broken, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _first_bad(turns: Column, template: Template) -> Column:
    """The place, from 1, of the first turn whose role may not stand there; one past the end if turns are missing."""
    allowed = F.create_map(*(F.lit(x) for role, after in template.follows.items() for x in (role, list(after))))
    step = F.aggregate(
        turns, F.struct(F.lit("").alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("bad")),
        lambda a, t: F.struct(
            t["role"].alias("state"), (a["seen"] + 1).alias("seen"),
            F.when(a["bad"].isNull() & ~F.coalesce(
                F.array_contains(F.try_element_at(allowed, a["state"]), t["role"]), F.lit(False)), a["seen"] + 1)
            .otherwise(a["bad"]).alias("bad")),
        lambda a: F.coalesce(a["bad"], F.when(~a["state"].isin(*template.last), a["seen"] + 1)))
    return step


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, bad_turn (null if the order is right) and ``segments``: pieces of text that,
    joined, are the formatted conversation, each with a flag ``loss``.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        role = F.replace(escaped(t["role"], template), F.lit(template.middle), F.lit(_ESCAPE + template.middle))
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(F.concat(F.lit(template.open), role, F.lit(template.middle))),
                       F.struct(escaped(t["text"], template).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
                       mark(F.lit(template.close)))

    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        _first_bad(F.col("turns"), template).alias("bad_turn"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def joined(segments: str = "segments") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text that bears loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_back(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    middle = re.escape(template.middle)
    role = rf"(?s)^((?:[^\\{middle}]|\\.)*){middle}(.*)$"
    parts = F.split(formatted, re.escape(template.close))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        *(unescaped(F.regexp_extract(F.substr(p, F.lit(len(template.open) + 1)), role, k)).alias(name)
          for k, name in ((1, "role"), (2, "text")))))
