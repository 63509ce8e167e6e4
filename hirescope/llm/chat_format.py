"""Conversations rendered by a chat template, with each turn's span in the output.

A template is any function from turns to text. It is used as a black box: the
first one, two, three, ... turns are rendered one after another, and what each
output adds to the one before is the new turn's span. A template that changes
what it wrote for earlier turns is found out the same way. Where a turn's own
text lies within its span comes from rendering it once more with a marker in
place of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Control strings of common chat templates, which a text may not contain as they are.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]",
            "[/INST]", "<<SYS>>", "<</SYS>>")
START, SEPARATOR, END = CONTROLS[:3]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})"
                               for c in CONTROLS))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    r"""``text`` with a backslash after the first character of every control string.

    One that already has backslashes there gets one more, so ``unescape`` gives
    every text back.
    """
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub("", text)


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: every turn between its own start, separator and end marks."""
    return "".join(f"{START}{escape(role)}{SEPARATOR}{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """Roles and texts back from the output of ``marked_turns``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Rendered(NamedTuple):
    """A template's output; spans are code points, from first to past the last.

    ``turns`` has each turn's span, ``texts`` the span of its text, and
    ``rewritten_at`` the first turn at which earlier output changed, or None.
    A text that the template leaves out or writes twice has an empty span.
    """

    formatted: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewritten_at: int | None


def _marker(turns: list[Turn], template: Template) -> str:
    """A text that neither the turns nor the template's own words hold."""
    said = "\n".join([template(turns), *(part for turn in turns for part in turn)])
    return next(m for m in (f"\ue000probe{n}\ue001" for n in count()) if m not in said)


def _text_span(template: Template, turns: list[Turn], output: str, start: int,
               marker: str) -> tuple[int, int]:
    probed = template([*turns[:-1], (turns[-1][0], marker)])
    at = probed.find(marker, start)
    after = len(probed) - at - len(marker)
    if at < 0 or probed.count(marker) != 1 or output[:at] != probed[:at]:
        return start, start
    return at, max(at, len(output) - after)


def render(turns: list[Turn], template: Template = marked_turns) -> Rendered:
    """Render ``turns`` prefix by prefix and locate each one in the final output.

    Each prefix is rendered whole, twice, so the work grows with the square of a
    conversation's turns.
    """
    output, spans, texts, rewritten = template([]) if not turns else "", [], [], None
    marker = _marker(turns, template)
    for taken, _ in enumerate(turns, 1):
        longer = template(turns[:taken])
        start = len(output)
        if not longer.startswith(output):
            # A closing mark that moved on is no rewrite; changed text of a turn is.
            start = len(os.path.commonprefix([output, longer]))
            if rewritten is None and any(end > start for _, end in texts):
                rewritten = taken - 1
            spans = [(min(a, start), min(b, start)) for a, b in spans]
            texts = [(a, b) if b <= start else (start, start) for a, b in texts]
        texts.append(_text_span(template, turns[:taken], longer, start, marker))
        spans.append((start, len(longer)))
        output = longer
    return Rendered(output, spans, texts, rewritten)


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that a model learns from.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.
    Returns ``conv_id, formatted, turn_spans, loss_spans, rewritten_at``. Turns
    follow ``turn``, null first, and equal ones their role and text; repeated
    rows are turns of their own, and null roles and texts count as empty. Rows
    without ``conv_id`` form one conversation. An empty table stays empty. A
    conversation is one output row, so it has to fit into a task.
    """
    empty = F.lit("")
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    ))).alias("turns")).select(
        # pandas would turn the ids beside a missing one into floats.
        F.coalesce("conv_id", F.lit(0)).cast("long").alias("conv_id"),
        F.col("conv_id").isNotNull().alias("known"), "turns")

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, known, own in zip(batch["conv_id"], batch["known"], batch["turns"]):
                said = [(turn["role"], turn["text"]) for turn in own]
                done = render(said, template)
                learned = [list(span) for (role, _), span in zip(said, done.texts)
                           if role == learned_role]
                rows.append((conv_id, known, done.formatted, [list(s) for s in done.turns], learned,
                             done.rewritten_at))
            yield pd.DataFrame(rows, columns=[
                "conv_id", "known", "formatted", "turn_spans", "loss_spans", "rewritten_at"
            ]).astype({"rewritten_at": "Int64"})

    return gathered.mapInPandas(
        formatted, "conv_id long, known boolean, formatted string, turn_spans array<array<long>>, "
                   "loss_spans array<array<long>>, rewritten_at long").select(
        F.when(F.col("known"), F.col("conv_id")).alias("conv_id"), "formatted", "turn_spans",
        "loss_spans", "rewritten_at")
