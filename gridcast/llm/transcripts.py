"""Chat transcripts: a hidden Markov model recovers who speaks, then turns are written alike."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that transcripts give each role, in lower case.
NAMES = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me", "prompt", "student"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "response", "support"),
}
_ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
_MARKER = re.compile(r"^\s*(?:[#>*\[(<|_-]+\s*)?([A-Za-z]{1,14})(?:\s*\d+)?\s*(?:[\])>|*_]+\s*:?|:)(?:\*\*)?\s*")
_DASH = re.compile(r"^\s*(?:[-–—]|>>)\s+")

# States are a role's first line and its further lines, in the order of ROLES.
_START = np.log([0.35, 1e-9, 0.55, 1e-9, 0.1, 1e-9])
_NEXT = np.log(np.array([
    # to: system first, further; user first, further; assistant first, further
    [0.001, 0.5, 0.45, 1e-9, 0.049, 1e-9],
    [0.001, 0.5, 0.45, 1e-9, 0.049, 1e-9],
    [0.002, 1e-9, 0.028, 0.37, 0.6, 1e-9],
    [0.002, 1e-9, 0.028, 0.37, 0.6, 1e-9],
    [0.002, 1e-9, 0.4, 1e-9, 0.028, 0.57],
    [0.002, 1e-9, 0.4, 1e-9, 0.028, 0.57],
]))
#: Chance of each kind of line in a role's first and further lines.
_KINDS = ("own name", "other role's name", "dash", "unknown name", "question", "plain")
_FIRST = np.log([0.6, 0.004, 0.27, 0.05, 0.04, 0.036])
_FURTHER = np.log([0.002, 0.001, 0.01, 0.04, 0.107, 0.84])


def _observe(line: str) -> tuple[str | None, str, str]:
    """The role a line names, its kind otherwise, and the line without its marker."""
    marker = _MARKER.match(line)
    if marker:
        role = _ROLE_OF.get(marker[1].lower())
        return role, "named" if role else "unknown name", line[marker.end():] if role else line
    dash = _DASH.match(line)
    if dash:
        return None, "dash", line[dash.end():]
    return None, "question" if line.rstrip().endswith("?") else "plain", line


def parse_transcript(text: str | None) -> list[dict[str, str]]:
    """The turns of a transcript as ``role`` and ``text``, by the most probable states of its lines.

    A line that names its speaker loses the name. Further lines, blank ones included,
    stay with their turn. A missing or blank transcript has no turns.
    """
    lines = [_observe(line) for line in (text or "").strip("\n").split("\n")]
    if not any(line.strip() for _, _, line in lines):
        return []
    scores = np.empty((len(lines), 6))
    for i, (named, kind, _) in enumerate(lines):
        for r, role in enumerate(ROLES):
            at = _KINDS.index(kind) if kind != "named" else 0 if named == role else 1
            scores[i, 2 * r: 2 * r + 2] = _FIRST[at], _FURTHER[at]
            if kind == "question" and role == "user":
                scores[i, 2 * r: 2 * r + 2] += 0.7
    best, came = _START + scores[0], np.zeros((len(lines), 6), dtype=np.int8)
    for i in range(1, len(lines)):
        ways = best[:, None] + _NEXT
        came[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + scores[i]
    states = [int(best.argmax())]
    for i in range(len(lines) - 1, 0, -1):
        states.append(int(came[i, states[-1]]))
    turns: list[tuple[str, list[str]]] = []
    for state, (_, _, line) in zip(reversed(states), lines, strict=True):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], []))
        turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def render_turns(turns: list[dict[str, str]]) -> str:
    """Turns in one canonical form: a role line, the text and an end mark each."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def format_transcripts(text: Column | str) -> Column:
    """Struct of the parsed ``turns`` and the ``formatted`` transcript of a text column."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, formatted string")
    def parse(texts: pd.Series) -> pd.DataFrame:
        turns = [parse_transcript(t) for t in texts]
        return pd.DataFrame({"turns": turns, "formatted": [render_turns(t) for t in turns]})

    return parse(text)
