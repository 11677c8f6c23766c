"""Turn chat records of many layouts into one training format.

Collected chats come as lists of messages, as prompt and completion, or as instruction,
input and output.  The layout of a record shows in the paths of its nested fields.  A hash of
those paths selects a declared mapping, which lists where the turns are; no code is written
per layout, and a new layout is one more entry of ``LAYOUTS``.

In the format, control strings mark the turns.  Text that holds a control string is escaped
by one backslash inside it, and text that already looks escaped by one more, so every text
can be read back exactly.  A loss mask marks the text to learn: the assistant's.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

#: Where each layout keeps its turns: either (list, role field, text field, names of roles that
#: differ), or a role for each field that holds a turn.  A NULL or missing field is an empty text.
LAYOUTS: list[tuple[str, str, str, dict[str, str]] | dict[str, str]] = [
    ("messages", "role", "content", {}),
    ("messages", "role", "text", {}),
    ("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    {"prompt": "user", "completion": "assistant"},
    {"prompt": "user", "response": "assistant"},
    {"system": "system", "prompt": "user", "response": "assistant"},
    {"question": "user", "answer": "assistant"},
    {"instruction": "user", "output": "assistant"},
    {"instruction": "system", "input": "user", "output": "assistant"},
]

_FORMATTED = "layout string, formatted string, loss_mask array<struct<start:int,end:int>>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def chat_records(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Gather a table with one row per turn into one JSON record per conversation.

    Returns the conversation column and ``record``.  Turns are ordered by number; repeated
    numbers by role and text.  A NULL role or text is empty.
    """
    messages = F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))))
    return (turns.groupBy(conversation).agg(messages.alias("messages"))
            .select(conversation, F.to_json(F.struct(F.transform("messages", lambda m: F.struct(
                m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))).alias("record")))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_mask`` to JSON chat records.

    ``layout`` is the hash of the record's field paths.  ``loss_mask`` lists the character spans
    of ``formatted`` to learn.  A record that is NULL, no JSON object or of an undeclared
    layout keeps its row, with NULL as its format.  Other columns are kept.
    """
    kept = [c for c in records.columns if c not in ("layout", "formatted", "loss_mask")]
    return records.select(*kept, F.pandas_udf(_format, _FORMATTED)(F.col(record)).alias("_chat")).select(*kept, "_chat.*")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""
    return F.pandas_udf(_read, "array<struct<role:string,text:string>>")(formatted)


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.pandas_udf(_learned, "string")(formatted, loss_mask)


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """Paths of all fields of a parsed JSON value; the items of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list):
        return {f"{prefix}[]"}.union(*(field_paths(v, f"{prefix}[]") for v in value))
    return {prefix}


def layout_hash(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _layout_paths(layout: tuple | dict[str, str]) -> set[str]:
    if isinstance(layout, dict):
        return set(layout)
    items, role, text, _ = layout
    return {f"{items}[]", f"{items}[].{role}", f"{items}[].{text}"}


_BY_HASH = {layout_hash(_layout_paths(x)): x for x in LAYOUTS}
_BY_HASH |= {layout_hash({f"{x[0]}[]"}): x for x in LAYOUTS if isinstance(x, tuple)}
# Beside a list of messages, a prompt repeats the first of them, and a system text comes before them.
_BESIDE = ("prompt", "system")
_BY_HASH |= {layout_hash({*paths, *beside}): x for x in LAYOUTS if isinstance(x, tuple)
             for paths in (_layout_paths(x), {f"{x[0]}[]"}) for beside in (_BESIDE, _BESIDE[:1], _BESIDE[1:])}
_DECLARED = set().union(*map(_layout_paths, LAYOUTS))


def format_record(record: str | None) -> tuple[str | None, str | None, list[dict[str, int]] | None]:
    """Layout hash, format and loss mask of one JSON record; fields of no layout are ignored."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return None, None, None
    paths = field_paths(value) & _DECLARED
    if value.get("input") in (None, ""):
        paths -= {"input"}  # without an input, the instruction is all that the user says
    key = layout_hash(paths)
    layout = _BY_HASH.get(key)
    if layout is None:
        return key, None, None
    if isinstance(layout, dict):
        turns, names = [(role, value.get(field)) for field, role in layout.items()], {}
    else:
        items, role, text, names = layout
        turns = [(m.get(role), m.get(text)) for m in value[items] if isinstance(m, dict)]
        if value.get("system") and [name for name, _ in turns[:1]] != ["system"]:
            turns.insert(0, ("system", value["system"]))
    parts, mask, at = [], [], 0
    for role, text in turns:
        role = names.get(role, role) if isinstance(role, str) else ""
        text = text if isinstance(text, str) else "" if text is None else json.dumps(text)
        head, body = f"{ROLE}{_escape(role)}{TEXT}", _escape(text)
        if role == LEARNED_ROLE:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body}{END}")
        at += len(parts[-1])
    return key, "".join(parts), mask


def _escape(text: str) -> str:
    return _CONTROL.sub(r"<\1\\|", text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _format(records: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([format_record(r) for r in records], columns=["layout", "formatted", "loss_mask"])


def _read(formatted: pd.Series) -> pd.Series:
    return formatted.map(lambda text: None if text is None else [
        {"role": _unescape(role), "text": _unescape(body)} for role, body in _TURN.findall(text)])


def _learned(formatted: pd.Series, loss_mask: pd.Series) -> pd.Series:
    return pd.Series([None if text is None else "".join(_unescape(text[s["start"]:s["end"]]) for s in mask)
                      for text, mask in zip(formatted, loss_mask)], dtype=object)
