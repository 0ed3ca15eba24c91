"""Chat formatting: recognise a record's layout by its fields, and write its turns.

A record's fingerprint is a hash of its nested field paths.  It selects a mapping,
stated as data, that turns prompts, instructions or lists of messages into turns
of a role and a text.  A template then writes the turns as one string.

The template's control strings inside a role or text get a backslash after their
first character; longer runs of backslashes there grow by one, so that reading
removes exactly what writing added.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


@dataclass(frozen=True)
class Layout:
    """How records with the field paths ``paths`` become turns.

    Either ``each`` names the list of messages, with their ``role`` and ``text``
    fields, or ``turns`` gives each role the fields whose texts make up its turn.
    """

    name: str
    paths: tuple[str, ...]
    each: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout("messages", ("messages[].content", "messages[].role"), each="messages", role="role", text="content"),
    Layout(
        "conversations", ("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout("prompt", ("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", ("completion", "prompt"), turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", ("instruction", "output"), turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(
        "instruction with input", ("input", "instruction", "output"),
        turns=(("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)


def field_paths(value: object, path: str = "") -> Iterable[str]:
    """Paths of all values that are neither objects nor lists; lists add ``[]``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def read_turns(record: dict, layout: Layout) -> list[dict[str, str]]:
    """Turns of a record in the given layout; null roles and texts count as empty."""
    if layout.each:
        found = ((m[layout.role] or "", m[layout.text]) for m in record[layout.each])
        return [{"role": layout.roles.get(role, role), "text": text or ""} for role, text in found]
    return [{"role": role, "text": "\n\n".join(record[f] for f in fields if record[f])} for role, fields in layout.turns]


def canonical_turns(layouts: Iterable[Layout] = LAYOUTS) -> Callable[[Column | str], Column]:
    """A column function from a JSON record to ``layout`` and ``turns``.

    Both are null for null records, broken JSON and layouts without a mapping.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}

    def convert(records: pa.Array) -> pa.Array:
        names, turns = [], []
        for text in records.to_pylist():
            try:
                record = json.loads(text or "")
            except ValueError:
                record = None
            layout = known.get(fingerprint(field_paths(record))) if isinstance(record, dict) else None
            names.append(layout and layout.name)
            turns.append(layout and read_turns(record, layout))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(turns, pa.list_(TURN))], ["layout", "turns"])

    return F.arrow_udf(convert, "layout string, turns array<struct<role:string,text:string>>")


@dataclass(frozen=True)
class Template:
    """Marks of a formatted chat; each opens with a character that no mark holds elsewhere."""

    before_role: str = "[INST]"
    after_role: str = "[/INST]"
    after_text: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)

    @property
    def marks(self) -> tuple[str, ...]:
        return self.before_role, self.after_role, self.after_text

    def _pattern(self, backslashes: str) -> re.Pattern[str]:
        return re.compile("|".join(f"(?<={re.escape(m[0])}){backslashes}(?={re.escape(m[1:])})" for m in self.marks))

    def escape(self, text: str) -> str:
        return self._pattern(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m[0][1:], text)

    def write(self, turns: Iterable[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
        """The formatted chat, and where in it are the texts to learn from."""
        parts, length, learned = [], 0, []
        for turn in turns:
            head = self.before_role + self.escape(turn["role"]) + self.after_role
            text = self.escape(turn["text"])
            if turn["role"] in self.learned_roles:
                learned.append({"start": length + len(head), "end": length + len(head) + len(text)})
            parts += [head, text, self.after_text]
            length += len(head) + len(text) + len(self.after_text)
        return "".join(parts), learned

    def read(self, chat: str) -> list[dict[str, str]]:
        """The turns of a formatted chat."""
        turns = []
        for part in chat.split(self.after_text)[:-1]:
            role, _, text = part.removeprefix(self.before_role).partition(self.after_role)
            turns.append({"role": self.unescape(role), "text": self.unescape(text)})
        return turns


def format_chat(template: Template = Template()) -> Callable[[Column | str], Column]:
    """A column function from turns to ``chat`` and ``learned``, the spans of its loss mask.

    Spans are in characters, the end excluded.  Null turns give nulls.
    """

    def write(chats: pa.Array) -> pa.Array:
        done = [(None, None) if turns is None else template.write(turns) for turns in chats.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.list_(SPAN))], ["chat", "learned"]
        )

    return F.arrow_udf(write, "chat string, learned array<struct<start:int,end:int>>")


def read_chat(template: Template = Template()) -> Callable[[Column | str, Column | str], Column]:
    """A column function from ``chat`` and ``learned`` back to ``turns`` and the ``learned`` texts."""

    def read(chats: pa.Array, learned: pa.Array) -> pa.Array:
        turns = [None if chat is None else template.read(chat) for chat in chats.to_pylist()]
        texts = [
            None if chat is None else [template.unescape(chat[s["start"] : s["end"]]) for s in spans or ()]
            for chat, spans in zip(chats.to_pylist(), learned.to_pylist())
        ]
        return pa.StructArray.from_arrays([pa.array(turns, pa.list_(TURN)), pa.array(texts, pa.list_(pa.string()))], ["turns", "learned"])

    return F.arrow_udf(read, "turns array<struct<role:string,text:string>>, learned array<string>")


def round_trip(records: DataFrame, key: str, record: str = "record", template: Template = Template()) -> DataFrame:
    """Format JSON records, read the result back, and return digests of what was read.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` all texts under the loss mask.  Records without a known layout
    keep their row, with nulls.
    """
    turns = records.select(key, canonical_turns()(record).alias("r")).select(key, format_chat(template)("r.turns").alias("f"))
    back = turns.select(key, F.length("f.chat").cast("long").alias("formatted_chars"), read_chat(template)("f.chat", "f.learned").alias("b"))
    lines = F.transform("b.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("b.learned", "")
    return back.select(
        key,
        F.when(F.col("b.turns").isNotNull(), F.size("b.turns")).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
