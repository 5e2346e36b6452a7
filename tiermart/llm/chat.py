"""Chat records of many layouts as one training format.

A record is a JSON object. The hash of its nested field paths (its schema
fingerprint) selects a declarative mapping, which says where the record keeps
its turns; so a corpus may mix prompt-response pairs, instructions and message
lists row by row, and a new layout is one more entry in ``LAYOUTS``.

The turns of a conversation are then joined under a template. Control strings
inside a text are escaped by a backslash after their first character, which
``parse`` takes away again, so no text can pose as a turn or end one. Next to
the formatted text stand the spans to learn from: the assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning to: [INST] [/INST] <s> </s> <<SYS>> <</SYS>> and the marks above.
_REST = r"(/?INST\]|/?s>|</?SYS>>|\|(?:im_start|im_end|endoftext)\|>)"
_CONTROL = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.DOTALL)
LEARNED = "assistant"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Turns:
    """Where turns lie: a field path for the text, and a path or ``=constant`` for the role.

    ``each`` names a list whose items the paths start from. ``place`` is a path
    to the turn's number, for records that hold one turn of a conversation.
    ``named`` turns roles such as ``gpt`` into the canonical ones.
    """

    text: str
    role: str
    each: str = ""
    place: str = ""
    named: bool = False


@dataclass(frozen=True)
class Layout:
    name: str
    turns: tuple[Turns, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        return {
            f"{t.each}[].{p}" if t.each else p for t in self.turns for p in (t.text, t.role, t.place) if p and p[0] != "="
        }


LAYOUTS: tuple[Layout, ...] = (
    Layout("turn", (Turns("text", "role", place="turn"),)),
    Layout("messages", (Turns("content", "role", each="messages", named=True),)),
    Layout("conversations", (Turns("value", "from", each="conversations", named=True),)),
    Layout("prompt-response", (Turns("system", "=system"), Turns("prompt", "=user"), Turns("response", "=assistant")), ("system",)),
    Layout("prompt-completion", (Turns("prompt", "=user"), Turns("completion", "=assistant"))),
    Layout(
        "instruction",
        (Turns("system", "=system"), Turns("instruction", "=user"), Turns("input", "=user"), Turns("output", "=assistant")),
        ("system", "input"),
    ),
)


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """The paths of a record's innermost fields: ``a.b`` inside objects, ``a[].b`` inside lists."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from field_paths(inner, f"{at}.{key}" if at else key)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{at}[]")
    else:
        yield at


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


class Layouts:
    """Finds a record's layout by fingerprint. Fields that no layout uses, such as ids, don't count."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS) -> None:
        self.used = set().union(*(x.paths() for x in layouts))
        self.by_print = {
            fingerprint(layout.paths() - set(left_out)): layout
            for layout in layouts
            for n in range(len(layout.optional) + 1)
            for left_out in combinations(layout.optional, n)
        }

    def turns(self, record: object) -> tuple[str | None, list[tuple[int, str, str]]]:
        """The layout's name and (place, role, text) of each turn; no name for an unknown layout.

        A record that lacks a turn's text, or has something else in its place, is of unknown layout as a whole.
        """
        layout = self.by_print.get(fingerprint(self.used.intersection(field_paths(record)))) if isinstance(record, dict) else None
        out: list[tuple[int, str, str]] = []
        for t in layout.turns if layout else ():
            for item in record[t.each] if t.each else [record]:
                if not isinstance(item, dict) or t.text not in item and (t.each or t.text not in layout.optional):
                    return None, []
                if t.text not in item:
                    continue
                role = t.role[1:] if t.role[0] == "=" else _text(item.get(t.role))
                place = _place(item.get(t.place)) if t.place else len(out)
                if place is None:
                    return None, []
                out.append((place, ROLES.get(role, role) if t.named else role, _text(item[t.text])))
        return layout and layout.name, out


def _place(value: object) -> int | None:
    """A turn's number; -1 if it has none, NULL if it is no number that a table can hold."""
    try:
        place = -1 if value is None else int(value)
    except (TypeError, ValueError, OverflowError):
        return None
    return place if -(1 << 63) <= place < 1 << 63 else None


def _text(value: object) -> str:
    """A field as valid text: NULL is empty, lone surrogates become question marks."""
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value)
    return text.encode("utf-8", "replace").decode()


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and start and length (in code points) of the texts to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{OPEN}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text)
        if role == LEARNED:
            spans.append((at + len(head), len(body)))
        parts += [head, body, f"{CLOSE}\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, as ``render`` got them."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, text in _TURN.findall(formatted)]


def canonical_turns(records: DataFrame, conversation: Column, record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conversation``, ``place``, ``role``, ``text`` and ``layout`` of every turn of JSON records.

    A record of unknown layout, NULL or broken JSON, or one with a broken turn, gives one row without
    ``layout``, role and text, so that it can be counted. NULL texts are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Layouts(layouts)
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                try:
                    name, turns = known.turns(json.loads(text or "null"))
                except (ValueError, RecursionError):
                    name, turns = None, []
                out += [(key, *turn, name) for turn in turns] if name else [(key, None, None, None, None)]
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conversation", "place", "role", "text", "layout"]
            )

    return records.select(conversation.cast("long"), record).mapInArrow(
        run, "conversation long, place long, role string, text string, layout string"
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text, ``learned`` spans and ``unknown`` records left out.

    Takes ``canonical_turns``. Turns follow their ``place``; equal places are
    ordered by role and text, and repeated turns all stay. A conversation has
    to fit into one row, as its result does.
    """
    gathered = turns.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.when(F.col("layout").isNotNull(), F.struct("place", "role", "text")))).alias("turns"),
        F.count_if(F.col("layout").isNull()).alias("unknown"),
    )
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in own]) for own in batch.column(1).to_pylist()]
            learned = [[{"start": s, "length": n} for s, n in x] for _, x in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in done], pa.string()), pa.array(learned, spans), batch.column(2)],
                ["conversation", "formatted", "learned", "unknown"],
            )

    return gathered.mapInArrow(
        run, "conversation long, formatted string, learned array<struct<start: long, length: long>>, unknown long"
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Reads formatted chats back: turn counts, with digests of the turns and of the text to learn from."""
    sha: Callable[[str], str] = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, formatted, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = parse(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans)
                rows.append((key, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(formatted)))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return chats.select("conversation", "formatted", "learned").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formats a table of turns (``conv_id``, ``turn``, ``role``, ``text``) and reads the result back."""
    record = F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"})
    return chat_digests(format_chats(canonical_turns(rows, F.col("conv_id"), record)))
