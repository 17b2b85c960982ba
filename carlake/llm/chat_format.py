"""Bring chat records of different layouts into one training format.

Records come as JSON, each source with fields of its own: lists of messages, prompts with
answers, instructions.  A record's nested field paths name its schema.  Their hash, the
fingerprint, selects a layout, a plain description of where roles and texts stand.  A new
combination of paths is matched with the layouts once per worker, not once per record.

Turns are written in a template.  Control strings start with ``<|``; where that stands in a
text, a backslash is put between the two, and one more if there are some already.  So a text
can't open or close a turn, and every text can be read back.  A conversation's turns stay
rows of their own, in order, so that a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package


class Part(NamedTuple):
    """Turns of a record: a list of them at ``each``, or a single one.

    ``text`` is a field path, as is ``role`` if it starts with a dot; else it is the role itself.
    Several paths in ``text`` are joined by a blank line.  Roles are looked up in ``names``.
    """
    role: str
    text: tuple[str, ...]
    each: str = ""
    names: Mapping[str, str] = {}


class Layout(NamedTuple):
    """Where turns stand in records that have all of the ``needs`` paths."""
    name: str
    needs: frozenset[str]
    parts: tuple[Part, ...]


def _layout(name: str, needs: str, *parts: Part) -> Layout:
    return Layout(name, frozenset(needs.split()), parts)


#: Roles by the names that some exports give them.
SPEAKERS = {"human": "user", "gpt": "assistant"}
#: The first layout whose paths a record has is taken.
LAYOUTS = (
    _layout("messages", ".messages[].role .messages[].content", Part(".role", (".content",), ".messages")),
    _layout("conversations", ".conversations[].from .conversations[].value",
            Part(".from", (".value",), ".conversations", SPEAKERS)),
    _layout("instruction", ".instruction .output", Part("system", (".system",)),
            Part("user", (".instruction", ".input")), Part("assistant", (".output",))),
    _layout("prompt", ".prompt .completion", Part("system", (".system",)), Part("user", (".prompt",)),
            Part("assistant", (".completion",))),
    _layout("question", ".question .answer", Part("system", (".system",)), Part("user", (".question",)),
            Part("assistant", (".answer",))),
    _layout("turn", ".role .content", Part(".role", (".content",))),
    _layout("utterance", ".from .value", Part(".from", (".value",), names=SPEAKERS)),
    _layout("row", ".role .text", Part(".role", (".text",))),
)

def field_paths(value: Any, path: str = "") -> set[str]:
    """The paths of ``value`` and all values in it; items of a list share one."""
    if isinstance(value, dict):
        return {path}.union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return {path}.union(*(field_paths(v, path + "[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    """Names a schema, whatever the order of its fields."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def _value(record: Any, path: str) -> Any:
    for field in path.split(".")[1:]:
        record = record.get(field) if isinstance(record, dict) else None
    return record


def _text(value: Any) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, ensure_ascii=False)


def turns_of(record: Any, layout: Layout) -> Iterator[tuple[str, str]]:
    """Role and text of each turn; a single turn of a fixed role is left out where its fields are missing."""
    for part in layout.parts:
        for item in (_value(record, part.each) or []) if part.each else [record]:
            texts = [_value(item, p) for p in part.text]
            if part.role.startswith("."):
                role = _text(_value(item, part.role))
                yield part.names.get(role, role), _text(texts[0])
            elif any(t is not None for t in texts):
                yield part.role, "\n\n".join(filter(None, map(_text, texts)))


def to_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """A row per turn: the row it came from as struct ``source``, ``layout``, ``position``, ``role`` and ``text``.

    ``record`` names the column with the JSON text.  A row that holds no JSON, has no known
    layout or no turns stays, with null ``position``, ``role`` and ``text``; ``layout`` is null
    where none fits.  Null texts are empty.  Repeated rows give repeated turns.
    """
    ship_package(records.sparkSession)

    def read(column: pd.Series) -> pd.DataFrame:
        known: dict[str, Layout | None] = {}
        out = []
        for text in column:
            try:
                value = json.loads(text) if text else None
            except ValueError:
                value = None
            paths = field_paths(value)
            name = fingerprint(paths)
            if name not in known:
                known[name] = next((x for x in layouts if x.needs <= paths), None)
            layout = known[name]
            out.append((layout and layout.name, [{"role": r, "text": t} for r, t in turns_of(value, layout)] if layout else []))
        return pd.DataFrame(out, columns=["layout", "turns"])

    parse = F.pandas_udf(read, "layout string, turns array<struct<role: string, text: string>>")
    found = records.select(F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("source"),
                           parse(F.col(f"`{record}`")).alias("found"))
    return found.select("source", "found.layout", F.posexplode_outer("found.turns").alias("position", "turn")).select(
        "source", "layout", "position", "turn.role", "turn.text")


OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_turns(role: Column, text: Column) -> Column:
    """A turn in the template: ``before``, ``content`` and ``after``, which follow each other in the output.

    ``loss`` says whether the content is to be learned: it is for the assistant's turns.
    A line break in a role is written as a blank.
    """
    role = F.coalesce(role, F.lit(""))
    return F.struct(F.concat(F.lit(OPEN), _escape(F.translate(role, "\n", " ")), F.lit("\n")).alias("before"),
                    _escape(F.coalesce(text, F.lit(""))).alias("content"), F.lit(CLOSE + "\n").alias("after"),
                    (role == "assistant").alias("loss"))


_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def read_turns(output: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text, as they were before."""
    for role, content in _TURN.findall(output):
        yield _ESCAPED.sub(r"<\1|", role), _ESCAPED.sub(r"<\1|", content)


def summarize(turns: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted turns.

    ``turns`` has ``conv_id``, ``turn``, ``position`` and ``formatted`` (see ``format_turns``).
    Conversations pass through a task turn by turn, so that long ones fit in memory.  Turns with
    equal numbers follow in the order of their formatted text.  Null is a conversation's id like any other.
    """
    ship_package(turns.sparkSession)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, now = None, None
        for frame in frames:
            done = []
            for conv, output, content, loss in zip(frame["name"], frame["output"], frame["content"], frame["loss"]):
                if now is None or conv != key:
                    if now:
                        done.append(now.row(key))
                    key, now = conv, _Summary()
                now.add(output, content if loss else None)
            yield pd.DataFrame(done, columns=_Summary.COLUMNS)
        if now:
            yield pd.DataFrame([now.row(key)], columns=_Summary.COLUMNS)

    rows = turns.select("conv_id", F.col("conv_id").cast("string").alias("name"), "turn", "position", F.concat("formatted.before", "formatted.content", "formatted.after").alias(
        "output"), "formatted.content", "formatted.loss")
    found = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "position", "output").mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


class _Summary:
    """Running checksums of a conversation."""
    COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def __init__(self):
        self._turns, self._loss = hashlib.sha256(), hashlib.sha256()
        self._n = self._loss_chars = self._chars = 0

    def add(self, output: str, learned: str | None) -> None:
        for role, text in read_turns(output):
            self._turns.update(f"{role}\n{text}\n".encode())
            self._n += 1
        if learned is not None:
            text = _ESCAPED.sub(r"<\1|", learned)
            self._loss.update(text.encode())
            self._loss_chars += len(text)
        self._chars += len(output)

    def row(self, key: str | None) -> tuple:
        return key, self._n, self._turns.hexdigest(), self._loss_chars, self._loss.hexdigest(), self._chars
