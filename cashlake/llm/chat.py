"""Chat formatting: conversations as text segments, each with a flag for the training loss.

A declarative template names, for each role, the control strings around its text, whether its
text is trained on, and which roles it may follow. A finite-state machine over the roles writes
the segments and says of every turn whether it came in order. Control strings inside a text are
escaped, so the turns can be read back from the written text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Role:
    """How turns of a role are written. ``after`` names the roles it may follow."""

    opening: str
    closing: str
    loss: bool
    after: tuple[str, ...]


TEMPLATE = {
    "system": Role("<<SYS>>", "<</SYS>>", False, (START,)),
    "user": Role("[INST]", "[/INST]", False, (START, "system", "assistant")),
    "assistant": Role("<s>", "</s>", True, ("user",)),
}
#: Around the name and the text of any other role, which is never in order.
OTHER = ("<<ROLE>>", "<</ROLE>>", "<<END>>")
SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


class Escape:
    """Hides the control strings of a template inside texts: a backslash goes behind their first
    character, and a backslash of the text itself is doubled."""

    def __init__(self, template: dict[str, Role] = TEMPLATE):
        controls = [c for role in template.values() for c in (role.opening, role.closing)] + [*OTHER]
        self._hidden = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls))

    def hide(self, text: str) -> str:
        return self._hidden.sub(lambda m: m[0] + "\\", text)

    @staticmethod
    def show(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


def turn_segments(role: str, text: str, escape: Escape, template: dict[str, Role]) -> list[dict]:
    """The segments of one turn; the loss covers a text, never the control strings."""
    if role in template:
        own = template[role]
        parts = [(own.opening, False), (escape.hide(text), own.loss), (own.closing, False)]
    else:
        parts = [(OTHER[0] + escape.hide(role) + OTHER[1], False), (escape.hide(text), False), (OTHER[2], False)]
    return [{"text": t, "loss": loss} for t, loss in parts]


def format_turns(turns: DataFrame, template: dict[str, Role] = TEMPLATE, conv_col: str = "conv_id") -> DataFrame:
    """One row for each turn: the conversation, ``segments`` of text and loss flag, and
    ``in_order``, whether the template allows its role there.

    Turns are ordered by ``turn``, then role and text. Null roles and texts count as empty;
    repeated turns are written as often as they come, and a role out of order is written all the
    same. A conversation's rows stay together and in order in one partition, and are streamed:
    however long it is, only its last role is held.
    """
    escape = Escape(template)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), START
        for batch in batches:
            segments, in_order = [], []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv != conversation:
                    conversation, state = conv, START
                in_order.append(role in template and state in template[role].after)
                segments.append(turn_segments(role, text, escape, template))
                state = role
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(segments, SEGMENTS), pa.array(in_order, pa.bool_())],
                                             [conv_col, "segments", "in_order"])

    kind = turns.schema[conv_col].dataType.simpleString()
    ordered = (turns.select(conv_col, "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
               .repartition(F.col(conv_col)).sortWithinPartitions(conv_col, "turn", "role", "text"))
    return ordered.select(conv_col, "role", "text").mapInArrow(
        write, f"`{conv_col}` {kind}, segments array<struct<text string, loss boolean>>, in_order boolean")


def read_turn(written: str, template: dict[str, Role] = TEMPLATE) -> tuple[str, str]:
    """Role and text of a turn as ``format_turns`` has written it."""
    if written.startswith(OTHER[0]):
        role, text = written[len(OTHER[0]):-len(OTHER[2])].split(OTHER[1], 1)
        return Escape.show(role), Escape.show(text)
    name, role = next((n, r) for n, r in template.items() if written.startswith(r.opening))
    return name, Escape.show(written[len(role.opening):-len(role.closing)])


def digest_conversations(formatted: DataFrame, template: dict[str, Role] = TEMPLATE,
                         conv_col: str = "conv_id") -> DataFrame:
    """What can be read back from ``format_turns``' result (as it comes, not reordered), one row
    for each conversation: how many turns, a digest of their roles and texts, the characters
    under the loss mask and their digest, all characters written, and whether all turns came in
    order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        current, done = None, []

        def close() -> None:
            if current:
                done.append((current["id"], current["turns"], current["all"].hexdigest(), current["loss"],
                             current["masked"].hexdigest(), current["chars"], current["in_order"]))

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            for conv, segments, in_order in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if current is None or conv != current["id"]:
                    close()
                    current = {"id": conv, "turns": 0, "all": hashlib.sha256(), "loss": 0,
                               "masked": hashlib.sha256(), "chars": 0, "in_order": True}
                written = "".join(s["text"] for s in segments)
                role, text = read_turn(written, template)
                masked = "".join(Escape.show(s["text"]) for s in segments if s["loss"])
                current["turns"] += 1
                current["all"].update(f"{role}\n{text}\n".encode())
                current["masked"].update(masked.encode())
                current["loss"] += len(masked)
                current["chars"] += len(written)
                current["in_order"] &= in_order
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    kind = formatted.schema[conv_col].dataType.simpleString()
    return formatted.select(conv_col, "segments", "in_order").mapInArrow(
        digest, f"`{conv_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long, in_order boolean")
