"""Chat formatting: typed content parts to one training string per conversation.

A turn is written as ``<|im_start|>role``, a line feed, its content,
``<|im_end|>`` and a line feed.  Text, image, audio and document parts are
flattened in order: text stays text, and each attachment becomes a placeholder
that stands for a known number of tokens.  No text can imitate a control string:
``<|`` inside a text gets a backslash in between, which reading takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<kind: string, value: string, tokens: bigint>"
FORMATTED = ("conv_id long, formatted string, loss array<struct<start: bigint, end: bigint>>, "
             "attachments array<struct<turn: bigint, kind: string, reference: string, start: bigint, tokens: bigint>>, attached_tokens long")
_PLAIN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``; :func:`unescape` gives it back unchanged."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role in one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


class Flattener:
    """Visits the parts of one turn; each kind of part has a method of its own."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.text: list[str] = []
        self.attachments: list[dict] = []
        self.length = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(part["value"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part)

    visit_audio = visit_document = visit_image

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"content parts are text, image, audio or document, not {part['kind']!r}")

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def close_text(self) -> None:
        # Neighbouring texts are escaped as one, so no control string can arise where they meet.
        self._write(escape("".join(self.text)))
        self.text = []

    def _attach(self, part: dict) -> None:
        self.close_text()
        self.attachments.append({"kind": part["kind"], "reference": part["value"], "start": self.length, "tokens": part["tokens"] or 0})
        self._write(f"<|{part['kind']}|>")


def format_turns(turns: list[dict], learned: str = "assistant") -> dict:
    """One conversation; the content of every ``learned`` turn is under the loss mask."""
    pieces, loss, attachments, place = [], [], [], 0
    for number, turn in enumerate(turns):
        head = f"{START}{escape_role(turn['role'] or '')}\n"
        content = Flattener()
        for part in turn["parts"] or []:
            if part is not None:
                content.visit(part)
        content.close_text()
        begin = place + len(head)
        attachments += [{**a, "turn": number, "start": begin + a["start"]} for a in content.attachments]
        if turn["role"] == learned:
            loss.append({"start": begin, "end": begin + content.length})
        pieces += [head, *content.pieces, END, "\n"]
        place = begin + content.length + len(END) + 1
    return {"formatted": "".join(pieces), "loss": loss, "attachments": attachments,
            "attached_tokens": sum(a["tokens"] for a in attachments)}


def _rows(convert: Callable[[dict], dict], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = [{"conv_id": row["conv_id"], **convert(row)} for row in batch.slice(start, 1000).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_part(column: str) -> F.Column:
    """A text column as the only content part of its turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(column).alias("value"), F.lit(None).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts); ``parts`` is an array of ``PART``.

    ``formatted`` is the training string and ``loss`` the character ranges that
    are learned, one per assistant turn.  ``attachments`` has each placeholder's
    turn, kind, reference, place and expanded token count, and
    ``attached_tokens`` their sum.  Rows are ordered by turn, then role and
    parts; repeated rows stay.  Null roles, parts and values are empty, and rows
    without a conv_id form one conversation.  An unknown kind of part is an
    error.  A conversation has to fit in memory, as it is one string.
    """
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return whole.mapInArrow(_rows(lambda row: format_turns(row["turns"]), _arrow(FORMATTED)), FORMATTED)


READ = "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long"


def read_formatted(row: dict) -> dict:
    text = row["formatted"]
    return {"turns": [{"role": unescape_role(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(text)],
            "learned": [unescape(text[span["start"] : span["end"]]) for span in row["loss"]], "formatted_chars": len(text)}


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Roles, texts, learned texts and length, read from the strings and masks of :func:`format_conversations`.

    Placeholders of attachments stay in the texts.
    """
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(_rows(read_formatted, _arrow(READ)), READ)
