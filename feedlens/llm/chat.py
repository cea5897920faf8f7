"""Conversations of typed content as one training string each, with loss mask and attachments."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.llm.texts import text_slices

#: A message reads ``<|start|>role<|message|>content<|end|>``.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

#: What follows ``<`` or ``[`` in the marks of this template and of other common ones (``</s>``, ``[INST]``).
_MARKED = r"(?=\||/?s>|/?INST\])"

PART_SCHEMA = "kind string, text string, ref string, width int, height int, seconds double, pages int"
_SPANS = "array<struct<start: long, end: long>>"
_ATTACHMENTS = "array<struct<at: long, kind: string, ref: string, n_tokens: long>>"


def escape(text: str) -> str:
    """The text with a backslash inside each control string, so that it holds none."""
    return re.sub(r"([<\[])(\\*)" + _MARKED, r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"([<\[])\\(\\*)" + _MARKED, r"\1\2", text)


@dataclass(frozen=True)
class TokenRates:
    """How many tokens a model spends on an attachment."""

    image_patch: int = 28  # pixels on each side of the square that one token shows
    audio_second: float = 25
    document_page: int = 1024


class MessageWriter:
    """Visits the parts of a message in order and writes them as one string.

    Neighbouring texts are joined before they are escaped, since a control string
    can begin in one and end in the next. Each attachment leaves a placeholder.
    """

    def __init__(self, role: str, rates: TokenRates):
        self.rates = rates
        self.pieces = [START, escape(role), MESSAGE]
        self.length = sum(map(len, self.pieces))
        self.texts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[int, str, str | None, int | None]] = []

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def _end_text(self) -> None:
        text = escape("".join(self.texts))
        if text:
            self.spans.append((self.length, self.length + len(text)))
            self._write(text)
        self.texts = []

    def visit(self, part: dict) -> None:
        visitors = {"image": self.image, "audio": self.audio, "document": self.document}
        visitors.get(part["kind"], self.text)(part)

    def text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def _attach(self, part: dict, n_tokens: int | None) -> None:
        self._end_text()
        self.attachments.append((self.length, part["kind"], part["ref"], n_tokens))
        self._write(f"<|{part['kind']}|>")

    def image(self, part: dict) -> None:
        sides = part["width"], part["height"]
        patches = None if None in sides else ceil(sides[0] / self.rates.image_patch) * ceil(sides[1] / self.rates.image_patch)
        self._attach(part, patches)

    def audio(self, part: dict) -> None:
        self._attach(part, None if part["seconds"] is None else ceil(part["seconds"] * self.rates.audio_second))

    def document(self, part: dict) -> None:
        self._attach(part, None if part["pages"] is None else part["pages"] * self.rates.document_page)

    def finish(self) -> str:
        self._end_text()
        self._write(END)
        return "".join(self.pieces)


def _map_rows(rows: DataFrame, added: str, text_col: str, function: Callable[[dict], tuple]) -> DataFrame:
    """All columns of ``rows`` and those that a Python function derives from each row."""
    made = StructType.fromDDL(added)
    schema = StructType([*rows.schema.fields, *made.fields])
    at, arrow = rows.columns.index(text_col), list(to_arrow_schema(made))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at) if batch.num_rows else ():
                values = zip(*map(function, part.to_pylist()), strict=True)
                columns = [pa.array(column, field.type) for column, field in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", parts_col: str | None = None, learned_role: str = "assistant",
                         rates: TokenRates | None = None) -> DataFrame:
    """One row per conversation: the id, ``n_turns``, ``formatted``, ``loss`` and ``attachments``.

    ``parts_col`` names a column of typed parts (``array<struct<PART_SCHEMA>>``) to
    use in place of the text column. A part of kind ``image``, ``audio`` or
    ``document`` becomes a placeholder such as ``<|image|>``; ``attachments`` lists
    them in order with their place, reference and the tokens that they expand to
    (null if the part lacks its size). Any other kind counts as text.

    ``loss`` lists the spans of ``formatted`` that the learned role wrote, in code
    points with the end exclusive: its texts, without marks and placeholders.

    Rows are written one by one and joined per conversation in order of turn, role
    and content, so only the strings meet in one task. A null turn comes first, a
    null text, role or list of parts is empty, repeated rows are repeated turns,
    and a null id is a conversation of its own.
    """
    rates = rates or TokenRates()
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")) if parts_col is None else F.lit("")
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
                        *([] if parts_col is None else [F.col(parts_col).alias("parts")]))

    def write(row: dict) -> tuple:
        message = MessageWriter(row["role"], rates)
        for part in [{"kind": "text", "text": row["text"]}] if parts_col is None else row["parts"] or ():
            if part is not None:
                message.visit(part)
        piece = message.finish()
        return piece, message.spans if row["role"] == learned_role else [], message.attachments

    written = _map_rows(rows, f"piece string, spans {_SPANS}, attached {_ATTACHMENTS}", "text", write).drop("text")
    before = Window.partitionBy("id").orderBy("turn", "role", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("offset", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0))).select(
        "id", F.struct(
            "offset", "piece",
            F.transform("spans", lambda s: F.struct((s["start"] + F.col("offset")).alias("start"),
                                                    (s["end"] + F.col("offset")).alias("end"))).alias("spans"),
            F.transform("attached", lambda a: a.withField("at", a["at"] + F.col("offset"))).alias("attached")).alias("m"))
    return placed.groupBy("id").agg(F.sort_array(F.collect_list("m")).alias("m")).select(
        F.col("id").alias(id_col), F.size("m").cast("long").alias("n_turns"),
        F.array_join("m.piece", "").alias("formatted"), F.flatten("m.spans").alias("loss"),
        F.flatten("m.attached").alias("attachments"))


def read_conversations(chats: DataFrame) -> DataFrame:
    """``chats`` with what its strings say: ``turns`` (role and text) and ``learned_text``, both unescaped.

    ``chats`` is what ``format_conversations`` returns. Placeholders stay in the texts.
    """
    def read(row: dict) -> tuple:
        messages = [m.removeprefix(START).split(MESSAGE) for m in row["formatted"].split(END)[:-1]]
        learned = [row["formatted"][span["start"]:span["end"]] for span in row["loss"]]
        return [tuple(map(unescape, message)) for message in messages], "".join(map(unescape, learned))

    return _map_rows(chats, "turns array<struct<role: string, text: string>>, learned_text string", "formatted", read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what is read back from them: turns, learned text and length."""
    read = read_conversations(format_conversations(turns))
    said: Column = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
