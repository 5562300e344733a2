"""Chat turns as training text: marked turns, placeholders for attachments, a loss mask.

A turn's content is a list of typed parts: text, images, audio, documents. A visitor
writes them one after the other. Text is escaped, so that control strings in it, those of
other chat templates included, can't pass for marks, and reading gives it back unchanged.
An attachment becomes a placeholder, and its reference, place and number of tokens are
recorded. Turns are formatted row by row; a conversation's text is that of its turns in
order. Jobs over whole conversations read them as a sorted stream, so that no conversation,
however long, is held in memory.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Marks around a turn's role and content, and those of attachments.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHMENT = "<|{kind}|>"
LEARNED_ROLE = "assistant"
#: Tokens that an attachment takes: image tiles of so many pixels, audio seconds, document pages.
TILE_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512

PART_TYPE = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
FORMATTED_TYPE = ("struct<text:string,loss_spans:array<struct<start:int,end:int>>,"
                  "attachments:array<struct<kind:string,ref:string,at:int,n_tokens:long>>>")

_OPENS = re.compile(r"[<\[\\]")
_ESCAPED = re.compile(r"([<\[\\])\\")
_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """A backslash after each character that opens a control string, and after each backslash."""
    return _OPENS.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class TurnWriter:
    """Visits the parts of a turn in order and writes its formatted text."""

    def __init__(self, role: str | None, learned: bool):
        self.pieces = [TURN, escape(role or ""), SAYS]
        self.length, self.learned = sum(map(len, self.pieces)), learned
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part: dict) -> None:
        """Writes a part by its kind; an unknown kind is an error, not text that gets lost."""
        visitor = getattr(self, f"visit_{part['kind']}", None)
        if visitor is None:
            raise ValueError(f"content part of unknown kind: {part['kind']}")
        visitor(part)

    def visit_text(self, part: dict) -> None:
        start = self.length
        self._write(escape(part["text"] or ""))
        if self.learned and self.length > start:
            self.loss_spans.append({"start": start, "end": self.length})

    def visit_image(self, part: dict) -> None:
        tiles = math.ceil((part["width"] or 1) / TILE_PIXELS) * math.ceil((part["height"] or 1) / TILE_PIXELS)
        self._attach(part, tiles)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * TOKENS_PER_PAGE)

    def _attach(self, part: dict, n_tokens: int) -> None:
        self.attachments.append(
            {"kind": part["kind"], "ref": part["ref"], "at": self.length, "n_tokens": n_tokens})
        self._write(ATTACHMENT.format(kind=part["kind"]))

    def formatted(self) -> dict:
        return {"text": "".join([*self.pieces, END]), "loss_spans": self.loss_spans,
                "attachments": self.attachments}


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


def format_turns(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``turns`` with a column ``formatted``: text, loss spans and attachments of each turn.

    ``turns`` has ``role`` and ``content``, an array of parts as in PART_TYPE, of which fields that
    no part needs may be missing. Null text, role or content count as empty; null parts are left
    out. Places count code points of the turn's text. The spans hold the texts of the learned role.
    An existing column ``formatted`` is replaced.
    """
    fields = [f.split(":")[0] for f in PART_TYPE[7:-1].split(",")]
    given = turns.schema["content"].dataType.elementType.names
    parts = F.transform("content", lambda p: F.when(p.isNotNull(), F.struct(
        *[(p[f] if f in given else F.lit(None)).alias(f) for f in fields])).cast(PART_TYPE))
    kept = [c for c in turns.columns if c != "formatted"]

    @F.udf(FORMATTED_TYPE, useArrow=True)
    def formatted(role: str | None, content: list | None) -> dict:
        writer = TurnWriter(role, role == learned_role)
        for part in content if content is not None else ():
            if part is not None:
                writer.visit(part if isinstance(part, dict) else part.asDict())
        return writer.formatted()
    return turns.select(*kept, formatted("role", parts).alias("formatted"))


def read_turn(text: str) -> tuple[str, str]:
    """Role and content of a formatted turn; attachments stand as their placeholders."""
    role, content = _TURN.fullmatch(text).groups()
    return unescape(role), unescape(content)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the formatted turns.

    n_turns; turns_sha256 over role, line feed, text, line feed of each turn; loss_chars and
    loss_sha256 of the unescaped text under the loss mask; formatted_chars. Turns go by ``turn``
    (null first), then by their formatted text. Repeated rows count each time; turns without a
    conv_id are one conversation.
    """
    rows = formatted.select(F.col("conv_id").cast("long"), "turn", "formatted.text", "formatted.loss_spans")
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "text")

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for small in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                yield from zip(*(small[c].to_pylist() for c in ("conv_id", "text", "loss_spans")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in done], types)
        for conv_id, own in groupby(turns(batches), key=lambda row: row[0]):
            said, learned, n_turns, n_learned, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, spans in own:
                role, content = read_turn(text)
                said.update(f"{role}\n{content}\n".encode())
                for span in spans:
                    under = unescape(text[span["start"]:span["end"]])
                    learned.update(under.encode())
                    n_learned += len(under)
                n_turns, n_chars = n_turns + 1, n_chars + len(text)
            done.append((conv_id, n_turns, said.hexdigest(), n_learned, learned.hexdigest(), n_chars))
            if len(done) == 10_000:
                yield result()
                done.clear()
        yield result()
    types = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
                       "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
    return in_order.mapInArrow(digest, from_arrow_schema(types))
