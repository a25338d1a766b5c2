"""Chat conversations as training text: turns marked, attachments as placeholders, losses masked."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn's content: one struct for each part, in order. ``type`` is text, image, audio or
#: document; ``ref`` names an attachment; the sizes are those that its type is measured by.
PARTS_TYPE = ("array<struct<type: string, text: string, ref: string, width: int, height: int, "
              "seconds: double, pages: int>>")

_OPEN, _CLOSE, _END = "<s>[INST] ", " [/INST]", "</s>"
_CONTROL = r"/?s>|image>|audio>|document>"
# A backslash goes before each backslash and after the first character of each control string.
_TO_ESCAPE = re.compile(rf"\\|(?<=<)(?={_CONTROL})|(?<=\[)(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(re.escape(_OPEN) + "(.*?)" + re.escape(_CLOSE) + "(.*?)" + re.escape(_END), re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string of the template; :func:`unescape` gives it back."""
    return _TO_ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn into text with ordered placeholders.

    ``expanded`` counts the tokens that the model puts in place of the placeholders: a
    token for each ``patch`` x ``patch`` square of an image, ``per_second`` for sound and
    ``per_page`` for documents, at least one for each attachment.
    """

    patch: int = 28
    per_second: float = 25.0
    per_page: int = 256
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        if part is not None:
            getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch)
                     * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.per_page)

    def visit_unknown(self, part: dict) -> None:
        """A part of another type counts by its text, if it has any."""
        self.visit_text(part)

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces.append(f"<{part['type']}>")
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": max(1, tokens)})


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Each turn as its segment of the formatted conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (:data:`PARTS_TYPE`); other
    columns don't matter. Returns ``conv_id``, ``turn``, ``segment`` (the formatted text;
    a conversation is its segments in the order of ``turn``, nulls first, then of the
    segments), ``loss_start`` and ``loss_end`` (the part of the segment, in code points,
    that a model is trained on; null in turns of other roles), ``attachments`` (type,
    reference and token count, in order) and ``expanded_tokens``. Null roles and texts
    count as empty, null parts as none. Control strings inside texts are escaped.

    Turns are formatted one by one, so a conversation may have any number of them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, starts, ends, attached = [], [], [], []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                visitor = PartVisitor()
                for part in parts or ():
                    visitor.visit(part)
                head, body = f"{_OPEN}{escape(role or '')}{_CLOSE}", "".join(visitor.pieces)
                segments.append(head + body + _END)
                trained = role == trained_role
                starts.append(len(head) if trained else None)
                ends.append(len(head) + len(body) if trained else None)
                attached.append(visitor.attachments)
            kind = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(segments, pa.string()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(attached, kind)],
                ["conv_id", "turn", "segment", "loss_start", "loss_end", "attachments"])

    schema = ("conv_id long, turn long, segment string, loss_start long, loss_end long, "
              "attachments array<struct<type: string, ref: string, tokens: long>>")
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts")
            .mapInArrow(write, schema)
            .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"),
                                                       lambda n, a: n + a["tokens"])))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text, with placeholders for attachments."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(formatted)]


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted segments.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed
    for each turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask,
    unescaped) and ``formatted_chars``. Segments stream through the task in order, so
    that only one at a time is in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, done = None, []

        def end() -> None:
            if now is not None:
                done.append([now["id"], now["turns"], now["all"].hexdigest(), now["loss_chars"],
                             now["loss"].hexdigest(), now["chars"]])

        def rows() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            values = list(zip(*done, strict=True)) or [()] * len(kinds)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], columns)

        for batch in batches:
            for conv_id, segment, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or conv_id != now["id"]:
                    end()
                    now = {"id": conv_id, "turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(),
                           "loss_chars": 0, "chars": 0}
                for role, text in parse(segment):
                    now["turns"] += 1
                    now["all"].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    trained = unescape(segment[start:stop])
                    now["loss"].update(trained.encode())
                    now["loss_chars"] += len(trained)
                now["chars"] += len(segment)
            yield rows()
        end()
        yield rows()

    return (segments.where(F.col("conv_id").isNotNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "segment")
            .select("conv_id", "segment", "loss_start", "loss_end")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversation rows (``conv_id, turn, role, text``) as turns of one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
                    F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and read their digests back from the formatted text."""
    return read_back(format_turns(text_turns(conversations)))
