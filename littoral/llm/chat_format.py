"""Chat formatting: conversations of typed parts as one training text each.

A message is a list of parts: text, image, audio or document. A visitor walks
the parts in order. Text goes into the output with control strings escaped; any
other part leaves a numbered placeholder there and an entry in the attachment
list, with its reference and the number of tokens that it will take up. Spans
record which characters the loss counts: the texts of assistant messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<kind:string,text:string,reference:string,units:bigint>>"
LEARNT_ROLE = "assistant"

# Tokens that a tile of an image, a second of audio and a page of a document take up.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

TURN_START, TURN_END = "<|turn|>", "<|end|>"

# Strings with a meaning in this or another common template.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
_RESTS = "|".join(rf"(?<={re.escape(s[0])})(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS)
_ESCAPED = "|".join(rf"(?<={re.escape(s[0])})\\(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS)
_add, _remove = re.compile(_RESTS), re.compile(_ESCAPED)
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string.

    Backslashes that stand there already stay, so ``unescape`` gives back the text.
    """
    return _add.sub(r"\\", text)


def unescape(text: str) -> str:
    return _remove.sub("", text)


class PartVisitor:
    """Flattens the parts of one conversation."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []
        self.loss: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit_text(self, text: str, learnt: bool) -> None:
        start = self.length
        self.write(escape(text))
        if learnt and self.length > start:
            self.loss.append({"start": start, "stop": self.length})

    def visit_attachment(self, part: dict) -> None:
        kind, place = part["kind"] or "", len(self.attachments)
        tokens = UNIT_TOKENS.get(kind, 0) * (part["units"] or 0)
        self.attachments.append({"place": place, "kind": kind, "reference": part["reference"],
                                 "tokens": tokens, "start": self.length})
        self.write(f"<|{escape(kind)}:{place}|>")

    def visit_turn(self, role: str, parts: list[dict]) -> None:
        self.write(f"{TURN_START}{escape(role).replace(chr(10), ' ')}\n")
        # Neighbouring texts are escaped as one, since a control string may be split over them.
        for is_text, run in groupby(parts, lambda part: part["kind"] == "text"):
            if is_text:
                self.visit_text("".join(part["text"] or "" for part in run), role == LEARNT_ROLE)
            else:
                for part in run:
                    self.visit_attachment(part)
        self.write(TURN_END)


_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_ATTACHMENT = pa.struct([("place", pa.int64()), ("kind", pa.string()), ("reference", pa.string()),
                         ("tokens", pa.int64()), ("start", pa.int64())])


def format_conversations(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation, from messages with ``id_col``, turn, role and parts (``PART_TYPE``).

    Returns ``id_col``, formatted, loss (spans of formatted), attachments and
    attachment_tokens. Messages are in the order of turn, then role and parts if
    turns repeat; a null turn comes first. Null roles, texts and lists of parts
    count as empty. Rows without an id form one conversation. A conversation is
    one text, so one task holds it. Other columns are not read.
    """

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part, done = batch.slice(start, 200), []
                for turns in part.column(1).to_pylist():
                    visitor = PartVisitor()
                    for turn in turns:
                        visitor.visit_turn(turn["role"], turn["parts"])
                    done.append(visitor)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(["".join(v.pieces) for v in done], pa.string()),
                     pa.array([v.loss for v in done], pa.list_(_SPAN)),
                     pa.array([v.attachments for v in done], pa.list_(_ATTACHMENT)),
                     pa.array([sum(a["tokens"] for a in v.attachments) for v in done], pa.int64())],
                    names=["id", "formatted", "loss", "attachments", "attachment_tokens"])

    kind = messages.schema[id_col].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("parts", F.array().cast(PART_TYPE)).alias("parts"))
    return (messages.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(flatten, f"id {kind}, formatted string, loss array<struct<start:bigint,stop:bigint>>, "
                                 "attachments array<struct<place:bigint,kind:string,reference:string,"
                                 "tokens:bigint,start:bigint>>, attachment_tokens bigint")
            .withColumnRenamed("id", id_col))


def text_messages(rows: DataFrame) -> DataFrame:
    """Messages of one text part each, from rows with conv_id, turn, role and text."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("reference"),
                    F.lit(None).cast("bigint").alias("units"))
    return rows.select("conv_id", "turn", "role", F.array(part).cast(PART_TYPE).alias("parts"))


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col``, turns (role and text, unescaped) and learnt (all text under the loss spans), read from the output.

    Placeholders of attachments stay in the texts.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for part in batches:
            whole, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)] for text in whole]
            learnt = ["".join(unescape(text[s["start"]:s["stop"]]) for s in own)
                      for text, own in zip(whole, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(turns, pa.list_(turn)), pa.array(learnt, pa.string()), part.column(1)],
                names=["id", "turns", "learnt", "formatted"])

    kind = formatted.schema[id_col].dataType.simpleString()
    return (formatted.select(F.col(id_col).alias("id"), "formatted", "loss")
            .mapInArrow(parse, f"id {kind}, turns array<struct<role:string,text:string>>, learnt string, "
                               "formatted string").withColumnRenamed("id", id_col))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of all conversations, formatted and read back: of their turns and of the learnt text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(text_messages(rows))).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
