"""Conversations as marked-up training text, with the places that a model is to learn.

A turn is written as ``### role: text</turn>`` and a line feed.  Inside a role or text, a mark is made harmless by a
backslash after its first character (``#\\## ``, ``<\\/turn>``), and one that already has backslashes there gets one
more, so that the reader, who takes one away, always restores the source.

Whether a field needs this is left to the reader: a turn is written plainly, read back and compared with its source,
and only fields that come back different are escaped, until the turn comes back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.batches import PART_BYTES

START, NAMED, END = "### ", ": ", "</turn>"
AFTER = "\n"
# Each mark, with any number of backslashes after its first character.
MARK = re.compile("|".join(f"{re.escape(mark[0])}\\\\*{re.escape(mark[1:])}" for mark in (START, NAMED, END)))
LEARNED = "assistant"


def escape(text: str) -> str:
    return MARK.sub(lambda mark: f"{mark[0][0]}\\{mark[0][1:]}", text)


def unescape(text: str) -> str:
    return MARK.sub(lambda mark: mark[0][0] + mark[0][2:] if mark[0][1] == "\\" else mark[0], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn; raises ``ValueError`` where marks are missing or out of order."""
    turns, at = [], 0
    while at < len(formatted):
        name = formatted.find(NAMED, at)
        end = formatted.find(END, name + len(NAMED))
        after = end + len(END)
        if not formatted.startswith(START, at) or name < 0 or end < 0 or not formatted.startswith(AFTER, after):
            raise ValueError(f"no turn at character {at}")
        if formatted.find(START, at + 1, end) >= 0:
            raise ValueError(f"the turn at character {at} has no end")
        turns.append((unescape(formatted[at + len(START) : name]), unescape(formatted[name + len(NAMED) : end])))
        at = after + len(AFTER)
    return turns


def comes_back(role: str, text: str, source: tuple[str, str]) -> bool:
    try:
        return read_turns(f"{START}{role}{NAMED}{text}{END}{AFTER}") == [source]
    except ValueError:
        return False


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn that reads back as ``role`` and ``text``, and where its text starts and ends in it."""
    source = role, text
    # The plainest form that survives: as it is, then with one field escaped, then with both.
    for form in ((role, text), (role, escape(text)), (escape(role), text), (escape(role), escape(text))):
        if comes_back(*form, source):
            head = f"{START}{form[0]}{NAMED}"
            return f"{head}{form[1]}{END}{AFTER}", len(head), len(head) + len(form[1])
    raise ValueError(f"a turn of {role!r} doesn't read back")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", part_chars: int = PART_BYTES
) -> DataFrame:
    """``conversation``, ``part``, ``formatted`` and ``learned``: each conversation as one text, a huge one as several.

    Turns follow each other by ``turn`` (nulls first), equal ones by role and text, so that reruns agree; repeated
    rows are repeated turns.  A null role or text counts as empty.  ``learned`` lists where the assistant's texts lie
    in ``formatted`` (``start`` and ``end``, in characters from 0, end exclusive).  A conversation is divided after
    the turn that reaches ``part_chars`` characters; its parts are numbered from 0 and lie next to each other in one
    partition, in order.  Other columns are not read.
    """
    rows = turns.select(
        F.col(conversation).alias("_conversation"), F.col(turn).alias("_turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("_role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"),
    )
    ordered = rows.repartition("_conversation").sortWithinPartitions("_conversation", "_turn", "_role", "_text")
    kind = rows.schema["_conversation"].dataType.simpleString()
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part = None, 0
        pieces: list[str] = []
        learned: list[dict] = []
        size = waiting = 0
        done: list[tuple] = []
        key_type = None

        def flush() -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in done], t) for i, t in enumerate((key_type, pa.int64(), pa.string(), places))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=[conversation, "part", "formatted", "learned"])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for start in range(0, batch.num_rows, 200):
                own = batch.slice(start, 200)
                for key, speaker, said in zip(own.column(0).to_pylist(), own.column(2).to_pylist(), own.column(3).to_pylist(), strict=True):
                    if pieces and (key != current or size >= part_chars):
                        done.append((current, part, "".join(pieces), learned))
                        waiting += size
                        part = part + 1 if key == current else 0
                        pieces, learned, size = [], [], 0
                        if waiting >= part_chars:
                            yield flush()
                            waiting = 0
                    current = key
                    piece, first, last = write_turn(speaker, said)
                    if speaker == LEARNED:
                        learned.append({"start": size + first, "end": size + last})
                    pieces.append(piece)
                    size += len(piece)
        if pieces:
            done.append((current, part, "".join(pieces), learned))
        if done:
            yield flush()

    return ordered.mapInArrow(
        render, f"`{conversation}` {kind}, part bigint, formatted string, learned array<struct<start:bigint,end:bigint>>"
    )
