"""Training text from the event log of chats.

A log holds what a chat service did: it opened messages, streamed their text in
deltas, edited them, or had them generated anew. Sorted by sequence, the events of a
message fold into its final text. The text is then rendered with marks around each
turn and the spans of the assistant's words, which alone count in the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import pieces_of

#: Marks of a turn: role, text, end. Inside texts no "<|" is left, so none can be forged.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
#: Messages that are folded in one task in a row, and characters of one row of formatted text.
PART_MESSAGES, PART_CHARS = 10_000, 1_000_000

EVENTS = ["conv_id", "message", "seq", "event", "role", "text"]
FORMATTED = "conv_id long, part long, formatted string, loss array<struct<start: long, stop: long>>"
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    """One more backslash between "<" and "|"."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def folded(events: Iterator[dict]) -> Iterator[tuple[int, int, str, str]]:
    """Final messages: conversation, number, role and text, from events in order."""
    message, role, text, seq = None, "", [], None
    for e in events:
        if (e["conv_id"], e["message"]) != message:
            if message:
                yield *message, role, "".join(text)
            message, role, text, seq = (e["conv_id"], e["message"]), "", [], None
        if seq is not None and e["seq"] == seq:
            continue  # delivered again
        seq = e["seq"]
        if e["event"] == "open":
            role = e["role"] or ""
        elif e["event"] in ("edit", "regenerate"):
            text = []
        if e["event"] in ("open", "delta", "edit"):
            text.append(e["text"] or "")
    if message:
        yield *message, role, "".join(text)


def rendered(messages: Iterator[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str, list[dict]]]:
    """Formatted turns of one conversation in a row, as long as they fit."""
    part, texts, loss, size = None, [], [], 0
    for conv_id, message, role, text in messages:
        if part and (conv_id != part[0] or size >= PART_CHARS or message // PART_MESSAGES != part[1] // PART_MESSAGES):
            yield *part, "".join(texts), loss
            part = None
        if part is None:
            part, texts, loss, size = (conv_id, message), [], [], 0
        opening, text = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == LEARNED_ROLE:
            loss.append({"start": size + len(opening), "stop": size + len(opening) + len(text)})
        texts += [opening, text, END]
        size += len(opening) + len(text) + len(END)
    if part:
        yield *part, "".join(texts), loss


def turns_of(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of formatted text."""
    at = 0
    while at < len(formatted):
        middle = formatted.index(TEXT, at)
        end = formatted.index(END, middle)
        yield unescaped(formatted[at + len(TURN) : middle]), unescaped(formatted[middle + len(TEXT) : end])
        at = end + len(END)


def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = (e for batch in batches for part in pieces_of(batch) for e in part.to_pylist())
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=["conv_id", "part", "formatted", "loss"])

    for row in rendered(folded(events)):
        held.append(row)
        size += len(row[2])
        if size >= PART_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def format_chats(events: DataFrame) -> DataFrame:
    """Formatted text of each conversation, with the spans that count in the loss.

    events: conv_id, message (its number in the conversation), seq, event, role, text.
    `open` begins a message of a role, `delta` adds text, `edit` replaces all text and
    `regenerate` discards it; other events change nothing. Events with equal seq in a
    message are copies and count once; a null seq comes first and is never a copy.
    Null roles and texts are empty, as is the role of a message never opened. Rows
    without conv_id or message are left out; further columns are ignored.

    part: number of the row's first message. A conversation usually has one row; one of
    over 10,000 messages or a million characters has several, which joined in order
    are its text, and is folded in several tasks. start, stop: characters of `formatted`.
    """
    given = events.select(*EVENTS).where("conv_id is not null and message is not null")
    spread = given.repartition("conv_id", F.floor(F.col("message") / PART_MESSAGES))
    return spread.sortWithinPartitions("conv_id", "message", "seq").mapInArrow(format_batches, FORMATTED)


def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in READ.split(", ")]
    conv, found = None, []

    def row() -> pa.RecordBatch:
        n_turns, turns, loss_chars, loss, chars = found
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], names=names)

    for batch in batches:
        for part in pieces_of(batch):
            for own, text, loss in zip(*(c.to_pylist() for c in part.columns)):
                if own != conv:
                    if found:
                        yield row()
                    conv, found = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in turns_of(text):
                    found[0] += 1
                    found[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescaped(text[span["start"] : span["stop"]])
                    found[2] += len(said)
                    found[3].update(said.encode())
                found[4] += len(text)
    if found:
        yield row()


def read_chats(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted text finds in each conversation: turns and learned text, as counts and digests."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "formatted", "loss").mapInArrow(read_batches, READ)
