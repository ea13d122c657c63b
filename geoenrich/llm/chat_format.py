"""Training text for chat models from logs of conversation events.

A log holds events, each with its conversation and sequence number:

* ``message`` starts a message with a role and text,
* ``delta`` appends text to a message, starting it where needed,
* ``edit`` replaces a message's text,
* ``regenerate`` withdraws a message and all that came after it.

Conversations are partitioned over tasks, read in order of the sequence
number and folded into their final messages, which are then rendered with a
template that marks turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from geoenrich.llm.textbatch import prepare_workers

#: A turn is ``<turn ROLE>`` + text + ``</turn>`` and a line break. In roles and texts, the characters that could
#: start a control string or end a mark are written as a backslash and a letter.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g", "#": "\\h"}
OPEN, MIDDLE, CLOSE = "<turn ", ">", "</turn>\n"
#: Rendered conversations go back to Spark when they reach this many characters.
BATCH_CHARS = 4_000_000

FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:long,stop:long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def escape(text: str) -> str:
    """Text with every control character written as an escape."""
    for plain, written in ESCAPES.items():
        text = text.replace(plain, written)
    return text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    for plain, written in reversed(ESCAPES.items()):
        text = text.replace(written, plain)
    return text


def fold(messages: dict, kind: str, message: object, role: str, text: str) -> None:
    """Apply one event to the messages of a conversation so far."""
    if kind == "regenerate":
        if message in messages:
            late = list(messages)[list(messages).index(message):]
            for m in late:
                del messages[m]
    elif kind == "delta" and message in messages:
        messages[message][1].append(text)
    elif kind == "edit" and message in messages:
        messages[message][1] = [text]
    else:
        messages[message] = [role, [text]]


def render(messages: dict) -> tuple[str, list[dict]]:
    """The formatted conversation and the spans of its assistant texts, in characters."""
    parts, spans, at = [], [], 0
    for role, texts in messages.values():
        head, text = f"{OPEN}{escape(role)}{MIDDLE}", escape("".join(texts))
        if role == "assistant":
            spans.append({"start": at + len(head), "stop": at + len(head) + len(text)})
        parts += [head, text, CLOSE]
        at += len(head) + len(text) + len(CLOSE)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a formatted conversation."""
    turns = []
    for turn in formatted.split(CLOSE)[:-1]:
        role, _, text = turn[len(OPEN):].partition(MIDDLE)
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and the spans that the loss covers.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``message_id``, ``role``
    and ``text``; further columns are ignored. Events of one sequence number
    are taken by message id, then kind, role and text. A null role or text
    counts as empty, and a null kind as ``message``. Rows without conversation id form one
    conversation of their own. A conversation whose messages were all
    withdrawn has an empty text. Only the final messages of one conversation
    are held in memory at a time.
    """
    prepare_workers(events.sparkSession)
    columns = ["conv_id", "seq", "message_id", "kind", "role", "text"]
    ordered = events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, messages, done, size = None, {}, [], 0
        for batch in batches:
            for conv, _, message, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (conv,):
                    if current is not None:
                        done.append((*current, *render(messages)))
                        size += len(done[-1][1])
                    current, messages = (conv,), {}
                    if size >= BATCH_CHARS:
                        yield _to_arrow(done)
                        done, size = [], 0
                fold(messages, kind or "message", message, role or "", text or "")
        if current is not None:
            done.append((*current, *render(messages)))
        if done:
            yield _to_arrow(done)

    return ordered.mapInArrow(run, FORMATTED)


def _to_arrow(rows: list[tuple]) -> pa.RecordBatch:
    convs, texts, spans = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(texts, pa.string()),
                                       pa.array(spans, _SPANS)], names=["conv_id", "formatted", "loss_spans"])


def digest(formatted: DataFrame) -> DataFrame:
    """Turns and loss texts read back from formatted conversations, as counts and SHA-256 digests."""
    import hashlib

    prepare_workers(formatted.sparkSession)
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append({"conv_id": conv, "n_turns": len(turns),
                            "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(loss),
                            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)
