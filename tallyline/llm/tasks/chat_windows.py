"""Apply the chat template and pack each conversation section's turns into context windows."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa

SYSTEM, ASSISTANT = "system", "assistant"
# A turn is formatted as <turn>role<say>text</turn>, and each marker counts as one token.
MARKER_TOKENS = 3

_MARKER_TAIL = r"(?=\\*(?:turn|say|/turn)>)"
_MARKER_PATTERN = re.compile(f"<{_MARKER_TAIL}")
_ESCAPED_MARKER_PATTERN = re.compile(rf"<\\{_MARKER_TAIL}")
_TURN_PATTERN = re.compile(r"<turn>(.*?)<say>(.*?)</turn>\n", re.DOTALL)
_ROWS_PER_BATCH = 512


def escape(text: str) -> str:
    r"""Escape markers: ``<turn>`` becomes ``<\turn>``, ``<\turn>`` becomes ``<\\turn>``."""
    return _MARKER_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Restore escaped markers. This is the exact inverse of `escape`."""
    return _ESCAPED_MARKER_PATTERN.sub("<", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(window_text)
    ]


def pack_sections(
    batches: Iterable[pa.RecordBatch],
    max_tokens: int,
    history_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack turns into windows. Input must be sorted by `conversation`, `section` and `position`."""
    windows = (
        window
        for _, section in groupby(_rows(batches), itemgetter("conversation", "section"))
        for window in _build_windows(list(section), max_tokens, history_tokens)
    )
    return _to_record_batches(windows, schema)


def digest_windows(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream consecutive windows with the same `conv_id` into one row of checksums and counts."""
    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        (_digest_conversation(*conversation) for conversation in conversations), schema
    )


def _build_windows(
    turns: list[dict], max_tokens: int, history_tokens: int
) -> Iterator[dict]:
    """Yield windows covering a section's turns. Leading `is_lent` turns only provide history."""
    token_offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    start = sum(turn["is_lent"] for turn in turns)
    system_turns = [turn["system"] for turn in turns[:start] if turn["system"]][:1]
    while start < len(turns):
        token_budget = max_tokens - sum(turn["tokens"] for turn in system_turns)
        # Trim history to fit the first new turn, which is included even if it exceeds the budget.
        min_offset = max(
            token_offsets[start] - history_tokens,
            token_offsets[start + 1] - token_budget,
        )
        history_start = bisect_left(token_offsets, min_offset, hi=start)
        end = max(
            bisect_right(token_offsets, token_offsets[history_start] + token_budget)
            - 1,
            start + 1,
        )
        system_keys = [(turn["role"], turn["text"]) for turn in system_turns]
        history = [
            t
            for t in turns[history_start:start]
            if (t["role"], t["text"]) not in system_keys
        ]
        yield _render_window(system_turns + history, turns[start:end])
        system_turns = (
            system_turns
            or [turn for turn in turns[start:end] if turn["role"] == SYSTEM][:1]
        )
        start = end


def _render_window(context: list[dict], new: list[dict]) -> dict:
    parts, loss_spans, offset = [], [], 0
    for i, turn in enumerate(context + new):
        header = f"<turn>{escape(turn['role'])}<say>"
        body = escape(turn["text"])
        if turn["role"] == ASSISTANT and i >= len(context):
            loss_spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        parts.append(f"{header}{body}</turn>\n")
        offset += len(parts[-1])
    return {
        "conv_id": new[0]["conversation"]["conv_id"],
        "first_turn": new[0]["position"],
        "repeated_turns": len(context),
        "new_turns": len(new),
        "n_tokens": sum(turn["tokens"] for turn in context + new),
        "text": "".join(parts),
        "loss_spans": loss_spans,
    }


def _digest_conversation(conv_id: object, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
