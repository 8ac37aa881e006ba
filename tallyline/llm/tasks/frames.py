"""Store a text as independent Zstandard frames to allow random access."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import zstandard

# Continuation bytes never start a UTF-8 character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class FrameCodec:
    """Compresses, splits and streams framed texts, decompressing one frame at a time."""

    def __init__(self, level: int):
        self.compress = zstandard.ZstdCompressor(level).compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, text: bytes, frame_bytes: int) -> dict:
        """Compress a text into `frames`, with cumulative `lines` and `chars` counts per frame.

        A line is counted in the frame where it ends, and a character in the frame where it starts.
        """
        frames, line_counts, char_counts = [], [], []
        for start in range(0, len(text), frame_bytes):
            chunk = text[start : start + frame_bytes]
            frames.append(self.compress(chunk))
            line_counts.append(chunk.count(b"\n"))
            char_counts.append(_count_chars(chunk))
        if text and not text.endswith(b"\n"):
            line_counts[-1] += 1
        return {
            "frames": frames,
            "lines": [*accumulate(line_counts)],
            "chars": [*accumulate(char_counts)],
        }

    def cut(
        self, packed: dict, after_lines: Sequence[int]
    ) -> tuple[list[list[bytes]], list[int]]:
        """Split a packed text after the given line numbers, which must be in ascending order.

        Return each part's frames and the character offset of each split. Only frames containing
        a split, located by the cumulative line counts, are decompressed; the rest are reused.
        """
        frames = packed["frames"]
        line_offsets = [0, *packed["lines"]]
        char_offsets = [0, *packed["chars"]]
        parts, split_offsets = [], []
        # Bytes before `offset` in frame `current_idx` have already been added to `parts`.
        current_idx, chunk, offset = -1, b"", 0
        for line in after_lines:
            part = []
            frame_idx = bisect_left(line_offsets, line) - 1
            if frame_idx != current_idx:
                part = (
                    self._framed(chunk[offset:]) + frames[current_idx + 1 : frame_idx]
                )
                current_idx = frame_idx
                chunk = self.decompress(frames[frame_idx])
                offset = 0
            end = _line_end(chunk, line - line_offsets[frame_idx]) if line else 0
            parts.append(part + self._framed(chunk[offset:end]))
            split_offsets.append(
                char_offsets[frame_idx] + _count_chars(chunk[:end]) if line else 0
            )
            offset = end
        return [
            *parts,
            self._framed(chunk[offset:]) + frames[current_idx + 1 :],
        ], split_offsets

    def stream(self, frames: Iterable[bytes]) -> Iterator[bytes]:
        """Lazily decompress the text one frame at a time."""
        return map(self.decompress, frames)

    def stream_range(
        self, frames: Sequence[bytes], start: int, end: int
    ) -> Iterator[bytes]:
        """Yield the decompressed bytes in [start, end), using frame headers to seek."""
        offsets = [0, *accumulate(map(zstandard.frame_content_size, frames))]
        for frame_idx in range(
            bisect_right(offsets, start) - 1, bisect_left(offsets, end)
        ):
            frame_start = offsets[frame_idx]
            yield self.decompress(frames[frame_idx])[
                max(start - frame_start, 0) : end - frame_start
            ]

    def ranges_after(
        self, frames: Iterable[bytes], markers: Sequence[bytes]
    ) -> list[tuple[int, int]]:
        """Return the byte range after each marker, up to the next marker or the end of the text.

        All markers must occur in the text in the given order.
        """
        starts, ends, pending = [], [], list(markers)
        buffer, bytes_read = b"", 0
        for chunk in self.stream(frames):
            buffer = buffer + chunk
            bytes_read = bytes_read + len(chunk)
            while pending and pending[0] in buffer:
                buffer = buffer.partition(pending[0])[2]
                starts.append(bytes_read - len(buffer))
                ends.append(starts[-1] - len(pending.pop(0)))
            # Keep the tail of the buffer, since a marker may span a frame boundary.
            buffer = buffer[-max(map(len, markers)) :]
        if pending:
            raise ValueError(f"the text lacks {pending[0]!r}")
        return list(zip(starts, [*ends[1:], bytes_read]))

    def _framed(self, chunk: bytes) -> list[bytes]:
        return [self.compress(chunk)] if chunk else []


def _count_chars(chunk: bytes) -> int:
    return (
        len(chunk)
        if chunk.isascii()
        else len(chunk.translate(None, _UTF8_CONTINUATION_BYTES))
    )


def _line_end(chunk: bytes, lines: int) -> int:
    """Return the byte offset after `lines` lines. A text's last line may have no newline."""
    *complete_lines, remainder = chunk.split(b"\n", lines)
    return len(chunk) - len(remainder) if len(complete_lines) == lines else len(chunk)
