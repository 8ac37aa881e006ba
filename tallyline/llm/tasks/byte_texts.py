"""Convert texts to fixed-width byte sequences for batched model input."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
NUM_SYMBOLS = 257
MAX_WIDTH = 4096


@dataclass
class Chunks:
    """A batch of chunks, one per row of `symbols`, with their source text indices in `texts`.

    Where chunks overlap, the `owned` mask assigns each byte to the chunk with more context for it.
    """

    texts: np.ndarray
    symbols: np.ndarray
    owned: np.ndarray


class ByteTexts:
    """Byte-level access to an Arrow array of non-null texts."""

    def __init__(self, texts: pa.Array):
        binary = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        self._data = np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, MAX_WIDTH))
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    def chunks(self, width: int, overlap: int, at_once: int) -> Iterator[Chunks]:
        """Yield overlapping chunks covering every byte, in batches of up to `at_once`.

        An empty text produces a single chunk of padding.
        """
        stride, margin = width - overlap, overlap // 2
        chunk_counts = np.maximum(1, -((overlap - self.lengths) // stride))
        cum_counts = np.cumsum(chunk_counts)
        columns = np.arange(width, dtype=np.int16)
        for batch_start in range(0, chunk_counts.sum(), at_once):
            chunk_ids = np.arange(
                batch_start, min(batch_start + at_once, cum_counts[-1])
            )
            text_indices = np.searchsorted(cum_counts, chunk_ids, side="right")
            chunk_positions = chunk_ids - (
                cum_counts[text_indices] - chunk_counts[text_indices]
            )
            symbols = self._read(text_indices, chunk_positions * stride, width)
            low = np.where(chunk_positions == 0, 0, margin).astype(np.int16)[:, None]
            is_last = chunk_ids == cum_counts[text_indices] - 1
            high = np.where(is_last, width, stride + margin).astype(np.int16)[:, None]
            yield Chunks(
                text_indices,
                symbols,
                (columns >= low) & (columns < high) & (symbols != PADDING),
            )

    def random_stretches(
        self,
        doc_indices: np.ndarray,
        num_docs: int,
        width: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample one text per entry in `doc_indices`, padded or truncated to `width`.

        Each of the `num_docs` documents must have the same number of consecutive texts.
        """
        texts_per_doc = len(self) // num_docs
        return self._read(
            doc_indices * texts_per_doc
            + rng.integers(texts_per_doc, size=len(doc_indices)),
            0,
            width,
        )

    def _read(
        self, texts: np.ndarray, offsets: np.ndarray | int, width: int
    ) -> np.ndarray:
        rows = sliding_window_view(self._data, width)[self._starts[texts] + offsets]
        valid_lengths = np.minimum(self.lengths[texts] - offsets, width).astype(
            np.int16
        )
        return np.where(
            np.arange(width, dtype=np.int16) < valid_lengths[:, None],
            rows,
            np.int16(PADDING),
        )
