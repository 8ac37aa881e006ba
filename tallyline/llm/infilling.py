"""The fill-in-the-middle transformation (Bavarian et al., 2022) on seekable compressed text.

Each text is stored as independent Zstandard frames with cumulative line counts. Moving the middle
to the end only decompresses the frames that contain a split point; the rest are reordered as is,
so a stored corpus can be re-split cheaply for every epoch. No shuffle is required.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyline.llm.columns import text_or_empty
from tallyline.llm.tasks.frames import FrameCodec

PLAIN = "plain"
# Output order of the prefix (0), middle (1) and suffix (2) for each FIM format.
PART_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True)
class FillInMiddle:
    """Splits `fim_percent` of texts at two line boundaries; `spm_percent` of those use SPM order.

    `sentinels` mark the start of the prefix, middle and suffix. All random choices derive from the
    SHA-256 of `seed` and `doc_id`, so reruns and duplicate rows give the same result; a null id is
    treated as an empty string. Equal split points produce an empty middle. A text stays `plain` if
    it is empty or null, or if it contains a sentinel, which would make the output ambiguous. Texts
    and lines are never truncated and are stored in frames of `frame_bytes`. Empty input produces
    empty output.
    """

    seed: int = 7
    fim_percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    frame_bytes: int = 8192
    level: int = 1

    def __post_init__(self):
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping or self.frame_bytes < 1:
            raise ValueError("sentinels must not overlap, and frames need a size")

    def store(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace `text_col` with a compressed `framed` column, overwriting any existing one.

        The struct holds the `frames`, the cumulative `lines` and `chars` at the end of each frame,
        and a `has_sentinel` flag. Write the result to a table to `transform` it with several seeds.
        """
        frame_bytes = self.frame_bytes
        content = text_or_empty(text_col)
        pack_udf = self._per_row(
            "frames array<binary>, lines array<long>, chars array<long>",
            lambda codec, data: codec.pack(data, frame_bytes),
        )
        framed = pack_udf(content.cast("binary")).withField(
            "has_sentinel", self._has_sentinel(content)
        )
        return docs.withColumn("framed", framed).drop(text_col)

    def transform(self, framed_df: DataFrame) -> DataFrame:
        """Replace `framed` with the FIM example columns, overwriting any with the same names.

        `n_lines` is the text's line count, and `form` is ``psm``, ``spm`` or ``plain``.
        `prefix_chars` and `middle_chars` are lengths in code points, null if plain. `output` is the
        example as an array of frames that concatenate into a standard Zstandard stream.
        """
        is_ineligible = (F.size("framed.frames") == 0) | F.col("framed.has_sentinel")
        example_cols = self._example(
            F.col("framed"), lambda codec, framed: framed, is_ineligible
        )
        return framed_df.withColumns(example_cols).drop("framed")

    def examples(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run `store` and `transform` in one UDF, so each task needs one Python worker, not two."""
        content = text_or_empty(text_col)
        is_ineligible = (content == "") | self._has_sentinel(content)
        pack = partial(FrameCodec.pack, frame_bytes=self.frame_bytes)
        return docs.withColumns(
            self._example(content.cast("binary"), pack, is_ineligible)
        ).drop(text_col)

    def texts(self) -> Column:
        """Decode the result of `transform` into a struct of the `output` and `restored` texts."""
        return self._read_back(lambda chunks: b"".join(chunks))

    def digests(self) -> Column:
        """Like `texts`, but return SHA-256 hex digests without holding either text in memory."""

        def sha256(chunks: Iterable[bytes]) -> bytes:
            digest = hashlib.sha256()
            for chunk in chunks:
                digest.update(chunk)
            return digest.hexdigest().encode()

        return self._read_back(sha256)

    def _example(
        self, source: Column, to_frames: Callable, is_ineligible: Column
    ) -> dict[str, Column]:
        """Build the example columns. `to_frames(codec, value)` converts `source` to frames."""
        first_split_rand, second_split_rand, fim_rand, spm_rand = self._draws()
        is_plain = is_ineligible | (fim_rand % 100 >= self.fim_percent)
        form = (
            F.when(is_plain, PLAIN)
            .when(spm_rand % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        sentinels, part_orders = self._marks, PART_ORDERS

        def build_example(
            codec: FrameCodec, value: dict | bytes, form: str, *split_rands: int
        ) -> tuple:
            framed = to_frames(codec, value)
            n_lines = max(framed["lines"], default=0)
            if form not in part_orders:
                return n_lines, form, None, None, framed["frames"]
            split_points = sorted(rand % (n_lines + 1) for rand in split_rands)
            parts, (prefix_end, middle_end) = codec.cut(framed, split_points)
            delimited_parts = (
                [codec.compress(sentinels[part]), *parts[part]]
                for part in part_orders[form]
            )
            output = [frame for part in delimited_parts for frame in part]
            return n_lines, form, prefix_end, middle_end - prefix_end, output

        example_udf = self._per_row(
            "n_lines long, form string, prefix_chars long, middle_chars long, output array<binary>",
            build_example,
        )
        example = example_udf(source, form, first_split_rand, second_split_rand)
        return {name: example[name] for name in example_udf.returnType.names}

    def _has_sentinel(self, content: Column) -> Column:
        return F.greatest(*(content.contains(sentinel) for sentinel in self.sentinels))

    def _read_back(self, consume: Callable[[Iterable[bytes]], bytes]) -> Column:
        """Decode the output and restore the original using only its format and sentinels."""
        sentinels, part_orders = self._marks, PART_ORDERS

        def stream_original(
            codec: FrameCodec, frames: list[bytes], order: tuple
        ) -> Iterator[bytes]:
            ranges = codec.ranges_after(frames, [sentinels[part] for part in order])
            for _, (start, end) in sorted(zip(order, ranges)):
                yield from codec.stream_range(frames, start, end)

        def decode_example(
            codec: FrameCodec, frames: list[bytes], form: str
        ) -> tuple[bytes, bytes]:
            output = consume(codec.stream(frames))
            if form not in part_orders:
                return output, output
            return output, consume(stream_original(codec, frames, part_orders[form]))

        decode_udf = self._per_row("output binary, restored binary", decode_example)
        return decode_udf("output", "form").cast(
            "struct<output: string, restored: string>"
        )

    @property
    def _marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]

    def _draws(self) -> list[Column]:
        """Derive four deterministic pseudorandom unsigned 32-bit integers per document."""
        hash_input = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        hex_chunks = (
            F.substring(F.sha2(hash_input, 256), start, 8) for start in (1, 9, 17, 25)
        )
        return [F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]

    def _per_row(self, columns: str, row_fn: Callable) -> Callable[..., Column]:
        """Build an Arrow UDF that calls `row_fn` with a codec and the values of each row."""
        level = self.level
        arrow_type = to_arrow_type(DataType.fromDDL(columns))

        def process_batch(*arrays: pa.Array) -> pa.Array:
            codec = FrameCodec(level)
            rows = ([value.as_py() for value in row] for row in zip(*arrays))
            return pa.array([row_fn(codec, *row) for row in rows], arrow_type)

        return F.arrow_udf(process_batch, columns)
