"""Executor-side functions that stream sorted rows into one file per owner and part."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import compute, csv, fs, parquet

FILE_KEY = ["_owner_code", "_file_no", "_file_name"]

# This column holds the manifest entry on the last row of each file and is null on all other rows.
WRITTEN_FILE = "written_file"
MANIFEST_ENTRY = pa.struct(
    {
        "owner_code": pa.string(),
        "file_no": pa.int32(),
        "file_name": pa.string(),
        "file_path": pa.string(),
        "data_rows": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "error": pa.string(),
    }
)

_MAX_STEM_BYTES = 200
_MIN_BATCH_ROWS = 5_000

BatchWriter = Callable[[pa.RecordBatch], None]
# Takes an output stream and the file's first batch; the context manager yields a batch writer.
Encoder = Callable[[pa.NativeFile, pa.RecordBatch], AbstractContextManager[BatchWriter]]


@contextmanager
def encode_parquet(
    stream: pa.NativeFile, first: pa.RecordBatch
) -> Iterator[BatchWriter]:
    """Write a file's batches as Parquet."""
    with parquet.ParquetWriter(stream, first.schema) as writer:
        yield writer.write_batch


@contextmanager
def encode_csv(stream: pa.NativeFile, first: pa.RecordBatch) -> Iterator[BatchWriter]:
    """Write a file's batches as UTF-8 CSV with a header line."""
    with csv.CSVWriter(stream, first.schema) as writer:
        yield writer.write_batch


def under_headers(batch: pa.RecordBatch, headers: Mapping[str, str]) -> pa.RecordBatch:
    """Select the columns in `headers` and rename each to its header."""
    return batch.select(list(headers)).rename_columns(list(headers.values()))


def stored_name(file_name: str, owner_code: str, extension: str) -> str:
    """Sanitize a file name to prevent path traversal and collisions between owners.

    Path separators and other unsafe characters are percent-encoded, as are underscores in the
    owner code, which would be mistaken for its delimiter. Parquet files are machine-read and not
    every JVM can list non-ASCII names, so their names are ASCII-only. Names that are too long are
    truncated and given a hash suffix.
    """
    unsafe_chars = re.compile(
        r"[^\w .,()&'+-]", re.ASCII if extension == "parquet" else re.UNICODE
    )

    def percent_encode(text: str) -> str:
        return unsafe_chars.sub(
            lambda match: "%" + match[0].encode().hex("%").upper(), text
        )

    prefix, has_code, suffix = file_name.removesuffix(".xlsx").partition(
        f"_{owner_code}_"
    )
    code = f"_{percent_encode(owner_code).replace('_', '%5F')}_" if has_code else ""
    stem = (percent_encode(prefix) + code + percent_encode(suffix)).encode()
    if len(stem) > _MAX_STEM_BYTES:
        stem = (
            stem[:_MAX_STEM_BYTES]
            + b"~"
            + hashlib.sha256(stem).hexdigest()[:32].encode()
        )
    return f"{stem.decode(errors='ignore')}.{extension}"


def write_files(
    batches: Iterable[pa.RecordBatch],
    passed: list[str],
    folder_uri: str,
    extension: str,
    encode: Encoder,
    render: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> Iterator[pa.RecordBatch]:
    """Write rows sorted by `FILE_KEY`, and yield their `passed` columns plus `WRITTEN_FILE`.

    `render` prepares whole batches for `encode` before they are split by file. If a file fails,
    its manifest entry records the `error` and its rows are still passed through.
    """
    filesystem, folder = open_location(folder_uri)

    def write_file(
        key: tuple[str, int, str], chunks: Iterator[tuple]
    ) -> Iterator[tuple]:
        owner_code, _, file_name = key
        name = stored_name(file_name, owner_code, extension)
        pending_rows, content = next(chunks)
        row_count = pending_rows.num_rows
        try:
            with _atomic_write(filesystem, folder, name) as stream, encode(
                stream, content
            ) as write:
                write(content)
                for rows, content in chunks:
                    yield pending_rows, None
                    pending_rows, row_count = rows, row_count + rows.num_rows
                    write(content)
            entry = (
                *key,
                f"{folder_uri}/{name}",
                row_count,
                *_compute_size_and_checksum(filesystem, f"{folder}/{name}"),
                None,
            )
        except (OSError, ValueError) as error:
            entry = (*key, None, None, None, None, f"{type(error).__name__}: {error}")
            for rows, _ in chunks:
                yield pending_rows, None
                pending_rows = rows
        yield pending_rows, entry

    by_file = groupby(
        _split_by_file(batches, render), lambda chunk: _get_file_key(chunk[0])
    )
    return _attach_manifest_entries(
        (chunk for group in by_file for chunk in write_file(*group)), passed
    )


def _attach_manifest_entries(
    chunks: Iterator[tuple], passed: list[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate chunks into batches, adding each chunk's manifest entry to its last row."""
    while True:
        buffered, entries = [], []
        for rows, entry in chunks:
            buffered.append(rows.select(passed))
            entries += [None] * (rows.num_rows - 1) + [entry]
            if len(entries) >= _MIN_BATCH_ROWS:
                break
        if not buffered:
            return
        combined = pa.concat_batches(buffered)
        yield combined.append_column(WRITTEN_FILE, pa.array(entries, MANIFEST_ENTRY))


@contextmanager
def _atomic_write(
    files: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so no retry or crash exposes a partial file."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    try:
        with files.open_output_stream(temp_path, buffer_size=2**16) as stream:
            yield stream
        files.move(temp_path, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            files.delete_file(temp_path)
        raise


def _compute_size_and_checksum(files: fs.FileSystem, path: str) -> tuple[int, str]:
    """Read a file back from storage and return its size and SHA-256 checksum."""
    digest = hashlib.sha256()
    with files.open_input_file(path) as input_file:
        while chunk := input_file.read(2**20):
            digest.update(chunk)
        return input_file.size(), digest.hexdigest()


def _get_file_key(rows: pa.RecordBatch) -> tuple:
    return tuple(rows[column][0].as_py() for column in FILE_KEY)


def _split_by_file(
    batches: Iterable[pa.RecordBatch], render: Callable
) -> Iterator[tuple]:
    """Yield (rows, rendered content) pairs, splitting batches wherever `FILE_KEY` changes."""
    try:
        for batch in filter(len, batches):
            changed = [
                compute.not_equal(batch[name][1:], batch[name][:-1])
                for name in FILE_KEY
            ]
            boundaries, content = np.flatnonzero(np.any(changed, axis=0)) + 1, render(
                batch
            )
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch[start:end], content[start:end]
    except (OSError, ValueError) as error:
        # Input errors are not specific to one owner, so fail the task and let Spark retry it.
        raise RuntimeError("the task's rows could not be read") from error


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
