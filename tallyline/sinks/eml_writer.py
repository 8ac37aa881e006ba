"""Write a draft email and its attachments as a MIME file. Runs on executors."""

import base64
import hashlib
import mimetypes
import re
from collections.abc import Iterator
from contextlib import contextmanager
from email.message import MIMEPart
from email.policy import SMTP

import pyarrow as pa

from tallyline.sinks.file_tasks import BatchWriter, open_location

_ADDRESS_COLUMNS = {
    "From": "sender",
    "To": "to_list",
    "Cc": "cc_list",
    "Bcc": "bcc_list",
}
_LINE_BREAK = re.compile(r"\r\n|[\n\r\v\f\x1c-\x1e\x85\u2028\u2029]")
_PLAIN_SUBJECT_PATTERN = re.compile(r"(?!.*=\?)[!-~][ -~]{0,900}")
_CHARACTERS_PER_ENCODED_WORD = 10
# All content is base64-encoded, so it can never contain this boundary.
_BOUNDARY = "=_part"


@contextmanager
def encode_eml(stream: pa.NativeFile, first: pa.RecordBatch) -> Iterator[BatchWriter]:
    """Write one message, marked as unsent so that email clients open it as a draft.

    Each input row is an attachment. Attachments are loaded one at a time from `file_bytes`, or
    from `file_path` if that is null. A mismatch with the `seal` checksum fails the message.
    """
    draft = first.slice(0, 1).drop_columns("file_bytes").to_pylist()[0]
    stream.write(
        "".join(
            f"{name}: {value}\r\n" for name, value in _build_headers(draft)
        ).encode()
    )
    _write_mime_part(
        stream, draft["html_body"].encode(), "text/html", params={"charset": "utf-8"}
    )

    def write_attachments(batch: pa.RecordBatch) -> None:
        paths = batch["file_path"].to_pylist()
        checksums = batch["seal"].to_pylist()
        for path, checksum, content in zip(paths, checksums, batch["file_bytes"]):
            name = _replace_line_breaks(path.rpartition("/")[2])
            mime_type = mimetypes.guess_type(name)[0] or "application/octet-stream"
            data = content.as_py() if content.is_valid else _read(path)
            if checksum and checksum != hashlib.sha256(data).hexdigest():
                raise ValueError(f"{name} was altered after it had been written")
            _write_mime_part(stream, data, mime_type, filename=name)

    yield write_attachments
    stream.write(f"\r\n--{_BOUNDARY}--\r\n".encode())


def _build_headers(draft: dict) -> Iterator[tuple[str, str]]:
    """Yield the message headers. Addresses stay in UTF-8 (RFC 6532) and are not validated."""
    yield "X-Unsent", "1"
    for header, column in _ADDRESS_COLUMNS.items():
        if draft[column]:
            yield header, _replace_line_breaks(draft[column]).replace("; ", ",\r\n ")
    yield "Subject", _encode_subject(_replace_line_breaks(draft["subject"]))
    yield "MIME-Version", "1.0"
    yield "Content-Type", f'multipart/mixed; boundary="{_BOUNDARY}"'


def _encode_subject(text: str) -> str:
    """Return the subject unchanged if it is header-safe, otherwise as RFC 2047 encoded words."""
    if _PLAIN_SUBJECT_PATTERN.fullmatch(text):
        return text
    chunks = re.findall(f".{{1,{_CHARACTERS_PER_ENCODED_WORD}}}", text)
    return "\r\n ".join(
        f"=?utf-8?b?{base64.b64encode(c.encode()).decode()}?=" for c in chunks
    )


def _replace_line_breaks(text: str) -> str:
    return _LINE_BREAK.sub(" ", text)


def _write_mime_part(
    stream: pa.NativeFile, data: bytes, kind: str, **content_options
) -> None:
    part = MIMEPart(SMTP)
    part.set_content(data, *kind.split("/"), **content_options)
    stream.write(f"\r\n--{_BOUNDARY}\r\n".encode() + part.as_bytes())


def _read(uri: str) -> bytes:
    filesystem, path = open_location(uri)
    with filesystem.open_input_file(path) as attachment:
        return attachment.read()
