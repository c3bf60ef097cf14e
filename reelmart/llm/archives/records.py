"""Response, revisit and warcinfo records in WARC 1.1 format."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple

PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """One capture of a page. A revisit omits the ``payload`` but keeps its size and hex SHA-1."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None

    def serialized(self, date: str) -> bytes:
        """Serialize to a WARC record whose content block holds HTTP headers and any payload."""
        block = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n%b" % (self.payload_bytes, self.payload or b"")
        )
        digest = base64.b32encode(bytes.fromhex(self.payload_digest)).decode()
        fields = {
            "WARC-Target-URI": _sanitize_uri(self.url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": self.page_id,
        }
        if self.record_type == "revisit":
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To-Target-URI": _sanitize_uri(self.refers_to_url),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": self.refers_to,
            }
        fields["Content-Type"] = "application/http; msgtype=response"
        return _serialize_record(self.record_type, date, fields, block)

    @classmethod
    def parsed(cls, content: bytes) -> "Record":
        """Parse a WARC record. Raise ``ValueError`` if a response payload fails its digest check."""
        warc_header, _, body = content.partition(_HEADER_TERMINATOR)
        fields = _fields(warc_header)
        http_header, _, payload = body[: int(fields["Content-Length"])].partition(
            _HEADER_TERMINATOR
        )
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        is_response = fields["WARC-Type"] == "response"
        if is_response and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        page_id, refers_to = (
            fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        return cls(
            page_id and int(page_id),
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            (
                len(payload)
                if is_response
                else int(_fields(http_header)["Content-Length"])
            ),
            digest.hex(),
            refers_to and int(refers_to),
            fields.get("WARC-Refers-To-Target-URI"),
            payload if is_response else None,
        )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a file and describes its contents to other readers."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: reelmart\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record("warcinfo", date, fields, block)


def _serialize_record(
    record_type: str, date: str, extra_fields: dict[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        **extra_fields,
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _HEADER_TERMINATOR.join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""]
    )


def _sanitize_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS_RE.sub("%20", url or PLACEHOLDER_URL)


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
