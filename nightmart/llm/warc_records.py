"""Encode and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member to allow byte-range reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from dataclasses import dataclass
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


@dataclass(frozen=True)
class Capture:
    """A captured page. ``digest`` is the hex-encoded SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.target} {self.digest}').urn}>"

    @property
    def target(self) -> str:
        """The URL escaped for safe use in a header, or a URN if the URL is missing."""
        if self.url:
            return quote(self.url, safe=string.punctuation)
        return f"urn:page:{self.digest if self.page_id is None else self.page_id}"


@dataclass(frozen=True)
class Record:
    page_id: int | None
    record_type: str
    refers_to: int | None
    payload: bytes


def write_record(
    page: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a response record containing ``payload``, or a revisit of ``original`` with only the HTTP header."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page.digest)),
        "WARC-Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def read_record(member: bytes) -> Record:
    """Parse one gzip member. Raise ``ValueError`` if a response's payload does not match its digest."""
    header, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    page_id = int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
    if fields["WARC-Type"] == "revisit":
        return Record(
            page_id, "revisit", int(fields["WARC-Refers-To-Page-ID"]), payload
        )
    if _format_digest(hashlib.sha1(payload).digest()) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return Record(page_id, fields["WARC-Type"], None, payload)


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()
