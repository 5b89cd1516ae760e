"""Finding secrets in texts: known forms, and key material confirmed by its structure.

Besides assignments, access key ids and long hex strings, whatever may start a
key or token in base64 or hex is decoded and reported only if it parses: as a
DER private key whose nested lengths add up, as an OpenSSH private key, or as a
signed token whose header names an algorithm. A key's own lengths say where it
ends, so that paths and punctuation around it don't matter. Texts with escapes,
as in JSON strings and URLs, are searched a second time with these resolved.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm.redaction import SPANS, Span, count_kind, digest_of, listed, redact
from reelscan.llm.tables import keyed_texts
from reelscan.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
_ORDER = {kind: i for i, kind in enumerate((*BASE_KINDS, "key", "token"))}

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# In the query of a URL, the blanks of the armour lines may be plus signs.
_PEM = re.compile(r"-----BEGIN[ +]([A-Z +]*)PRIVATE[ +]KEY-----([A-Za-z0-9+/=\s]+)-----END[ +]\1PRIVATE[ +]KEY-----")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=([A-Za-z0-9_-]{15,}+)\.([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++={0,2})")
_TOKEN_END = re.compile(r"[A-Za-z0-9_-]+={0,2}")
# A JSON header starts with a brace, or with white space before it.
_HEADER = re.compile(r"(?<![A-Za-z0-9])(?:e[wy]|[CDI])[A-Za-z0-9_-]{13,}")
_ESCAPE = re.compile(r"\\+(?:u00([0-9A-Fa-f]{2})|([bfnrt/]))|%([0-9A-Fa-f]{2})")

_OPENSSH = b"openssh-key-v1\0"
# Where a DER sequence or an OpenSSH key may start, and the characters it goes on with.
_BASE64_START, _BASE64 = re.compile(r"M(?=[A-P][A-Za-z0-9+/_-]{38})|b(?=3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/_-]{20})"), re.compile(r"[A-Za-z0-9+/_-]+")
_HEX_START, _HEX_ANY = re.compile(r"3(?=0[0-9A-Fa-f]{22})|6(?=(?i:f70656e7373682d6b65792d763100))"), re.compile(r"[0-9A-Fa-f]+")

_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER values that fill ``data`` exactly, or None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
            if not 1 <= width <= 4:
                return None
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in PKCS#1, PKCS#8, SEC 1 or OpenSSH form."""
    if data.startswith(_OPENSSH):
        size = int.from_bytes(data[len(_OPENSSH) : len(_OPENSSH) + 4], "big")
        return 0 < size <= 64 and len(data) > len(_OPENSSH) + 4 + size
    if data[:1] != bytes([_SEQUENCE]):
        return False
    outer = _der_parts(data)
    if not outer or len(outer) != 1:
        return False
    inner = _der_parts(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:1] != [_INTEGER] or len(tags) < 2:
        return False
    if tags[1] == _SEQUENCE:
        return tags[2:3] == [_OCTETS] and bool(_der_parts(inner[1][1]))
    if tags[1] == _OCTETS:
        return inner[0][1] == b"\1" and len(inner[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {_INTEGER}


def _decoded(text: str) -> bytes:
    body = re.sub(r"\s", "", text).rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return b""


def _der_size(head: bytes) -> int:
    """Bytes of the DER sequence that starts with ``head``, or 0 if it doesn't begin with an integer."""
    width = head[1] & 0x7F if head[1] >= 0x80 else 0
    if width > 4 or head[2 + width] != _INTEGER:
        return 0
    return 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1])


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH key at the start of ``data``, all of them if it is cut off."""
    at = len(_OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    public, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    while public >= 0 and at < len(data):  # the public keys, then the private part
        public, at = public - 1, at + 4 + int.from_bytes(data[at : at + 4], "big")
    return min(at, len(data))


def _encoded_keys(text: str, starts: re.Pattern, run: re.Pattern, bits: int, decode: Callable[[str], bytes]) -> Iterator[Span]:
    """Private keys in an encoding of ``bits`` bits a character."""
    done = 0
    for m in starts.finditer(text):
        at = m.start()
        if at < done:
            continue
        if decode(text[at : at + 24])[:1] == _OPENSSH[:1]:
            whole = run.match(text, at)[0]
            size = _openssh_size(decode(whole[: len(whole) - (len(whole) * bits % 8 >= bits)]))
        else:
            size = _der_size(decode(text[at : at + 24]))
        end = at + -(-size * 8 // bits)
        if size and run.fullmatch(text, at, end) and end <= len(text) and is_private_key(decode(text[at:end])):
            done = end
            while bits == 6 and done < min(end + 2, len(text)) and text[done] == "=":
                done += 1
            yield "key", at, done


def _json_object(encoded: str) -> dict | None:
    try:
        value = json.loads(_decoded(encoded))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _signed_tokens(text: str) -> Iterator[Span]:
    """header.payload.signature with a JSON header that names an algorithm, and a JSON payload.

    Other characters may stand before the header, up to a hyphen or underscore.
    """
    for m in _TOKEN.finditer(text):
        if _json_object(m[2]) is None:
            continue
        at = m.start()
        while start := _HEADER.search(text, at, m.end(1)):
            if isinstance((_json_object(text[start.start() : m.end(1)]) or {}).get("alg"), str):
                yield "token", start.start(), _TOKEN_END.match(text, m.end(2) + 1).end()
                break
            at = start.start() + 1


def _find_structured(text: str) -> Iterator[Span]:
    """Keys and tokens that are confirmed by their structure."""
    if "-----BEGIN" in text:
        yield from (("key", *m.span()) for m in _PEM.finditer(text) if is_private_key(_decoded(m[2])))
    yield from _encoded_keys(text, _BASE64_START, _BASE64, 6, _decoded)
    yield from _encoded_keys(text, _HEX_START, _HEX_ANY, 4, bytes.fromhex)
    yield from _signed_tokens(text)


def _find_escaped(text: str) -> Iterator[Span]:
    """Keys and tokens that appear once the escapes of JSON strings and URLs are resolved."""
    parts, ends, skipped, at, size = [], [0], [0], 0, 0
    for m in _ESCAPE.finditer(text):
        code = m[1] or m[3]
        parts += [text[at : m.start()], chr(int(code, 16)) if code else "/" if m[2] == "/" else "\n"]
        size, at = size + m.start() - at + 1, m.end()
        ends.append(size)
        skipped.append(at - size)
    if parts:
        for kind, *edges in _find_structured("".join([*parts, text[at:]])):
            start, end = (e + skipped[bisect_right(ends, e) - 1] for e in edges)
            yield kind, start, end


def find_secrets(text: str) -> list[Span]:
    """(kind, start, end) of every secret in code points, by start, then by kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += {*_find_structured(text), *_find_escaped(text)}
    return sorted(found, key=lambda s: (s[1], _ORDER[s[0]], s[2]))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row: the kind, start and end of each secret in its text; a null text has none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return keyed_texts(documents).select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents, all columns and rows kept, with each secret in ``text`` replaced by its kind in brackets."""
    keyed_texts(documents)
    at = documents.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, find_secrets(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(scan, documents.schema)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each basic form it holds, a digest of their places, and all spans found."""
    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        digest_of(BASE_KINDS).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
