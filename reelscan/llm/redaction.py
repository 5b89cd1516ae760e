"""Spans found in texts: how they are reported, and how they are replaced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"

Span = tuple[str, int, int]


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; spans that overlap become one, named after the first."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest_of(kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the listed spans of the given kinds."""
    return F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256)
