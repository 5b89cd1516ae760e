"""Secrets and personal data: spans against plain regular expressions, and what the methods add.

All credentials, keys, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import time

from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscan.llm import personal_data, secret_scan
from reelscan.llm.redaction import redact


def plain_secrets(text):
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24], key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def plain_entities(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    return found


PIECES = ["token", "Secret", "password", "api_key", "apikey", "ſecret", "=", ": ", '"', "'", "abc", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "f", " ", "é", "\n", "@", ".", "a.b", "1", "255", "256", "-", "_", "+4"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=24).map("".join))
def test_base_spans_equal_plain_patterns(text):
    assert [s for s in secret_scan.find_secrets(text) if s[0] in secret_scan.BASE_KINDS] == plain_secrets(text)
    assert [s for s in personal_data.find_entities(text) if s[0] in ("email", "ip")] == plain_entities(text)


def der(tag: int, body: bytes) -> bytes:
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body


def test_keys_and_tokens_are_confirmed_by_structure():
    rsa = der(0x30, b"".join(der(2, bytes([1 + i] * 30)) for i in range(9)))
    text = base64.b64encode(rsa).decode()
    token = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256"}, {"sub": "made-up"}))
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{text[:64]}\n{text[64:]}\n-----END RSA PRIVATE KEY-----"
    kinds = lambda t: {s[0] for s in secret_scan.find_secrets(t)}
    assert kinds(f"x {text} y") == {"key"}
    assert kinds(rsa.hex()) == {"hex", "key"}
    assert "key" in kinds(pem)
    assert kinds(f"bearer {token}.c2lnbmF0dXJl") == {"token"}
    assert kinds("x " + base64.b64encode(rsa[:-1]).decode()) == set()
    assert kinds("word " * 20 + "a" * 500) == {"hex"}


def made_up_secrets() -> dict[str, tuple[str, str]]:
    """Kind and text of keys and a token with a valid structure; none was ever in use."""
    rsa = der(0x30, b"".join(der(2, bytes([251 - i] * 31)) for i in range(9)))
    field = lambda data: len(data).to_bytes(4, "big") + data
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"q" * 137)
    plain = base64.b64encode(rsa).decode()
    token = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in (b'{"alg":"HS256"}', b'{"sub":"made-up"}', b"signature"))
    lines = "\n".join(plain[i : i + 64] for i in range(0, len(plain), 64))
    return {
        "pem": ("key", f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----"),
        "base64": ("key", plain.rstrip("=")),
        "openssh": ("key", base64.b64encode(ssh).decode().rstrip("=")),
        "hex": ("key", rsa.hex().upper()),
        "token": ("token", token),
    }


@pytest.mark.parametrize("form", made_up_secrets())
def test_secrets_are_found_within_other_text(form):
    kind, secret = made_up_secrets()[form]
    inside = {
        f"It is {secret}. Next": secret,
        f"It is {secret}.": secret,
        json.dumps({"a": f"x\n{secret}\n"}): json.dumps(secret)[1:-1],
        json.dumps(json.dumps([f"\t{secret}"])): json.dumps(json.dumps(secret)[1:-1])[1:-1],
        json.dumps([secret]).replace("/", "\\/").replace("+", "\\u002b"): json.dumps(secret)[1:-1].replace("/", "\\/").replace("+", "\\u002b"),
        f"https://host.example/v1/{quote(secret, safe='')}/raw.txt": quote(secret, safe=""),
        f"https://host.example/get?k={quote_plus(secret)}&b=1": quote_plus(secret),
    }
    if form != "pem":
        inside[f"https://host.example/v1/{secret}/raw.txt"] = secret
    for text, written in inside.items():
        assert [text[a:b] for k, a, b in secret_scan.find_secrets(text) if k == kind] == [written], text


def test_cards_and_phones():
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +49 (30) 123-4567 or +1 2"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_entities(text)] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert redact(text, personal_data.find_entities(text)).startswith("card [CARD], not 4111")


def test_words_that_reveal_an_entity(spark):
    names = ["plum", "pear", "fig", "lime", "kiwi"]
    rows = [(i, f"{names[i]} tree says Zaphod writes from zb@mail.example today {names[-1 - i]} moon") for i in range(5)]
    rows += [(10 + i, f"the tree says today from moon writes number {i}") for i in range(60)]
    rows += [(100, None), (101, ""), (None, "a@b.example"), (100, "a@b.example")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    spans = {(r.doc_id, r.text_key): r.spans for r in personal_data.find_personal_data(documents).collect()}
    terms = {dict(rows)[i][s.start : s.end] for (i, _), found in spans.items() for s in found if s.kind == "term"}
    assert terms == {"Zaphod"}
    assert len(spans) == len(rows)
    cleaned = {r.doc_id: r.text for r in personal_data.sanitise_documents(documents).where("doc_id < 100").collect()}
    assert cleaned[0] == "plum tree says [TERM] writes from [EMAIL] today kiwi moon"


@pytest.mark.parametrize("frequent", [1000, 10, 1])
def test_revealing_words_are_found_anywhere_in_the_document(spark, monkeypatch, frequent):
    monkeypatch.setattr(personal_data, "FREQUENT", frequent)
    common = "the tree says today from moon writes again " * 6
    letter = f"Trillian\n{common}mail to tm@mail.example now {common}\nyours, TRILLIAN"
    rows = [(1, letter), (2, f"{common}Marvin {common} +49 30 1234567"), (3, f"+49 (30) 123-4567 {common}, Marvin")]
    rows += [(10 + i, f"{common} mail to nobody now yours") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, dict(rows)[r.doc_id][s.start : s.end]) for r in personal_data.find_personal_data(documents).collect() for s in r.spans if s.kind == "term"]
    assert sorted(found) == [(1, "TRILLIAN"), (1, "Trillian"), (2, "Marvin"), (3, "Marvin")]


def test_rare_words_without_a_tie_to_the_entity_stay(spark):
    # Made-up words that occur once each, in a document with an address at its end.
    rare = [f"qu{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    letter = f"{' '.join(rare)} mail from Slartibart to sl.magrathea@mail.example about magrathea"
    rows = [(1, letter)] + [(10 + i, "mail from nobody to nowhere about nothing") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {letter[s.start : s.end] for r in personal_data.find_personal_data(documents).where("doc_id = 1").collect() for s in r.spans if s.kind == "term"}
    assert {"Slartibart", "magrathea"} <= found and len(found & set(rare)) <= 4


def test_very_long_runs_take_little_time():
    assert personal_data.find_entities("0" * 5000 + ".1.2.3") == [("ip", 0, 5006)]
    started = time.monotonic()
    for text in ("e-" * 500_000, "eyJ-" * 250_000, "0" * 1_000_000, "a@" * 500_000):
        personal_data.find_entities(text)
        secret_scan.find_secrets(text)
    assert time.monotonic() - started < 20


def test_queries_cover_every_document(spark, small_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    digest = lambda spans: hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
    secrets = {r.doc_id: r.base_sha256 for r in secret_scan.secret_spans(spark, small_root).collect()}
    assert secrets == {i: digest(plain_secrets(t)) for i, t in texts.items()}
    entities = {r.doc_id: r.base_sha256 for r in personal_data.personal_data_spans(spark, small_root).collect()}
    assert entities == {i: digest(personal_data.find_entities(t)) for i, t in texts.items()}


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "password=hunter22 ok", "a"), (2, None, None), (2, "", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in secret_scan.redact_secrets(documents).collect()} == {(1, "[ASSIGN] ok", "a"), (2, None, None), (2, "", "b")}
    empty = documents.limit(0)
    assert secret_scan.scan_secrets(empty).count() == personal_data.find_personal_data(empty).count() == 0
