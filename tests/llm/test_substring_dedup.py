"""Removing repeated substrings against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelscan.llm.substring_dedup import remove_repeated_substrings, substring_dedup_digest


def brute_force(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs, i = [], 0
        while i < len(d):
            j = i
            while j < len(d) and gone[j] == gone[i]:
                j += 1
            if gone[i]:
                runs.append((i, j))
            i = j
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), runs))
    return out


def corpus(seed: int) -> list[str | None]:
    """Made-up texts: copies with edits, shared passages, runs of one letter, non-ASCII, empty and null texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(12)) for _ in range(3)]
    base = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(12)]
    texts: list[str | None] = [None, "", "a" * 300, "b" * 90 + "a" * 100, base[0], base[0]]
    for text in base:
        texts.append(text)
        edited = list(text)
        for _ in range(3):
            if edited:
                edited[rng.randrange(len(edited))] = "Z"
        texts.append("".join(edited))
        texts.append(word() + " " + rng.choice(passages) + " " + word())
    return texts


@pytest.mark.parametrize("sorted_together", [4096, 1])
def test_matches_brute_force(spark, sorted_together):
    texts = corpus(5)
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = remove_repeated_substrings(documents, 40, 16, sorted_together).collect()
    want = brute_force(texts, 40)
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.kept), [(s.start, s.end) for s in r.removed]) == want[r.doc_id]


def test_repeated_and_null_ids(spark):
    long = "".join(chr(97 + i % 23) for i in range(60))
    rows = [(1, long), (1, long), (1, "other text"), (None, "xy" + long), (None, None)]
    got = remove_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string"), 40, 16).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b""), (0, b"xy"), (1, b""), (1, b""), (1, b"other text")]


def test_empty_table(spark):
    assert remove_repeated_substrings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digest_covers_every_document(spark, small_root):
    got = substring_dedup_digest(spark, small_root).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    want = dict(zip(texts, brute_force(list(texts.values()), 200), strict=True))
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        kept, runs = want[r.doc_id]
        assert (r.n_bytes - r.n_removed, r.n_spans) == (len(kept), len(runs))
