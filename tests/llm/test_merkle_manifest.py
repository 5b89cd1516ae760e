"""Proofs of the manifest against a hash tree that is built in memory."""

from __future__ import annotations

import hashlib

import pytest

from reelscan.llm import merkle_manifest
from reelscan.llm.merkle_manifest import dataset_manifest, verify_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, received string, proof string, tree int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every leaf's digests before and after it, level by level."""
    above = [[] for _ in digests]
    members = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    above[leaf].append(("".join(digests[run.start : i]), "".join(digests[i + 1 : run.stop])))
        digests, members = [sha(*digests[r.start : r.stop]) for r in runs], [sum((members[i] for i in r), []) for r in runs]
    return digests[0], above


def expected(rows: list[tuple]) -> dict[int, tuple]:
    by_lang: dict = {}
    for doc_id, text, lang, source, n_chars, received, *_ in sorted(rows):
        by_lang.setdefault(lang, []).append((doc_id, leaf_of(doc_id, source, lang, n_chars, text), leaf_of(doc_id, source, lang, n_chars, received)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf for _, leaf, _ in by_lang[lang]]) for lang in langs}
    root, tops = climb([trees[lang][0] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops, strict=True):
        for (doc_id, leaf, folded), above in zip(by_lang[lang], trees[lang][1], strict=True):
            proof = [*above, *top]
            for before, after in proof:
                folded = sha(before, folded, after)
            out[doc_id] = (leaf, trees[lang][0], root, sha(*(a + b for a, b in proof)), folded, folded == root)
    return out


def documents(sizes: dict) -> list[tuple]:
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = []
    for i, lang in enumerate(langs):
        doc_id, text = (i * 7919) % 10007, None if i % 11 == 0 else "Ünï " * (i % 5)
        rows.append((doc_id, text, lang, None if i % 3 else "s", i % 4 or None, text if i % 5 else "changed", "x", 1))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {None: 65, "": 3, "de": 1, "en": 520}, {f"l{i}": i for i in range(1, 12)}, {"é": 5, "z": 4097}],
)
def test_proofs_equal_those_of_a_tree_in_memory(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "NODES_PER_KEY", 16)
    rows = documents(sizes)
    got = {r.doc_id: tuple(r)[1:] for r in verify_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected(rows)
    assert got == want and {w[5] for w in want.values()} <= {True, False}


def test_repeated_and_null_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", None, 1)] * 3 + [(None, None, None, None, None)] * 2
    got = dataset_manifest(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 2


def test_empty_table(spark):
    assert verify_copies(spark.createDataFrame([], SCHEMA)).count() == 0
