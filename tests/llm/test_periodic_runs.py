"""Periodic runs against a comparison of all words at every distance."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from reelscan.llm import periodic_runs
from reelscan.llm.periodic_runs import SquareCatchers, collapse_runs, run_report


def brute_force(words: list, exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, exponent * period):
                smallest.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in smallest.items())


def repetitive(rng: random.Random) -> list[int]:
    """Made-up word numbers: repeated units, cut short, between random words."""
    words, kinds = [], rng.choice([1, 2, 3, 5])
    while len(words) < rng.randint(0, 120):
        unit = [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
        words += unit * rng.choice([1, 1, 3, 4, 5, 7])
        del words[len(words) - rng.randint(0, 2) :]
    return words


def test_runs_match_brute_force_however_words_are_appended():
    rng = random.Random(5)
    for _ in range(400):
        words = repetitive(rng)
        for piece in (1, 7, 200):
            catchers = SquareCatchers()
            for first in range(0, len(words), piece):
                catchers.append(np.array(words[first : first + piece]))
            runs = sorted((start, end - start, period) for (start, period), end in catchers.runs.items() if end - start >= max(6, 4 * period))
            assert runs == brute_force(words)


def test_long_texts_are_searched_as_a_whole(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PIECE", 5000)
    unit = [b"w%d" % i for i in range(9000)]
    assert periodic_runs.periodic_runs([b"x", *unit * 5, b"y"]) == [(1, 45000, 9000)]
    assert periodic_runs.periodic_runs([b"same"] * 100_000) == [(0, 100_000, 1)]


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "so\tit goes on on on on on on on and", 5), (2, "a b " * 4 + "a", 5), (2, "a b " * 4 + "a", 5), (3, None, 5), (None, " \n ", 5), (4, "one  two", 5)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert sorted(((r.doc_id or 0), r.n_words, r.collapsed, [tuple(run) for run in r.runs]) for r in got) == [
        (0, 0, "", []),
        (1, 11, "so it goes on and", [(3, 7, 1)]),
        (2, 9, "a b", [(0, 9, 2)]),
        (2, 9, "a b", [(0, 9, 2)]),
        (3, 0, "", []),
        (4, 2, "one two", []),
    ]


def test_report_names_the_longest_run(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    text = "x x x x x x " + "a b c " * 5
    rows = run_report(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0]) == (1, 2, 6, 15, 3, 5000, sha("0,6,1\n6,15,3\n"), sha("x a b c"))
    assert tuple(rows[1]) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
