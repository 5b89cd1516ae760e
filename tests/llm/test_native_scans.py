"""Licences, benchmark leaks and source mixing, against plain Python on the same rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelscan.llm import decontamination, license_scan, mixing
from reelscan.llm.license_texts import WHOLE_TEXTS


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licenses(spark, small_root):
    notice = next(iter(license_scan.NOTICES)).split()
    changed = " ".join([*notice[:6], "now", *notice[6:12], "each", *notice[13:]])
    rows = [(1, "MIT License, mit-license; the General  Public License"), (2, None), (3, ""), (4, changed), (5, "İmit licenſe MIT Licenses"), (None, "Apache LICENSE")]
    rows += [(1, "mit license"), (6, "..."), (7, "mit license " * 2000)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, words int")
    got = {(r.doc_id, r.n_words): (r.places[:3], r.labels, r.score) for r in license_scan.scan_licenses(documents).collect()}
    assert len(got) == len(rows)
    assert got[1, 8] == ([0, 2, 5], ["gpl", "mit"], 1.0)
    assert got[2, 0] == got[3, 0] == got[6, 0] == ([], [], 0.0)
    assert got[4, len(notice) + 1][1] == ["mit"] and 0.7 <= got[4, len(notice) + 1][2] < 1
    assert got[5, 4] == ([], [], 0.0)
    assert got[None, 2] == ([0], ["apache"], 1.0)
    assert got[7, 4000][0] == [0, 2, 4]

    texts = {r.doc_id: words_of(r.text) for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    report = license_scan.license_report(spark, small_root).collect()
    assert {r.doc_id for r in report} == set(texts)
    for r in report:
        words = texts[r.doc_id]
        places = [(i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_only_the_licence_that_is_quoted(spark):
    notice = {label: text for text, label in license_scan.NOTICES.items()}
    words = notice["bsd"].split()
    scattered = " ".join(f"{a} {b}." for a, b in itertools.pairwise(words))
    whole = {label: text for text, label in WHOLE_TEXTS.items()}
    reworded = whole["mit"].replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "Example Ltd").replace("Permission is hereby granted", "We grant permission")
    texts = {
        "gpl": f"This program is free software: {notice['gpl']} as published",
        "gpl,lgpl": notice["lgpl"],
        "agpl,gpl": notice["agpl"],
        "": scattered,
        "mit": reworded,
        "bsd,isc": f"{whole['isc']} {whole['bsd']}",
        "apache,mpl": f"{notice['mpl']} or {notice['apache']} " * 3,
    }
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(texts.values())] * 2, "doc_id long, text string")
    got = [(r.doc_id, ",".join(r.labels)) for r in license_scan.scan_licenses(documents).collect()]
    assert sorted(got) == sorted(list(enumerate(texts)) * 2)
    assert license_scan.scan_licenses(documents.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [1_000_000, 40])
def test_leaks_survive_replaced_words(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = {i: [word() for _ in range(n)] for i, n in enumerate((13, 15, 40, 6))}
    rows, leaked = [(0, None), (1, ""), (2, " ".join(word() for _ in range(300)))], set()
    for n in range(60):
        item = rng.randrange(3)
        passage = list(items[item][:13] if n % 2 else items[item])
        for i in rng.sample(range(13), 2):
            passage[i] = "other"
        rows.append((len(rows), " ".join([*(word() for _ in range(n % 7)), *passage, word()]).title()))
        leaked.add((len(rows) - 1, item))
    rows += [(len(rows), " ".join(items[2][:7] + [word()] + items[1][:6])), (len(rows) + 1, " ".join(items[3]))]
    leaked.add((len(rows) - 1, 3))
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] * 2 + [(9, None), (None, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == leaked
    documents = documents.withColumns({"in_doc": F.lit(1), "in_text": F.lit(2)})
    kept = decontamination.drop_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in leaked}
    assert decontamination.drop_leaks(documents, benchmark.limit(0)).count() == len(rows)
    assert decontamination.find_leaks(documents.limit(0), benchmark).count() == 0


def test_short_items_are_found_with_any_accepted_replacement(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    rows, leaked = [], set()
    for n, item in items.items():
        for changed in range(min(n, 3) + 1):
            for places in itertools.combinations(range(n), changed):
                passage = ["other" if i in places else w for i, w in enumerate(item)]
                rows.append((len(rows), " ".join(["some", "words", "before", *passage, "and", "a", "few", "more", "words", "after", "it"])))
                if (n - changed) / n >= decontamination.AGREEING:
                    leaked.add((len(rows) - 1, n, 3))
    rows += [(len(rows), " ".join(items[10][2:])), (len(rows) + 1, " ".join(items[5][:4]))]
    leaked |= {(len(rows) - 2, 10, -2), (len(rows) - 1, 5, 0)}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.start) for r in decontamination.find_leaks(documents, benchmark).collect()} == leaked


def expected_targets(sizes: dict) -> dict:
    """Cap what exceeds its limit and share out the rest anew, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, targets = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}
    while len(targets) < len(sizes):
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        free = {s: w for s, w in weights.items() if s not in targets}
        over = [s for s, w in free.items() if left * w / sum(free.values()) > 2 * sizes[s]]
        if not over:
            return targets | {s: left * w / sum(free.values()) for s, w in free.items()}
        targets |= {s: 2.0 * sizes[s] for s in over}
    return targets


@pytest.fixture()
def many_ranges(spark):
    """Sorted tables in 30 parts, also small ones."""
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_mix_meets_its_targets_in_many_ranges(spark, mid_root, many_ranges):
    test_mix_meets_its_targets(spark, mid_root)


def test_mix_meets_its_targets(spark, mid_root):
    sizes, texts = defaultdict(int), {}
    for r in spark.read.parquet(f"{mid_root}/documents.parquet").collect():
        texts[r.doc_id] = (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
        sizes[r.source] += texts[r.doc_id][1]
    want, taken, longest = expected_targets(sizes), defaultdict(int), defaultdict(int)
    rows = mixing.source_mix(spark, mid_root).collect()
    assert sorted(rows) == sorted(mixing.source_mix(spark, mid_root).collect())
    assert len(rows) == len(texts)
    for r in rows:
        source, size = texts[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and abs(r.target - want[source]) < 1e-6 * want[source]
        assert r.taken in (0, size, 2 * size)
        taken[source] += r.taken
        longest[source] = max(longest[source], size)
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1 for s in sizes)


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", "s", 1), (1, "a b c", "s", 1), (None, "d e", None, 2), (3, None, "t", 3), (4, "", "t", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    assert mixing.mix_documents(documents, mixing.quality_weight()).count() == len(rows)
    mixed = mixing.mixed_copies(documents.withColumn("in_doc_id", F.lit("own")), mixing.quality_weight())
    assert {r.in_doc_id for r in mixed.collect()} == {"own"}
    mixed = mixing.mixed_copies(documents, mixing.quality_weight())
    assert set(mixed.columns) == set(documents.columns)
    assert all(r.copies in (1, 2) and r.text for r in mixed.collect())
    assert mixing.mix_documents(documents.limit(0), mixing.quality_weight()).count() == 0
