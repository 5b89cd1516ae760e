"""Image clean-up: the plan equals a one-by-one decision in rank order."""

from __future__ import annotations

import pytest

from reelscan.functions.png import PngError, decode_png
from reelscan.plans import fingerprints

from .conftest import data_root
from .oracles import image_file_hashes, table


def _one_by_one(root: str) -> dict[str, tuple]:
    hashes, files = image_file_hashes(root), {}
    for r in table(root, "image_files").itertuples():
        try:
            width, height, _, _ = decode_png(r.content)
        except PngError:
            continue
        files[r.path] = (-width * height, -r.length, r.path)
    kept, plan = [], {}
    for path in sorted(files, key=files.get):
        bits = [((int(hashes[path], 16) ^ int(hashes[k], 16)).bit_count(), files[k], k) for k in kept]
        near = min((b for b in bits if b[0] <= 15), default=None)
        if near is None:
            kept.append(path)
        plan[path] = (near is None, near[2] if near else path, near[0] if near else 0, -files[path][1])
    return plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_cleanup_plan(spark, scale):
    rows = fingerprints.image_cleanup_plan(spark, data_root(scale)).collect()
    got = {r.path: (r.keep, r.kept_path, r.distance, r.length) for r in rows}
    assert len(got) == len(rows)
    assert got == _one_by_one(data_root(scale))
    assert {keep for keep, *_ in got.values()} == {True, False}
