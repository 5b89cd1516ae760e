"""Folders of image files read through Spark's image source come back as the same BGR rows."""

from __future__ import annotations

import os

import numpy as np

from reelscan.functions.png import encode_png_bgr, to_bgr
from reelscan.sources.images import read_image_folder


def _write_with_jvm(spark, path: str, rgba: np.ndarray, fmt: str) -> None:
    """Write an image with the JVM's ImageIO, as another program would have stored it."""
    jvm = spark.sparkContext._jvm
    h, w, c = rgba.shape
    kind = jvm.java.awt.image.BufferedImage.TYPE_INT_ARGB if c == 4 else jvm.java.awt.image.BufferedImage.TYPE_INT_RGB
    img = jvm.java.awt.image.BufferedImage(w, h, kind)
    for y in range(h):
        for x in range(w):
            r, g, b = (int(v) for v in rgba[y, x, :3])
            a = int(rgba[y, x, 3]) if c == 4 else 255
            argb = (a << 24) | (r << 16) | (g << 8) | b
            img.setRGB(x, y, argb - (1 << 32) if argb >= 1 << 31 else argb)
    assert jvm.javax.imageio.ImageIO.write(img, fmt, jvm.java.io.File(path))


def test_folder_of_png_jpeg_and_junk(spark, scratch_dir):
    rng = np.random.default_rng(4)
    folder = os.path.join(scratch_dir, "images")
    os.makedirs(os.path.join(folder, "nested dir"))
    rgb = rng.integers(0, 256, size=(7, 11, 3), dtype=np.uint8)
    bgr = np.ascontiguousarray(rgb[:, :, ::-1])
    with open(os.path.join(folder, "nested dir", "a.PNG"), "wb") as f:
        f.write(encode_png_bgr(bgr.tobytes(), 11, 7))
    rgba = np.concatenate([rng.integers(0, 256, size=(5, 6, 3)), rng.integers(0, 256, size=(5, 6, 1))], axis=2).astype(
        np.uint8
    )
    _write_with_jvm(spark, os.path.join(folder, "b.png"), rgba, "png")
    solid = np.zeros((16, 16, 3), dtype=np.uint8)
    solid[:, :] = (200, 120, 40)
    _write_with_jvm(spark, os.path.join(folder, "c.jpg"), solid, "jpg")
    # A text file named like an image, as listed storage often holds.
    with open(os.path.join(folder, "notes.png"), "w") as f:
        f.write("not an image\n")

    for alpha in ("drop", "black"):
        rows = {os.path.basename(r.path): r for r in read_image_folder(spark, folder, alpha=alpha).collect()}
        assert sorted(rows) == ["a.PNG", "b.png", "c.jpg"]
        a = rows["a.PNG"]
        assert (a.width, a.height, a.channels) == (11, 7, 3) and bytes(a.data) == bgr.tobytes()
        b = rows["b.png"]
        assert (b.width, b.height, b.channels) == (6, 5, 4)
        assert bytes(b.data) == to_bgr(rgba, alpha).tobytes()
        c = rows["c.jpg"]
        got = np.frombuffer(bytes(c.data), dtype=np.uint8).reshape(16, 16, 3).astype(int)
        assert (c.width, c.height, c.channels) == (16, 16, 3)
        assert np.abs(got - np.array([40, 120, 200])).max() <= 4
