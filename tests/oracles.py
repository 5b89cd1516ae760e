"""Brute-force versions of the search and fingerprint jobs in pandas and NumPy, one image at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from reelscan.functions import pixels as px
from reelscan.functions.png import PngError, decode_png, to_bgr

SLOT = 30_000_000
STRIDE = 1_000_000
N = 3000


def table(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def dense_hist(bgr: np.ndarray) -> np.ndarray:
    flat = bgr.reshape(-1, 3)
    h, s, _ = px.hsv(flat[:, 0], flat[:, 1], flat[:, 2])
    return np.bincount(px.hs_bin(h, s), minlength=N).astype(np.int64)


def probe_pictures(root: str, alpha: str = "drop") -> dict[str, np.ndarray]:
    out = {}
    for q, c in zip(table(root, "probes").query_id, table(root, "probes").content):
        try:
            _, _, _, pix = decode_png(c)
        except PngError:
            continue
        out[q] = to_bgr(pix, alpha)
    return out


def clean_frames(root: str) -> pd.DataFrame:
    fr = table(root, "frames")
    ok = fr.apply(
        lambda r: r.data is not None and r.width > 0 and r.height > 0 and len(r.data) == 3 * r.width * r.height, axis=1
    )
    return fr[ok].drop_duplicates(["video_id", "frame_no"])


def latest(root: str) -> pd.DataFrame:
    return table(root, "videos").sort_values("probed_at").groupby("video_id").tail(1)


def correlation(a: np.ndarray, b: np.ndarray) -> float:
    num = N * int((a * b).sum()) - int(a.sum()) * int(b.sum())
    den = float(N * int((a * a).sum()) - int(a.sum()) ** 2) * float(N * int((b * b).sum()) - int(b.sum()) ** 2)
    return 1.0 if den == 0 else num / np.sqrt(den)


def sampled(root: str) -> pd.DataFrame:
    fr = clean_frames(root)
    rows = []
    for _, v in latest(root).iterrows():
        d = v.duration_us
        if pd.isna(d) or d <= 0:
            continue
        f = fr[fr.video_id == v.video_id].sort_values(["ts_us", "frame_no"])
        f = f.assign(slot=f.ts_us - f.ts_us % SLOT)
        f = f[(f.slot >= 0) & (f.slot < d)]
        for slot, g in f.groupby("slot"):
            last = None
            for _, r in g.iterrows():
                if last is None or r.ts_us >= last + STRIDE:
                    rows.append((r.video_id, int(slot), r.frame_no, r.ts_us, r.width, r.height, r.data))
                    last = r.ts_us
    return pd.DataFrame(rows, columns=["video_id", "slot_start_us", "frame_no", "ts_us", "width", "height", "data"])


def slot_maxima(root: str) -> pd.DataFrame:
    probes = {q: dense_hist(p) for q, p in probe_pictures(root).items()}
    s = sampled(root)
    hists = [dense_hist(np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, 3)) for r in s.itertuples()]
    rows = []
    for _, v in latest(root).iterrows():
        d = v.duration_us
        if pd.isna(d) or d <= 0:
            continue
        for slot in range(0, int(d), SLOT):
            idx = [i for i, r in enumerate(s.itertuples()) if r.video_id == v.video_id and r.slot_start_us == slot]
            for q, b in probes.items():
                best = None
                for i in idx:
                    sc = correlation(hists[i], b)
                    key = (-sc, s.ts_us.iloc[i])
                    if sc > 0 and (best is None or key < best[0]):
                        best = (key, s.ts_us.iloc[i], sc)
                rows.append((q, v.video_id, slot, best[1] if best else slot, best[2] if best else 0.0))
    return pd.DataFrame(rows, columns=["query_id", "video_id", "slot_start_us", "ts_us", "score"])


def image_hash(bgr: np.ndarray) -> str:
    h, w, _ = bgr.shape
    cells = px.gray(px.thumbnails(bgr[None], w, h)).reshape(1, 256)
    _, bits = px.average_hash_bits(cells)
    return px.pack_bits(bits)[0].tobytes().hex()


def image_file_hashes(root: str) -> dict[str, str]:
    out = {}
    for path, c in zip(table(root, "image_files").path, table(root, "image_files").content):
        try:
            _, _, _, pix = decode_png(c)
        except PngError:
            continue
        out[path] = image_hash(to_bgr(pix, "black"))
    return out
