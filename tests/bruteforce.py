"""Plain numpy / pandas versions of the clustering rules, for small inputs.

They follow the rules one row and one step at a time, with no attempt at
speed, so the Spark jobs can be checked against them.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd

from verdant.schema import FEATURES


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def scaler(data_dir: str, version: int = 0) -> tuple[np.ndarray, np.ndarray]:
    s = table(data_dir, "model_scalers")
    s = s[s["model_version"] == version].drop_duplicates(["position"]).sort_values("position")
    return s["mean"].to_numpy(dtype=float), s["std"].to_numpy(dtype=float)


def centres(data_dir: str, version: int = 0) -> np.ndarray:
    c = table(data_dir, "model_centers")
    c = c[c["model_version"] == version].drop_duplicates(["cluster_id"]).sort_values("cluster_id")
    return np.array([list(v) for v in c["center"]], dtype=float)


def scale(raw: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    out = np.zeros_like(raw, dtype=float)
    for i in range(raw.shape[1]):
        if std[i] != 0:
            out[:, i] = (raw[:, i] - mean[i]) / std[i]
    return out


def usable_scaled_specimens(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    sp = table(data_dir, "specimens")
    raw = sp[FEATURES].astype(float)
    ok = np.isfinite(raw.to_numpy()).all(axis=1)
    sp = sp[ok].reset_index(drop=True)
    mean, std = scaler(data_dir)
    return sp, scale(sp[FEATURES].to_numpy(dtype=float), mean, std)


def hash_order(keys) -> np.ndarray:
    """Row order by (md5('1:<key>'), key)."""
    hs = [hashlib.md5(f"1:{int(k)}".encode()).hexdigest() for k in keys]
    return np.array(sorted(range(len(hs)), key=lambda i: (hs[i], int(keys[i]))), dtype=int)


def squared(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    return ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)


def nearest(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    return squared(X, C).argmin(axis=1)


def lloyd(X_in_hash_order: np.ndarray, k: int = 3, rounds: int = 20) -> np.ndarray:
    picked: list[tuple] = []
    for row in X_in_hash_order:
        t = tuple(float(v) + 0.0 for v in row)
        if t not in picked:
            picked.append(t)
            if len(picked) == k:
                break
    C = np.array(picked, dtype=float).reshape(len(picked), X_in_hash_order.shape[1])
    for _ in range(rounds):
        a = nearest(X_in_hash_order, C)
        new = C.copy()
        for c in range(len(C)):
            if (a == c).any():
                new[c] = X_in_hash_order[a == c].mean(axis=0)
        if np.allclose(new, C, rtol=0, atol=1e-12):
            C = new
            break
        C = new
    return C


def silhouette(X: np.ndarray, labels: np.ndarray) -> float | None:
    """Mean silhouette on squared distances, pairwise."""
    ids = np.unique(labels)
    if len(ids) < 2:
        return None
    D = sum((X[:, None, i] - X[None, :, i]) ** 2 for i in range(X.shape[1]))
    member = labels[:, None] == ids[None, :]
    n = member.sum(axis=0)
    totals = D @ member.astype(float)
    size = (member * n).sum(axis=1)
    a = (totals * member).sum(axis=1) / np.maximum(size - 1, 1)
    b = np.where(member, np.inf, totals / n).min(axis=1)
    larger = np.maximum(a, b)
    s = np.where((size == 1) | (a == b), 0.0, (b - a) / np.where(larger == 0, 1.0, larger))
    return float(s.mean())


def online_trace(records: pd.DataFrame, data_dir: str, keep_history: bool = False, every: int = 10) -> pd.DataFrame:
    """Replay the online loop drain by drain.

    ``records`` holds the valid streamed records (line_id, drain_no and the
    features).  Returns drain_no, model_version, rows, clusters, wait, refit,
    window_rows, window_silhouette, new_version; ``attrs["window_scores"]``
    holds each refit's window cost, clusters and silhouette under the
    outgoing and the refitted centres, ``attrs["models"]`` the centres and
    cluster sizes by version, and ``attrs["clusters"]`` each record's cluster.
    """
    mean, std = scaler(data_dir)
    C = centres(data_dir)
    X_all = scale(records[FEATURES].to_numpy(dtype=float), mean, std)
    keys = records["line_id"].to_numpy()
    drain_of = records["drain_no"].to_numpy()
    version, next_version, counter = 0, 1, 0
    buffer: list[np.ndarray] = []
    out, scores, models = [], [], {}
    cluster_of = np.full(len(records), -1)
    for d in sorted(set(drain_of.tolist())):
        idx = np.nonzero(drain_of == d)[0]
        cluster_of[idx] = nearest(X_all[idx], C)
        clusters = len(np.unique(cluster_of[idx]))
        wait = clusters < 2
        buffer.append(idx)
        counter += 1
        if counter >= every:
            b = np.concatenate(buffer)
            before = nearest(X_all[b], C)
            sil = silhouette(X_all[b], before)
            cost_before = float(((X_all[b] - C[before]) ** 2).sum())
            order = b[hash_order(keys[b])]
            C = lloyd(X_all[order])
            after = nearest(X_all[b], C)
            models[next_version] = (C, np.bincount(after, minlength=len(C)))
            scores.append(
                (next_version, d, version, len(b), cost_before, float(((X_all[b] - C[after]) ** 2).sum()),
                 len(np.unique(before)), len(np.unique(after)), sil, silhouette(X_all[b], after))
            )
            out.append((d, version, len(idx), clusters, wait, True, len(b), sil, next_version))
            version, next_version = next_version, next_version + 1
            if not wait:
                counter = 0
                if not keep_history:
                    buffer = []
        else:
            out.append((d, version, len(idx), clusters, wait, False, None, None, None))
    trace = pd.DataFrame(
        out,
        columns=["drain_no", "model_version", "rows", "clusters", "wait", "refit", "window_rows", "window_silhouette", "new_version"],
    )
    trace.attrs["window_scores"] = pd.DataFrame(
        scores,
        columns=["new_version", "drain_no", "model_version", "window_rows", "cost_before", "cost_after",
                 "clusters_before", "clusters_after", "silhouette_before", "silhouette_after"],
    )
    trace.attrs["models"], trace.attrs["clusters"] = models, cluster_of
    return trace
