"""Slow single-machine versions of the rules, used only to check the Spark jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def knn_fill(pdf: pd.DataFrame, features: list[str], tiebreak: str, k: int = 5) -> pd.DataFrame:
    """Fill each gap from the k nearest rows having the column, by the stated distance rule."""
    x = pdf[features].astype(float).to_numpy()
    tb = pdf[tiebreak].to_numpy()
    m = len(features)
    out = pdf.copy()
    for j, c in enumerate(features):
        col = x[:, j]
        donors = np.where(~np.isnan(col))[0]
        mean = col[donors].mean() if len(donors) else np.nan
        fills = np.full(len(pdf), np.nan)
        for r in np.where(np.isnan(col))[0]:
            both = ~np.isnan(x[donors]) & ~np.isnan(x[r])
            p = both.sum(axis=1)
            diff = np.where(both, x[donors] - np.nan_to_num(x[r]), 0.0)
            d2 = np.where(p > 0, m / np.maximum(p, 1) * (diff ** 2).sum(axis=1), np.inf)
            ok = np.isfinite(d2)
            if not ok.any():
                fills[r] = mean
                continue
            cand = sorted(zip(d2[ok], tb[donors][ok], col[donors][ok]))[:k]
            fills[r] = float(np.mean([v for _, _, v in cand]))
        out[c] = np.where(np.isnan(col), fills, col)
    return out


def r1(x: float) -> float:
    return float(np.rint(x * 10) / 10)


def py_title(s):
    return None if s is None else s.strip().title()


def isnan(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))
