"""Recursive price indicators (RSI, EMA, MACD, ADX, DEMA, KAMA, EWM, the
hand-written back-filled RSI and the Hilbert trendline).

Each value depends on the whole past of its asset, so no finite window frame
expresses it.  The indicators run as NumPy kernels per (asset, chunk): every
chunk of about 100,000 rows arrives with enough preceding context rows
(``warmup``) that the influence of the state before the context has decayed
below double precision (``exp(-40)``).  The first chunk of an asset starts at
the asset's first row, so the seeding rules are applied exactly there.

RSI, ADX and the back-filled RSI are ratios of smoothed values.  In a long
quiet spell numerator and denominator fade alike, so their ratio never forgets.
These indicators name their smoothed values as ``states``, and every chunk
starts from their exact values at its first row (see ``carry``).

Linear recurrences ``s[k] = a[k] * s[k-1] + b[k]`` use a vectorised log-depth
prefix scan.

Definitions (index k counts an asset's rows from 0 in time order):

* Wilder smoothing: ``s = s + (x - s) / n``.
* EMA(n): factor ``2 / (n + 1)``, seeded with the mean of the first n values.
* RSI(n): ``100 G / (G + L)`` with G, L Wilder-smoothed gains and losses,
  seeded at k = n with the means of the first n changes; 0 when G + L = 0.
* MACD(12, 26, 9): EMA12 - EMA26 from k = 25, both seeded by trailing means
  at k = 25; signal is the line's EMA9 seeded at k = 33; all from k = 33.
* ADX(n): Wilder-smoothed true range and directional movement, seeded at
  k = n - 1 with the sum of the first n - 1 values over n; DX from k = n; ADX
  seeded at k = 2n - 1 with the mean of DX, Wilder-smoothed afterwards.
* KAMA(n): factor ``(er * (2/3 - 2/31) + 2/31) ** 2`` from the n-row
  efficiency ratio, started at close[n - 1].
* Hilbert trendline: Ehlers' instantaneous trendline, the price averaged over
  the dominant cycle period estimated by a Hilbert transform; from k = 63.  Its
  recurrence is not linear, so an asset's chunks run in turn (see ``relay``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.shipping import ship_with_tasks
from barlab.operators.series import PART

ship_with_tasks(__name__)

DECAY_LOG = 40.0
ROW = "series_row"


def affine_scan(a: np.ndarray, b: np.ndarray, s0: float = 0.0) -> np.ndarray:
    """s[k] = a[k] * s[k-1] + b[k] with s[-1] = s0, in O(n log n) vector steps."""
    A = np.array(a, dtype=float)
    B = np.array(b, dtype=float)
    n = len(A)
    d = 1
    while d < n:
        B[d:] = A[d:] * B[:-d] + B[d:]
        A[d:] = A[d:] * A[:-d]
        d *= 2
    return A * s0 + B


def _nan(n: int) -> np.ndarray:
    return np.full(n, np.nan)


def _smooth_from(x: np.ndarray, keep: float, gain: float, start: int, seed: float) -> np.ndarray:
    """s[start] = seed; s[k] = keep * s[k-1] + gain * x[k] afterwards.

    A NaN input leaves the state unchanged."""
    out = _nan(len(x))
    if start >= len(x) or not np.isfinite(seed):
        return out
    tail = x[start + 1 :]
    ok = np.isfinite(tail)
    a = np.where(ok, keep, 1.0)
    b = np.where(ok, gain * np.where(ok, tail, 0.0), 0.0)
    out[start] = seed
    if len(tail):
        out[start + 1 :] = affine_scan(a, b, seed)
    return out


def _warm(keep: float, stages: int = 1) -> int:
    return int(math.ceil(stages * DECAY_LOG / -math.log(keep)))


def wilder_steps(x: np.ndarray, k: np.ndarray, n: int, seeded: int) -> tuple:
    """Factors and terms of a Wilder-smoothed value: up to row ``seeded`` it adds
    up ``x / n``, afterwards it is smoothed.  Missing inputs leave it unchanged."""
    known = np.isfinite(x) & (k > 0)
    return np.where(known & (k > seeded), 1 - 1 / n, 1.0), np.where(known, x, 0.0) / n


def gains_and_losses(close: np.ndarray) -> tuple:
    change = np.diff(close, prepend=np.nan)
    return np.where(change > 0, change, 0.0), np.where(change < 0, -change, 0.0)


def rsi_steps(a: dict, k: np.ndarray, n: int) -> list:
    return [wilder_steps(x, k, n, n) for x in gains_and_losses(a["close"])]


def rsi_values(k: np.ndarray, states: list, n: int) -> np.ndarray:
    gain, loss = states
    total = gain + loss
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(k < n, np.nan, np.where(total == 0, 0.0, 100 * gain / total))


def rsi(close: np.ndarray, n: int) -> np.ndarray:
    return rsi_spec(n).compute({"close": close})[0]


def ema(x: np.ndarray, n: int) -> np.ndarray:
    if len(x) < n:
        return _nan(len(x))
    a = 2 / (n + 1)
    return _smooth_from(x, 1 - a, a, n - 1, float(np.mean(x[:n])))


def macd(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    m = len(close)
    start = slow - 1
    line = sig = _nan(m)
    if m <= start:
        return _nan(m), _nan(m), _nan(m)
    af, as_ = 2 / (fast + 1), 2 / (slow + 1)
    ef = _smooth_from(close, 1 - af, af, start, float(np.mean(close[start - fast + 1 : start + 1])))
    es = _smooth_from(close, 1 - as_, as_, start, float(np.mean(close[: start + 1])))
    line = ef - es
    s0 = start + signal - 1
    if m <= s0:
        return _nan(m), _nan(m), _nan(m)
    a9 = 2 / (signal + 1)
    sig = _smooth_from(line, 1 - a9, a9, s0, float(np.mean(line[start : s0 + 1])))
    line = line.copy()
    line[:s0] = np.nan
    return line, sig, line - sig


def adx_steps(a: dict, k: np.ndarray, n: int) -> list:
    """True range and upward and downward movement."""
    high, low = a["high"], a["low"]
    hp, lp, cp = (np.concatenate([[np.nan], v[:-1]]) for v in (high, low, a["close"]))
    true_range = np.fmax(np.fmax(high - low, np.abs(high - cp)), np.abs(low - cp))
    up, down = high - hp, lp - low
    plus = np.where((up > down) & (up > 0), up, 0.0)
    minus = np.where((down > up) & (down > 0), down, 0.0)
    return [wilder_steps(x, k, n, n - 1) for x in (true_range, plus, minus)]


def adx_values(k: np.ndarray, states: list, n: int) -> np.ndarray:
    true_range, plus, minus = states
    if len(k) == 0 or k[-1] < 2 * n - 1:
        return _nan(len(k))
    with np.errstate(invalid="ignore", divide="ignore"):
        p = np.where(true_range != 0, plus / true_range, np.nan)
        q = np.where(true_range != 0, minus / true_range, np.nan)
        total = p + q
        dx = np.where(total == 0, 0.0, 100 * np.abs(p - q) / total)
    dx[k < n] = np.nan
    start = max(2 * n - 1 - int(k[0]), 0)
    seeds = dx[max(start - n + 1, 0) : start + 1]
    seeds = seeds[np.isfinite(seeds)]
    # Rows before a later chunk's own ones only warm up: any seed fades there.
    seed = float(np.mean(seeds)) if len(seeds) else (0.0 if k[0] else np.nan)
    out = _smooth_from(dx, 1 - 1 / n, 1 / n, start, seed)
    out[~np.isfinite(dx)] = np.nan
    return out


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    return adx_spec(n).compute({"high": high, "low": low, "close": close})[0]


def dema(x: np.ndarray, n: int) -> np.ndarray:
    m = len(x)
    out = _nan(m)
    if m < 2 * n - 1:
        return out
    a = 2 / (n + 1)
    e1 = ema(x, n)
    e2 = _smooth_from(e1, 1 - a, a, 2 * n - 2, float(np.mean(e1[n - 1 : 2 * n - 1])))
    out = 2 * e1 - e2
    out[: 2 * n - 2] = np.nan
    return out


def kama(x: np.ndarray, n: int) -> np.ndarray:
    m = len(x)
    out = _nan(m)
    if m <= n:
        return out
    absd = np.abs(np.diff(x))
    s = np.lib.stride_tricks.sliding_window_view(absd, n).sum(axis=1)
    k = np.arange(n, m)
    change = np.abs(x[n:] - x[:-n])
    with np.errstate(invalid="ignore", divide="ignore"):
        er = np.where(s == 0, 1.0, change / s)
    fast, slow = 2 / 3, 2 / 31
    sc = (er * (fast - slow) + slow) ** 2
    v0 = float(x[n - 1])
    vals = affine_scan(1 - sc, sc * x[k], v0)
    out[n:] = vals
    return out


def ewm_mean(x: np.ndarray, n: int) -> np.ndarray:
    m = len(x)
    a = 2 / (n + 1)
    ok = np.isfinite(x)
    num = affine_scan(np.full(m, 1 - a), np.where(ok, x, 0.0))
    den = affine_scan(np.full(m, 1 - a), ok.astype(float))
    with np.errstate(invalid="ignore", divide="ignore"):
        out = num / den
    count = np.cumsum(ok)
    out[count < n] = np.nan
    return out


def rsi_backfilled_steps(a: dict, k: np.ndarray, n: int) -> list:
    """As for ``rsi``, but the seed at row n - 1 already holds the changes up to
    row n + 1, so the changes of rows n and n + 1 count twice; up to there each
    change is added with the weight it has at row n + 1."""
    keep = 1 - 1 / n
    weight = np.where(k <= n + 1, keep * keep, 1.0) + np.where(k == n, keep, 0.0) + np.where(k == n + 1, 1.0, 0.0)
    return [wilder_steps(x * weight, k, n, n + 1) for x in gains_and_losses(a["close"])]


def rsi_backfilled_values(a: dict, k: np.ndarray, states: list, n: int) -> np.ndarray:
    if len(k) == 0 or k[-1] < n + 1:
        return _nan(len(k))
    up, down = (s.copy() for s in states)
    if k[0] == 0:
        for state, x in zip((up, down), gains_and_losses(a["close"])):
            state[:n] = x[1 : n + 2].sum() / n
            state[n] = (1 - 1 / n) * state[n - 1] + x[n] / n
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(down == 0, np.where(up > 0, 100.0, np.nan), 100 - 100 / (1 + up / down))


def rsi_backfilled(close: np.ndarray, n: int = 14) -> np.ndarray:
    return rsi_backfilled_spec(n).compute({"close": close})[0]


TREND_SERIES = 12
TREND_MEMORY = 50


def hilbert_trendline(price: np.ndarray, before: np.ndarray | None = None, row: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ehlers' instantaneous trendline (Rocket Science for Traders, 2001).

    Returns the trendline and what the next rows need to continue it: the last
    ``TREND_MEMORY`` values of every series involved.  To continue, give that as
    ``before``, and the number ``row`` of the first price in its asset."""
    known = 0 if before is None else before.shape[1]
    size, shift = known + len(price), row - known
    series = np.zeros((TREND_SERIES, size))
    if known:
        series[:, :known] = before
    series[0, known:] = price
    out = _nan(size)
    p, smooth, det, q1, i1, i2, q2, re, im, period, sp, itrend = all_series = series.tolist()

    def hil(s, k, adj):
        return (0.0962 * s[k] + 0.5769 * s[k - 2] - 0.5769 * s[k - 4] - 0.0962 * s[k - 6]) * adj

    for k in range(known, size):
        if k + shift >= 3:
            smooth[k] = (4 * p[k] + 3 * p[k - 1] + 2 * p[k - 2] + p[k - 3]) / 10
        if k + shift >= 6:
            adj = 0.075 * period[k - 1] + 0.54
            det[k] = hil(smooth, k, adj)
            q1[k] = hil(det, k, adj)
            i1[k] = det[k - 3]
            ji = hil(i1, k, adj)
            jq = hil(q1, k, adj)
            i2[k] = 0.2 * (i1[k] - jq) + 0.8 * i2[k - 1]
            q2[k] = 0.2 * (q1[k] + ji) + 0.8 * q2[k - 1]
            re[k] = 0.2 * (i2[k] * i2[k - 1] + q2[k] * q2[k - 1]) + 0.8 * re[k - 1]
            im[k] = 0.2 * (i2[k] * q2[k - 1] - q2[k] * i2[k - 1]) + 0.8 * im[k - 1]
            per = period[k - 1]
            if im[k] != 0 and re[k] != 0:
                per = 360.0 / math.degrees(math.atan(im[k] / re[k]))
            prev = period[k - 1]
            if per > 1.5 * prev:
                per = 1.5 * prev
            if per < 0.67 * prev:
                per = 0.67 * prev
            per = min(max(per, 6.0), 50.0)
            period[k] = 0.2 * per + 0.8 * prev
            sp[k] = 0.33 * period[k] + 0.67 * sp[k - 1]
        dc = int(sp[k] + 0.5)
        if dc > 0:
            lo = max(0, k - dc + 1)
            itrend[k] = sum(p[lo : k + 1]) / (k + 1 - lo)
        else:
            itrend[k] = p[k]
        if k + shift >= 63:
            out[k] = (4 * itrend[k] + 3 * itrend[k - 1] + 2 * itrend[k - 2] + itrend[k - 3]) / 10
    return out[known:], np.array(all_series)[:, -TREND_MEMORY:]


@dataclass(frozen=True)
class Indicator:
    """One kernel: output column names, input columns, context it needs.

    With ``states``, ``steps(arrays, k)`` gives the factors and terms of each
    state's recurrence for the rows numbered ``k`` in their asset, and ``values``
    is also given ``k`` and the states after every row."""

    names: tuple
    inputs: tuple
    warmup: int
    values: Callable = field(compare=False)
    states: tuple = ()
    steps: Callable | None = field(default=None, compare=False)

    def run(self, arrays: dict, k: np.ndarray, start=None) -> tuple:
        """Output columns and states.  ``start`` holds the states after the
        first row, if that isn't the asset's first."""
        if not self.states:
            return self.values(arrays), []
        states = []
        for i, (factor, term) in enumerate(self.steps(arrays, k)):
            if start is not None and len(k):
                factor[0], term[0] = 0.0, start[i]
            states.append(affine_scan(factor, term))
        return self.values(arrays, k, states), states

    def compute(self, arrays: dict) -> list:
        """Output columns for a whole series."""
        return self.run(arrays, np.arange(len(arrays[self.inputs[0]])))[0]


def rsi_spec(n: int) -> Indicator:
    return Indicator(
        (f"rsi_{n}",), ("close",), 1, lambda a, k, s: [rsi_values(k, s, n)],
        (f"rsi_{n}_gain", f"rsi_{n}_loss"), lambda a, k: rsi_steps(a, k, n),
    )


def ema_spec(n: int = 30) -> Indicator:
    return Indicator((f"ema_{n}",), ("close",), n + _warm(1 - 2 / (n + 1)), lambda a: [ema(a["close"], n)])


def macd_spec() -> Indicator:
    return Indicator(
        ("macd", "macd_signal", "macd_hist"), ("close",), 34 + _warm(1 - 2 / 27, 2), lambda a: list(macd(a["close"]))
    )


def adx_spec(n: int = 14) -> Indicator:
    return Indicator(
        ("adx",), ("high", "low", "close"), 2 * n + _warm(1 - 1 / n), lambda a, k, s: [adx_values(k, s, n)],
        ("adx_range", "adx_up", "adx_down"), lambda a, k: adx_steps(a, k, n),
    )


def dema_spec(n: int) -> Indicator:
    return Indicator((f"dema_{n}",), ("close",), 2 * n + _warm(1 - 2 / (n + 1), 2), lambda a: [dema(a["close"], n)])


def kama_spec(n: int) -> Indicator:
    slowest = 1 - (2 / 31) ** 2
    return Indicator((f"kama_{n}",), ("close",), n + _warm(slowest), lambda a: [kama(a["close"], n)])


def ewm_spec(n: int) -> Indicator:
    return Indicator((f"ewm_mean_{n}",), ("close",), n + _warm(1 - 2 / (n + 1)), lambda a: [ewm_mean(a["close"], n)])


def rsi_backfilled_spec(n: int = 14) -> Indicator:
    return Indicator(
        (f"rsi_backfilled_{n}",), ("close",), 1, lambda a, k, s: [rsi_backfilled_values(a, k, s, n)],
        (f"rsi_backfilled_{n}_up", f"rsi_backfilled_{n}_down"), lambda a, k: rsi_backfilled_steps(a, k, n),
    )


def context_rows(specs) -> int:
    return max([s.warmup for s in specs] + [0])


def state_names(specs) -> list:
    return [name for s in specs for name in s.states]


def input_columns(specs) -> list:
    return sorted({c for s in specs for c in s.inputs})


def series_arrays(pdf: pd.DataFrame, specs) -> dict:
    return {c: pdf[c].to_numpy(dtype=float, na_value=np.nan) for c in input_columns(specs)}


def apply_indicators(rows: DataFrame, specs, starts: DataFrame | None = None, keep_states: bool = False, key: str = "asset_id", order: str = "ts") -> DataFrame:
    """Run indicator kernels per (key, chunk) over rows from
    ``series.chunk_rows`` (context copies included; drop them afterwards).

    ``starts`` comes from ``carry.chunk_starts``.  ``keep_states`` adds each
    row's number in its asset (``ROW``) and the states after it.  Columns that no
    indicator reads pass through as they come, without a copy."""
    specs = list(specs)
    if not specs:
        return rows
    names = [n for s in specs for n in s.names]
    kept = [T.StructField(ROW, T.LongType(), True)] + [T.StructField(n, T.DoubleType(), True) for n in state_names(specs)]
    schema = T.StructType(rows.schema.fields + [T.StructField(n, T.DoubleType(), True) for n in names] + kept * keep_states)

    def kernel(part: pa.Table, start: pa.Table | None = None) -> pa.Table:
        times = part[order].to_numpy()
        if (times[1:] < times[:-1]).any():
            part = part.take(pa.array(np.argsort(times, kind="stable")))
        arrays = series_arrays(part.select(input_columns(specs)).to_pandas(), specs)
        known = start is not None and start.num_rows > 0
        k = np.arange(part.num_rows) + (start[ROW][0].as_py() if known else 0)
        before = start["states"][0].as_py() if known else None
        added = {ROW: pa.array(k)} if keep_states else {}
        for s in specs:
            with np.errstate(all="ignore"):
                values, states = s.run(arrays, k, before)
            before = before and before[len(s.states) :]
            for n, v in zip(s.names, values):
                v = np.asarray(v, dtype=float)
                added[n] = pa.array(v, mask=~np.isfinite(v))
            if keep_states:
                added.update((n, pa.array(v, from_pandas=True)) for n, v in zip(s.states, states))
        for n, column in added.items():
            part = part.append_column(n, column)
        return part.select(schema.names)

    grouped = rows.groupBy(key, PART)
    if starts is None:
        return grouped.applyInArrow(lambda part: kernel(part), schema)
    starts = starts.select(F.col(key).alias("_start_key"), F.col(PART).alias("_start_part"), ROW, "states")
    return grouped.cogroup(starts.groupBy("_start_key", "_start_part")).applyInArrow(lambda part, start: kernel(part, start), schema)
