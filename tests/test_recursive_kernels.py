"""Recursive indicator kernels against small worked examples and brute-force
sequential re-implementations of their definitions."""

import math

import numpy as np
import pandas as pd
import pytest

from barlab.operators import recursive as R
from barlab.operators import relay
from barlab.operators.carry import chunk_starts
from barlab.operators.series import SeriesLayout, chunk_rows, finish

CLOSES = np.array([10, 11, 10, 12, 13, 12, 14, 15], dtype=float)


def rounded(a):
    return [None if not np.isfinite(v) else round(float(v), 6) for v in a]


def test_rsi_example():
    assert rounded(R.rsi(CLOSES, 3)) == [None, None, None, 75.0, 81.818182, 58.064516, 77.586207, 83.386581]


def test_rsi_backfilled_example():
    assert rounded(R.rsi_backfilled(CLOSES, 3)) == [80.0, 80.0, 80.0, 87.5, 90.243902, 67.889908, 81.578947, 86.041874]


def test_ema_example():
    assert rounded(R.ema(CLOSES, 3)) == [None, None, 10.333333, 11.166667, 12.083333, 12.041667, 13.020833, 14.010417]


def test_affine_scan_matches_loop():
    rng = np.random.default_rng(1)
    a = rng.uniform(0.2, 1.0, 1000)
    b = rng.normal(size=1000)
    s, ref = 3.0, []
    for x, y in zip(a, b):
        s = x * s + y
        ref.append(s)
    assert np.allclose(R.affine_scan(a, b, 3.0), ref, rtol=1e-12, atol=1e-12)


def _ema_loop(x, n, start, seed):
    a = 2 / (n + 1)
    out = [math.nan] * len(x)
    e = seed
    out[start] = e
    for k in range(start + 1, len(x)):
        e = e + a * (x[k] - e)
        out[k] = e
    return np.array(out)


def test_macd_against_loop():
    rng = np.random.default_rng(2)
    x = 100 + np.cumsum(rng.normal(size=300))
    e12 = _ema_loop(x, 12, 25, x[14:26].mean())
    e26 = _ema_loop(x, 26, 25, x[:26].mean())
    line = e12 - e26
    sig = _ema_loop(line, 9, 33, line[25:34].mean())
    got_line, got_sig, got_hist = R.macd(x)
    assert np.isnan(got_line[:33]).all() and np.isnan(got_sig[:33]).all()
    assert np.allclose(got_line[33:], line[33:]) and np.allclose(got_sig[33:], sig[33:])
    assert np.allclose(got_hist[33:], line[33:] - sig[33:])


def _adx_loop(h, l, c, n):
    m = len(c)
    tr, pdm, mdm = [math.nan] * m, [math.nan] * m, [math.nan] * m
    for k in range(1, m):
        tr[k] = max(h[k] - l[k], abs(h[k] - c[k - 1]), abs(l[k] - c[k - 1]))
        up, dn = h[k] - h[k - 1], l[k - 1] - l[k]
        pdm[k] = up if (up > dn and up > 0) else 0.0
        mdm[k] = dn if (dn > up and dn > 0) else 0.0

    def smooth(x):
        out = [math.nan] * m
        s = sum(x[1:n]) / n
        out[n - 1] = s
        for k in range(n, m):
            s = s + (x[k] - s) / n
            out[k] = s
        return out

    st, sp, sm = smooth(tr), smooth(pdm), smooth(mdm)
    dx = [math.nan] * m
    for k in range(n, m):
        p, q = sp[k] / st[k], sm[k] / st[k]
        dx[k] = 0.0 if p + q == 0 else 100 * abs(p - q) / (p + q)
    out = [math.nan] * m
    a = sum(dx[n : 2 * n]) / n
    out[2 * n - 1] = a
    for k in range(2 * n, m):
        a = a + (dx[k] - a) / n
        out[k] = a
    return np.array(out)


def test_adx_against_loop():
    rng = np.random.default_rng(3)
    c = 50 + np.cumsum(rng.normal(size=200))
    h = c + rng.uniform(0, 1, 200)
    l = c - rng.uniform(0, 1, 200)
    got = R.adx(h, l, c, 14)
    ref = _adx_loop(h, l, c, 14)
    assert np.isnan(got[:27]).all()
    assert np.allclose(got[27:], ref[27:])


def test_kama_against_loop():
    rng = np.random.default_rng(4)
    x = 20 + np.cumsum(rng.normal(size=120))
    n = 10
    ref = [math.nan] * len(x)
    v = x[n - 1]
    for k in range(n, len(x)):
        s = sum(abs(x[j] - x[j - 1]) for j in range(k - n + 1, k + 1))
        er = 1.0 if s == 0 else abs(x[k] - x[k - n]) / s
        sc = (er * (2 / 3 - 2 / 31) + 2 / 31) ** 2
        v = v + sc * (x[k] - v)
        ref[k] = v
    got = R.kama(x, n)
    assert np.isnan(got[:n]).all() and np.allclose(got[n:], ref[n:])


def test_ewm_and_dema():
    rng = np.random.default_rng(5)
    x = 5 + np.cumsum(rng.normal(size=80))
    n = 5
    a = 2 / (n + 1)
    ref = []
    for k in range(len(x)):
        w = np.array([(1 - a) ** (k - j) for j in range(k + 1)])
        ref.append((w * x[: k + 1]).sum() / w.sum() if k + 1 >= n else math.nan)
    got = R.ewm_mean(x, n)
    assert np.isnan(got[: n - 1]).all() and np.allclose(got[n - 1 :], ref[n - 1 :])
    e1 = _ema_loop(x, n, n - 1, x[:n].mean())
    e2 = _ema_loop(e1, n, 2 * n - 2, e1[n - 1 : 2 * n - 1].mean())
    d = R.dema(x, n)
    assert np.isnan(d[: 2 * n - 2]).all() and np.allclose(d[2 * n - 2 :], (2 * e1 - e2)[2 * n - 2 :])


def test_hilbert_starts_at_63():
    rng = np.random.default_rng(6)
    x = 100 + np.cumsum(rng.normal(size=200))
    out, _ = R.hilbert_trendline(x)
    assert np.isnan(out[:63]).all() and np.isfinite(out[63:]).all()


@pytest.mark.parametrize("spec", [R.kama_spec(5), R.dema_spec(5), R.macd_spec(), R.adx_spec()])
def test_warmup_makes_state_forgettable(spec):
    """Starting a kernel ``warmup`` rows early gives the same values as
    starting at the series start, which is what chunking relies on."""
    rng = np.random.default_rng(7)
    c = 30 + np.cumsum(rng.normal(size=spec.warmup + 400))
    arrays = {"close": c, "high": c + 0.5, "low": c - 0.5}
    full = spec.compute(arrays)
    cut = 50
    part = spec.compute({k: v[cut:] for k, v in arrays.items()})
    for f, p in zip(full, part):
        tail_f, tail_p = f[cut + spec.warmup :], p[spec.warmup :]
        assert np.allclose(tail_f, tail_p, rtol=1e-9, atol=1e-9)


def quiet_series():
    """Made-up prices: they move, stand still for 3,000 rows, then move again."""
    rng = np.random.default_rng(8)
    moves = np.concatenate([rng.normal(size=900), np.zeros(3000), rng.normal(size=300)])
    close = 500 + np.cumsum(moves)
    reach = np.where(moves == 0, 0.0, 0.3)
    return pd.DataFrame({"asset_id": 1, "ts": 60 * np.arange(len(close)), "close": close, "high": close + reach, "low": close - reach})


def _smoothed_loop(x, n, start, seed):
    out = [math.nan] * start + [seed]
    for k in range(start + 1, len(x)):
        out.append(out[-1] + (x[k] - out[-1]) / n)
    return np.array(out)


def test_ratios_survive_quiet_spells_in_small_chunks(spark):
    series = quiet_series()
    close = series["close"].to_numpy()
    change = np.diff(close, prepend=close[0])
    gain, loss = np.maximum(change, 0), np.maximum(-change, 0)
    want = {}
    for n in (5, 60):
        g, l = (_smoothed_loop(x, n, n, x[1 : n + 1].mean()) for x in (gain, loss))
        want[f"rsi_{n}"] = 100 * g / (g + l)
    g, l = (_smoothed_loop(x, 14, 13, x[1:16].sum() / 14) for x in (gain, loss))
    g[:13], l[:13] = g[13], l[13]
    want["rsi_backfilled_14"] = 100 - 100 / (1 + g / l)
    want["adx"] = _adx_loop(series["high"].to_numpy(), series["low"].to_numpy(), close, 14)

    specs, layout = [R.rsi_spec(5), R.adx_spec(), R.rsi_spec(60), R.rsi_backfilled_spec()], SeriesLayout(bucket_seconds=1500, chunk_rows=97)
    frame = spark.createDataFrame(series)
    before = R.context_rows(specs)
    rows, _ = chunk_rows(frame, before=before, layout=layout)
    got = finish(R.apply_indicators(rows, specs, chunk_starts(frame, specs, before, layout=layout))).toPandas().sort_values("ts")
    assert len(got) == len(series)
    for name, values in want.items():
        assert np.allclose(got[name], values, rtol=1e-8, atol=1e-8, equal_nan=True), name


def test_trendline_continues_exactly_after_a_quiet_spell(spark):
    """Chunks shorter than the quiet spell give what an uncut run gives."""
    prices = quiet_series()
    table = spark.createDataFrame(pd.concat([prices, prices.head(900).assign(asset_id=2)])[["asset_id", "ts", "close"]])
    got = relay.trendlines(table, SeriesLayout(chunk_rows=1000)).toPandas().sort_values("ts")
    for asset, rows in ((1, len(prices)), (2, 900)):
        want, _ = R.hilbert_trendline(prices["close"].to_numpy()[:rows])
        assert np.array_equal(got[got["asset_id"] == asset]["hilbert_trendline"].to_numpy(), want, equal_nan=True)
    whole, state = R.hilbert_trendline(prices["close"].to_numpy()[:30])
    rest, _ = R.hilbert_trendline(prices["close"].to_numpy()[30:200], state, 30)
    assert np.array_equal(np.append(whole, rest), R.hilbert_trendline(prices["close"].to_numpy()[:200])[0], equal_nan=True)
