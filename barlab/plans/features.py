"""Feature sets over distinct bars, built as one fused plan.

The plan has at most three shuffles after deduplication:

1. by (asset, chunk): per-asset windows (returns, moving statistics,
   volatility) and the recursive indicator kernels;
2. by timestamp: cross-asset ranks and the weighted market return;
3. by (asset, chunk) again: the rolling market beta, which needs the market
   return of each of the asset's previous 59 rows.

Stages that no requested column needs are left out of the plan.  Every
feature set is a preset list of output columns over the same builder, so
``all_features`` is one pass and never joins stored sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions import columns as C
from barlab.operators import cross_section as X
from barlab.operators import recursive as R
from barlab.operators import series as S
from barlab.operators import windows as Wn
from barlab.operators.carry import chunk_starts
from barlab.sources import schemas

WINDOWS = (5, 15, 60)

BASE = schemas.BAR_DOUBLE_COLUMNS + ["datetime", "weight"]
SHADOW = ["upper_shadow", "lower_shadow"]
RATIO = ["high_low_div", "open_close_div", "hlco_ratio"]
WINDOW = [f"{p}_{n}" for n in WINDOWS for p in ("moving_std", "rsi", "close_div_ma", "volume_div_ma")] + [
    "rsi_5_rank",
    "rsi_15_rank",
    "rsi_60_rank",
    "close_div_ma_15_rank",
    "volume_div_ma_15_rank",
]
TREND = ["macd", "macd_signal", "macd_hist", "adx"]
MARKET = [
    "log_return_5",
    "log_return_15",
    "log_return_60",
    "w_log_return_15",
    "market_return_causal",
    "raw_market_return_causal",
    "market_return_causal_square",
    "beta_causal",
    "close_diff1_rank",
]
VOLATILITY = ["log_return_1"] + [f"realized_volatility_{n}" for n in WINDOWS] + [f"rv_{n}_rank" for n in WINDOWS]
MOVING_AVERAGES = [f"{p}_{n}" for n in WINDOWS for p in ("moving_average", "volume_moving_average")]

FEATURE_SETS = {
    "base_features": BASE,
    "shadow_features": SHADOW,
    "ratio_features": RATIO,
    "window_features": WINDOW,
    "trend_features": TREND,
    "market_features": MARKET,
    "volatility_features": VOLATILITY,
}

SET_DESCRIPTIONS = {
    "base_features": "bar columns with UTC calendar time and the asset's metric weight",
    "shadow_features": "candle shadows: how far high and low reach beyond the body",
    "ratio_features": "within-bar price ratios",
    "window_features": "rolling deviation, RSI and price and volume relative to moving averages at 5, 15 and 60 rows, with cross-asset ranks",
    "trend_features": "MACD line, signal and histogram and the average directional index",
    "market_features": "trailing log returns, weighted market return, rolling beta and return rank",
    "volatility_features": "one-step log return, realized volatility at 5, 15 and 60 rows and its ranks",
}

ALL_FEATURES = [c for cols in FEATURE_SETS.values() for c in cols]

MODEL_FEATURES = (
    schemas.BAR_DOUBLE_COLUMNS
    + ["weight"]
    + SHADOW
    + RATIO
    + VOLATILITY
    + [c for c in MARKET]
    + WINDOW
    + MOVING_AVERAGES
)

# The 16 non-key columns of the volatility and market sets.
VOL_MARKET = VOLATILITY + MARKET

_KERNELS = {
    "rsi_5": lambda: R.rsi_spec(5),
    "rsi_15": lambda: R.rsi_spec(15),
    "rsi_60": lambda: R.rsi_spec(60),
    "macd": R.macd_spec,
    "macd_signal": R.macd_spec,
    "macd_hist": R.macd_spec,
    "adx": R.adx_spec,
}

_RANKED = {
    "rsi_5_rank": "rsi_5",
    "rsi_15_rank": "rsi_15",
    "rsi_60_rank": "rsi_60",
    "close_div_ma_15_rank": "close_div_ma_15",
    "volume_div_ma_15_rank": "volume_div_ma_15",
    "close_diff1_rank": "log_return_15",
    "rv_5_rank": "realized_volatility_5",
    "rv_15_rank": "realized_volatility_15",
    "rv_60_rank": "realized_volatility_60",
}

_MARKET_TERMS = {"w_log_return_15", "market_return_causal", "raw_market_return_causal", "market_return_causal_square"}


def _needs(want):
    want = list(dict.fromkeys(want))
    need = set(want)
    for r, src in _RANKED.items():
        if r in need:
            need.add(src)
    if "beta_causal" in need:
        need |= {"raw_market_return_causal", "market_return_causal_square"}
    if need & _MARKET_TERMS:
        need |= {"log_return_15", "market_return_causal", "weight"}
    return want, need


def _row_columns(need):
    out = {}
    if "datetime" in need:
        out["datetime"] = C.epoch_to_datetime("ts")
    if "upper_shadow" in need:
        out["upper_shadow"] = C.upper_shadow()
    if "lower_shadow" in need:
        out["lower_shadow"] = C.lower_shadow()
    if "high_low_div" in need:
        out["high_low_div"] = C.high_low_div()
    if "open_close_div" in need:
        out["open_close_div"] = C.open_close_div()
    if "hlco_ratio" in need:
        out["hlco_ratio"] = C.hlco_ratio()
    return out


def _asset_columns(need, w):
    """Per-asset window columns, in dependency steps."""
    first = {}
    for k in (1, 5, 15, 60):
        if f"log_return_{k}" in need or (k == 1 and any(f"realized_volatility_{n}" in need for n in WINDOWS)):
            first[f"log_return_{k}"] = Wn.log_return("close", k, w)
    for n in WINDOWS:
        if f"moving_std_{n}" in need:
            first[f"moving_std_{n}"] = Wn.moving_std("close", n, w)
        if f"moving_average_{n}" in need or f"close_div_ma_{n}" in need:
            first[f"moving_average_{n}"] = Wn.moving_average("close", n, w)
        if f"volume_moving_average_{n}" in need or f"volume_div_ma_{n}" in need:
            first[f"volume_moving_average_{n}"] = Wn.moving_average("volume", n, w)
    second = {}
    for n in WINDOWS:
        if f"close_div_ma_{n}" in need:
            second[f"close_div_ma_{n}"] = C.safe_div("close", f"moving_average_{n}")
        if f"volume_div_ma_{n}" in need:
            second[f"volume_div_ma_{n}"] = C.safe_div("volume", f"volume_moving_average_{n}")
        if f"realized_volatility_{n}" in need:
            second[f"realized_volatility_{n}"] = Wn.realized_volatility("log_return_1", n, w)
    return [first, second]


def kernels_for(need):
    specs = {}
    for name in need:
        if name in _KERNELS:
            s = _KERNELS[name]()
            specs[s.names] = s
    return list(specs.values())


def asset_stage(frame: DataFrame, need, specs, layout: S.SeriesLayout, extra_asset=None, after: int = 0, keep_helpers: bool = False, initial: DataFrame | None = None) -> DataFrame:
    """Row-wise columns, per-asset windows and recursive kernels (one shuffle
    by asset and chunk).

    ``initial`` is given when ``frame`` continues stored series: it holds the
    indicator states at the assets' first rows (see ``carry.chunk_starts``), and
    the states after every row are returned too."""
    extra_asset = dict(extra_asset or {})
    rows_cols = _row_columns(need)
    probe = S._chunk_window(layout)
    asset_steps = [s for s in _asset_columns(need, probe) if s] or list(extra_asset)
    if not (specs or asset_steps):
        frame = frame.withColumns(rows_cols) if rows_cols else frame
        return S.with_row_index(frame, layout) if keep_helpers else frame
    before = max(61, R.context_rows(specs))
    rows, w = S.chunk_rows(frame, before=before, after=after, layout=layout)
    starts = chunk_starts(frame, specs, before, after, layout, initial)
    rows = R.apply_indicators(rows, specs, starts, keep_states=initial is not None)
    for step in _asset_columns(need, w):
        if step:
            rows = rows.withColumns(step)
    if extra_asset:
        rows = rows.withColumns({k: f(w) for k, f in extra_asset.items()})
    rows = S.finish(rows, keep_helpers=keep_helpers)
    return rows.withColumns(rows_cols) if rows_cols else rows


def cross_stage(frame: DataFrame, need) -> DataFrame:
    """Cross-asset ranks, the weighted market return and its terms (one
    shuffle by timestamp)."""
    step = {}
    if "market_return_causal" in need:
        step["market_return_causal"] = X.market_return("log_return_15")
    step.update(X.average_ranks({r: src for r, src in _RANKED.items() if r in need}))
    if not step:
        return frame
    frame = frame.withColumns(step)
    terms = {}
    if "w_log_return_15" in need:
        terms["w_log_return_15"] = F.col("weight") * F.col("log_return_15")
    if "raw_market_return_causal" in need:
        terms["raw_market_return_causal"] = F.col("log_return_15") * F.col("market_return_causal")
    if "market_return_causal_square" in need:
        terms["market_return_causal_square"] = F.col("market_return_causal") * F.col("market_return_causal")
    return frame.withColumns(terms) if terms else frame


def beta_stage(frame: DataFrame, layout: S.SeriesLayout) -> DataFrame:
    """Rolling 60-row market beta per asset (one shuffle by asset and
    chunk; rows that carry chunk helpers are re-chunked without a layout
    pass)."""
    if S.IDX in frame.columns:
        rows, w = S.rechunk_rows(frame, before=59, layout=layout)
    else:
        rows, w = S.chunk_rows(frame, before=59, layout=layout)
    rows = rows.withColumn(
        "beta_causal",
        F.try_divide(
            Wn.rolling_sum_zero("raw_market_return_causal", 60, w),
            Wn.rolling_sum_zero("market_return_causal_square", 60, w),
        ),
    )
    return S.finish(rows, keep_helpers=False)


def build_features(
    bars: DataFrame,
    want,
    layout: S.SeriesLayout = S.DEFAULT_LAYOUT,
    extra_specs=(),
    extra_asset=None,
    after: int = 0,
    keep=(),
) -> DataFrame:
    """Compute the requested feature columns for distinct bars.

    ``bars`` must be unique on (asset_id, ts) and carry ``weight`` when a
    market column is requested.  Returns asset_id, ts, ``keep`` and ``want``
    in order.  ``extra_specs`` adds recursive indicator kernels;
    ``extra_asset`` maps names to functions of the per-asset window giving
    further per-asset columns, which may read up to ``after`` rows ahead.
    """
    want, need = _needs(want)
    specs = kernels_for(need) + list(extra_specs)
    need_beta = "beta_causal" in need
    late = _row_columns(need)  # computed last, so that no shuffle carries them
    need = need - late.keys()
    frame = asset_stage(bars, need, specs, layout, extra_asset, after, keep_helpers=need_beta)
    frame = cross_stage(frame, need)
    if need_beta:
        frame = beta_stage(frame, layout)
    frame = frame.withColumns(late) if late else frame
    return S.drop_helpers(frame).select("asset_id", "ts", *keep, *want)


def needs(want):
    """The full set of columns that computing ``want`` involves."""
    return _needs(want)[1]


def feature_set(bars: DataFrame, name: str, layout: S.SeriesLayout = S.DEFAULT_LAYOUT) -> DataFrame:
    return build_features(bars, FEATURE_SETS[name], layout)
