"""Shared pieces of the checking SQL (DuckDB dialect) that tests run beside
the Spark jobs: the distinct bars with NaN and infinities as NULL."""

DOUBLES = ["trade_count", "open", "high", "low", "close", "volume", "vwap", "target"]


def finite_select(table: str) -> str:
    cols = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in DOUBLES)
    return f"SELECT DISTINCT ts, asset_id, {cols} FROM {table}"


DISTINCT_BARS_CTE = f"bars AS ({finite_select('train_bars')})"
