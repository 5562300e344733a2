"""Small text helpers for the DuckDB reference SQL kept beside the jobs."""

from __future__ import annotations


def rate_sql(part: str, total: str) -> str:
    """part / total * 100, exact, rounded half away from zero to 2 places, as DECIMAL(38,2)."""
    return (f"CASE WHEN ({total}) > 0 THEN CAST(((20000 * ({part}) + ({total})) // (2 * ({total})))"
            f" AS DECIMAL(38,0)) * 0.01 END")


def money_rate_sql(part: str, total: str) -> str:
    """Like ``rate_sql`` for two-place amounts, computed in cents."""
    return rate_sql(f"CAST(({part}) * 100 AS HUGEINT)", f"CAST(({total}) * 100 AS HUGEINT)")


def money_mean_sql(total: str, count: str) -> str:
    """Mean of two-place amounts from sum and count, rounded half away from zero to cents."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + ({count}))"
            f" // (2 * ({count}))) AS DECIMAL(38,0)) * 0.01 END")
