"""Days on which a carrier's failure rate moved to a new level.

Shipments are summed by carrier and day first. A carrier's days, a few hundred a year, then
go to one task, which finds the cheapest of all ways to divide them into periods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.operators.marts import count_where
from dockyard.rules import DEFAULT_RULES, Rules

#: Divisions whose costs differ by less count as equal.
SAME_COST = 1e-9


def period_starts(shipments: np.ndarray, failed: np.ndarray) -> list[int]:
    """Where the periods of the cheapest division start.

    A period costs the spread of its outcomes around its own rate; each after the first also costs
    2 ln(N) p (1 - p). Of equally cheap divisions, that with the fewest periods wins, then
    the one with the earliest starts.
    """
    n, f = (np.concatenate(([0], np.cumsum(x, dtype=float))) for x in (shipments, failed))
    days, rate = len(shipments), f[-1] / n[-1]
    penalty = 2 * np.log(n[-1]) * rate * (1 - rate)

    def cost(start: int) -> np.ndarray:
        """Of the periods that begin on day ``start``, by their last day."""
        total, bad = n[start + 1:] - n[start], f[start + 1:] - f[start]
        return bad - bad * bad / total

    costs = [cost(start) for start in range(days)]
    cheapest = np.zeros(days + 1)  # of dividing the days from each on into any number of periods
    for start in range(days - 1, -1, -1):
        rest = cheapest[start + 1:] + penalty
        rest[-1] = 0
        cheapest[start] = (costs[start] + rest).min()
    # The same for exactly 1, 2, ... periods, until that is as cheap.
    by_count = [np.array([c[-1] for c in costs] + [np.inf])]
    while by_count[-1][0] > cheapest[0] + SAME_COST:
        rest = by_count[-1]
        by_count.append(np.array([(costs[s] + penalty + rest[s + 1:]).min() for s in range(days)] + [np.inf]))
    starts, left = [0], cheapest[0] + SAME_COST
    for rest in by_count[-2::-1]:
        spent = costs[starts[-1]] + penalty
        after = int(np.argmax(spent + rest[starts[-1] + 1:] <= left))
        left -= spent[after]
        starts.append(starts[-1] + 1 + after)
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = period_starts(days["n"].to_numpy(), days["failed"].to_numpy())
    days["period"] = np.searchsorted(starts, days.index, side="right")
    found = days.groupby(["carrier", "period"], as_index=False).agg(
        first_day=("day", "min"), last_day=("day", "max"), total_shipments=("n", "sum"), failed_shipments=("failed", "sum"))
    return found


def failure_trend_breaks(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each carrier's periods of steady failure rate, one row each."""
    daily = trusted.dropna(subset=["carrier", "shipment_date"]).groupBy(
        "carrier", F.col("shipment_date").alias("day")).agg(
        F.count("*").alias("n"), count_where(F.col("status") == rules.failed_label).alias("failed"))
    periods = daily.groupBy("carrier").applyInPandas(
        _periods, "carrier string, period int, first_day date, last_day date, total_shipments long, failed_shipments long")
    return periods.withColumn("failure_rate", rate_percent(F.col("failed_shipments"), F.col("total_shipments")))
