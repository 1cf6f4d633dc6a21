"""Fee yield calculations and labels for their time windows."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from poolscope.functions.times import MINUTES_PER_DAY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def window_label(minutes: int) -> str:
    """Format a window duration in the largest unit that divides it evenly: ``5m``, ``90m``, ``6h``, ``1d``."""
    if minutes < 1:
        raise ValueError(f"A window lasts at least one minute, not {minutes}.")
    units = {"d": MINUTES_PER_DAY, "h": 60, "m": 1}
    return next(
        f"{minutes // size}{unit}"
        for unit, size in units.items()
        if minutes % size == 0
    )


def daily_yield(fees: str, liquidity: str, minutes: int) -> str:
    """Build SQL for the fees earned over ``minutes``, extrapolated to a day, as a percentage of ``liquidity``.

    With zero liquidity, the result is infinity with the sign of the fees, or null if the fees are also zero.
    """
    return f"""CASE
        WHEN ({liquidity}) != 0 THEN {fees} * {100 * MINUTES_PER_DAY / minutes}D / ({liquidity})
        WHEN ({liquidity}) = 0 AND {fees} != 0 THEN {fees} * double('Infinity')
    END"""


def daily_yields(fees: np.ndarray, liquidity: np.ndarray, minutes: int) -> np.ndarray:
    """Compute ``daily_yield`` on NumPy arrays, with NaN representing null."""
    with np.errstate(all="ignore"):
        return np.where(
            liquidity == 0,
            fees * np.inf,
            fees * (100 * MINUTES_PER_DAY / minutes) / liquidity,
        )


def adjusted_daily_yield(
    fees: str, liquidity: str, deviation: str, minutes: int
) -> str:
    """Build SQL for the daily yield with the liquidity deviation added to the denominator, to penalise volatile pools."""
    return daily_yield(fees, f"{liquidity} + {deviation}", minutes)


def funded_daily_yield(fees: str, liquidity: str, minutes: int) -> str:
    """Build SQL that returns the daily yield when liquidity is positive, and null otherwise."""
    return f"if({liquidity} > 0, {daily_yield(fees, liquidity, minutes)}, NULL)"
