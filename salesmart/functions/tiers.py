"""Threshold labels: price tiers, value segments and the high-value flag.

Each label is a ``CASE WHEN`` chain built from a list of bounds, so the
bounds are parameters instead of constants baked into the expression. A NULL
input falls through every comparison to the last label.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col

# Price tiers: below 500 is BUDGET, below 2000 is MID, the rest PREMIUM.
PRICE_TIER_BOUNDS = (500, 2000)
PRICE_TIER_LABELS = ("BUDGET", "MID", "PREMIUM")

# Value segments: at least 1000 SILVER, 5000 GOLD, 10000 PLATINUM, else BRONZE.
CLV_SEGMENT_BOUNDS = (1000, 5000, 10000)
CLV_SEGMENT_LABELS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")

# Orders above this amount (strictly) are high-value.
HIGH_VALUE_AMOUNT = 1000


def below_tiers(c, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """labels[i] for the first bound the value is strictly below; the last
    label otherwise (NULL included)."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = as_col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = c < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def at_least_tiers(c, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """labels[i + 1] for the highest bound the value reaches (>=); labels[0]
    below every bound and for NULL. ``bounds`` ascend."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = as_col(c)
    expr = None
    for bound, label in sorted(zip(bounds, labels[1:]), reverse=True):
        cond = c >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[0]) if expr is not None else F.lit(labels[0])


def high_value_flag(amount, limit: float = HIGH_VALUE_AMOUNT) -> Column:
    """True when the amount is strictly above ``limit``; false for NULL."""
    return F.coalesce(as_col(amount) > F.lit(limit), F.lit(False))
