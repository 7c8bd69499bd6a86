"""Bucketing expressions for customer profile values.

Each tier is a ``CASE WHEN`` chain evaluated inside whole-stage codegen.  A null
input gives a null tier (never the top tier); the feature job turns that null
into 0 afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the tiers; the value after the last bound gets
# the last tier number.
MEMBERSHIP_BOUNDS = (100, 500, 1000)  # membership points -> tiers 1, 2, 3, else 4
POINTS_BOUNDS = (100, 500)  # loyalty points -> tiers 1, 2, else 3
LOGIN_BOUNDS = (500,)  # login count -> tier 1, else 2
AGE_BOUNDS = (10, 18, 23, 35, 50, 70)  # age in years -> bands 1..6, else 7


def bucket(value: Column | str, bounds: Sequence[int]) -> Column:
    """1-based position of the first bound that ``value`` is below.

    Values at or above the last bound get ``len(bounds) + 1``; null stays null.
    """
    col = F.col(value) if isinstance(value, str) else value
    expr = F.when(col.isNull(), F.lit(None).cast("int"))
    for i, bound in enumerate(bounds):
        expr = expr.when(col < bound, F.lit(i + 1))
    return expr.otherwise(F.lit(len(bounds) + 1))


def membership_tier(value: Column | str, bounds: Sequence[int] = MEMBERSHIP_BOUNDS) -> Column:
    return bucket(value, bounds)


def points_tier(value: Column | str, bounds: Sequence[int] = POINTS_BOUNDS) -> Column:
    return bucket(value, bounds)


def login_tier(value: Column | str, bounds: Sequence[int] = LOGIN_BOUNDS) -> Column:
    return bucket(value, bounds)


def age_band(value: Column | str, bounds: Sequence[int] = AGE_BOUNDS) -> Column:
    return bucket(value, bounds)
