"""Age from an identity number.

Characters 7-14 of the identity number hold the birth date as ``yyyyMMdd``.
The digits are read as stored (no trimming, no date validation), so odd
numbers give odd ages; an id that is null, shorter than 14 characters or has a
non-digit among characters 7-14 gives a null age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_digits_valid(idno: Column | str) -> Column:
    """True when characters 7-14 exist and are all ASCII digits; null for null."""
    col = F.col(idno) if isinstance(idno, str) else idno
    return (F.length(col) >= 14) & F.substring(col, 7, 8).rlike(r"^[0-9]{8}\z")


def age_on(idno: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Completed years from the birth date in ``idno`` to ``as_of``.

    ``as_of`` defaults to the current date of the query.  One year is taken off
    when the as-of month and day come before the birth month and day.
    """
    col = F.col(idno) if isinstance(idno, str) else idno
    if as_of is None:
        day = F.current_date()
    elif isinstance(as_of, Column):
        day = as_of
    else:
        day = F.lit(str(as_of)).cast("date")
    year = F.substring(col, 7, 4).cast("int")
    birth_md = F.substring(col, 11, 4).cast("int")
    as_of_md = F.month(day) * 100 + F.dayofmonth(day)
    age = F.year(day) - year - F.when(as_of_md < birth_md, 1).otherwise(0)
    return F.when(birth_digits_valid(col), age)
