"""Click-log line parsing and action weights, as column expressions.

A log line is ``act act_time cust_id good_id browse`` separated by single
spaces.  The split is positional: it cuts at every single space, drops trailing
empty fields (so trailing spaces do not count), keeps leading and inner empty
fields (a doubled space shifts the rest), and ignores fields after the fifth.
A line with fewer than five fields is malformed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_FIELDS = ("act", "act_time", "cust_id", "good_id", "browse")

# Weight of each click-log action in the interaction score; exact, case-sensitive
# match.  Any other token, including BUY and lower-case variants, weighs 8.
ACTION_WEIGHTS = {"BROWSE": 1, "COLLECT": 2, "BUYCAR": 3}
DEFAULT_ACTION_WEIGHT = 8

# A key field is usable when it is a 64-bit decimal integer: optional sign,
# ASCII digits, leading zeros allowed.
DECIMAL_KEY = r"^[+-]?[0-9]+\z"


def split_fields(line: Column | str) -> Column:
    """The line's fields: split at single spaces, trailing empty fields dropped.

    Trailing empty fields come only from trailing spaces, so trimming trailing
    spaces (and nothing else) before the split drops exactly those.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(F.rtrim(col), " ")


def field_count(line: Column | str) -> Column:
    return F.size(split_fields(line))


def parse_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``n_fields`` and the five positional fields as strings.

    Fields past the end of a short line are null; callers keep well-formed
    lines with ``n_fields >= 5`` (see :func:`well_formed`).  Columns named in
    ``keep`` are carried through.

    Each line is split once.  The fields come out of a one-row generator, so
    later filters on them stay above it instead of being rewritten into
    repeated splits of the raw line.
    """
    cols = [F.col(c) for c in keep] + [F.col(line_col)]
    split = df.select(*cols, split_fields(line_col).alias("_parts"))
    parts = F.col("_parts")
    record = F.struct(
        F.size(parts).alias("n_fields"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(LOG_FIELDS)],
    )
    return split.select(*cols, F.inline(F.array(record)))


def well_formed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("n_fields") >= len(LOG_FIELDS))


def decimal_key(field: Column | str) -> Column:
    """The field as a bigint when it is a decimal integer that fits; else null."""
    col = F.col(field) if isinstance(field, str) else field
    return F.when(col.rlike(DECIMAL_KEY), col.try_cast("bigint"))


def click_time(field: Column | str) -> Column:
    """The field as a time without a zone; null if it is in none of the three forms the web hosts write.

    These are ``yyyy-MM-ddTHH:mm:ss``, ``yyyy/MM/dd-HH:mm:ss``, and 13 digits: UTC milliseconds since 1970.
    """
    col = F.col(field) if isinstance(field, str) else field
    day_and_time = F.regexp_replace(col, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})-", "$1-$2-$3T")
    dated = F.when(day_and_time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"), day_and_time)
    seconds = F.when(col.rlike(r"^[0-9]{13}\z"), col).cast("decimal(13,0)") / 1000
    since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.coalesce(dated.try_cast("timestamp_ntz"), since)


def action_weight(
    act: Column | str,
    weights: Mapping[str, int] = ACTION_WEIGHTS,
    default: int = DEFAULT_ACTION_WEIGHT,
) -> Column:
    """Weight of an action token: exact match against ``weights``, else ``default``."""
    col = F.col(act) if isinstance(act, str) else act
    expr = None
    for token, weight in weights.items():
        expr = F.when(col == token, F.lit(weight)) if expr is None else expr.when(col == token, F.lit(weight))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
