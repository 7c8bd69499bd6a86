"""Column expressions used by the recall jobs; all stay inside the JVM."""

from shelfwise.functions.clicklog import (
    ACTION_WEIGHTS,
    DEFAULT_ACTION_WEIGHT,
    LOG_FIELDS,
    action_weight,
    click_time,
    decimal_key,
    field_count,
    parse_lines,
    split_fields,
    well_formed,
)
from shelfwise.functions.identity import age_on, birth_digits_valid
from shelfwise.functions.tiers import age_band, bucket, login_tier, membership_tier, points_tier

__all__ = [
    "ACTION_WEIGHTS",
    "DEFAULT_ACTION_WEIGHT",
    "LOG_FIELDS",
    "action_weight",
    "age_band",
    "age_on",
    "birth_digits_valid",
    "bucket",
    "click_time",
    "decimal_key",
    "field_count",
    "login_tier",
    "membership_tier",
    "parse_lines",
    "points_tier",
    "split_fields",
    "well_formed",
]
