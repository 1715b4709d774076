"""Column helpers: matching, calendar arithmetic and designations."""

from vaultlens.functions.dates import as_of_column, date_label, days_between, delay, month_label
from vaultlens.functions.designations import designation, designation_key, name_remainder, related_pattern
from vaultlens.functions.matching import full_match, like_pattern, matches, matches_any, name_equals

__all__ = [
    "as_of_column",
    "date_label",
    "days_between",
    "delay",
    "designation",
    "designation_key",
    "full_match",
    "like_pattern",
    "matches",
    "matches_any",
    "month_label",
    "name_equals",
    "name_remainder",
    "related_pattern",
]
