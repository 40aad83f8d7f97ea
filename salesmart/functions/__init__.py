"""Column expressions shared by every layer: strict parsers, text normalisers,
exact money arithmetic and threshold labels. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from salesmart.functions.money import (
    exact_sum,
    growth_pct,
    money_mean,
    money_sum_or_zero,
    round_half_away,
    sum_of_products,
    truncated_mean,
)
from salesmart.functions.normalize import (
    default_country,
    normalize_code,
    normalize_email,
    normalize_phone,
    trim_spaces,
)
from salesmart.functions.parsing import (
    is_decimal_text,
    is_iso_date_text,
    is_integer_text,
    parse_int,
    parse_iso_date,
    parse_money,
    parse_money_decimal,
    utc_date,
)
from salesmart.functions.tiers import at_least_tiers, below_tiers, high_value_flag

__all__ = [
    "at_least_tiers",
    "below_tiers",
    "default_country",
    "exact_sum",
    "growth_pct",
    "high_value_flag",
    "is_decimal_text",
    "is_integer_text",
    "is_iso_date_text",
    "money_mean",
    "money_sum_or_zero",
    "normalize_code",
    "normalize_email",
    "normalize_phone",
    "parse_int",
    "parse_iso_date",
    "parse_money",
    "parse_money_decimal",
    "round_half_away",
    "sum_of_products",
    "trim_spaces",
    "truncated_mean",
    "utc_date",
]
