"""Strict parsers for the text the landing feeds carry.

The feeds keep every payload value as the text that was sent, so parsing is
explicit and never raises: text that does not have the expected form becomes
NULL and the row is kept. This holds whatever the session's ANSI setting is,
because each parser guards its cast with a pattern and uses ``try_*``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col

# Exactly yyyy-MM-dd, ASCII digits only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits, optional fraction. No
# thousands separators, exponents, NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Leading or trailing white space, removed before a number is read.
OUTER_WHITESPACE = r"^\s+|\s+$"

MICROS_PER_DAY = 86_400_000_000


def is_iso_date_text(c) -> Column:
    """True when the text is yyyy-MM-dd and names a real calendar day."""
    return parse_iso_date(c).isNotNull()


def parse_iso_date(c) -> Column:
    """The date written as exactly yyyy-MM-dd, else NULL ('2023-02-30',
    '2023-7-4', '14-07-2023' and junk all give NULL)."""
    c = as_col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def _strip(c) -> Column:
    return F.regexp_replace(as_col(c), OUTER_WHITESPACE, "")


def is_decimal_text(c) -> Column:
    """True when the text, outer white space aside, is a finite decimal."""
    return parse_money_decimal(c).isNotNull()


def parse_money_decimal(c, scale: int = 2) -> Column:
    """The text as a decimal rounded half away from zero to ``scale`` places
    on its written digits (so '1.005' gives 1.01, never a binary-float 1.00).
    NULL for 'NaN', '1,299.00', 'abc', '' and the like."""
    t = _strip(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal(38,{scale})"))


def parse_money(c) -> Column:
    """``parse_money_decimal`` as a double, the stored type of money."""
    return parse_money_decimal(c).cast("double")


def is_integer_text(c) -> Column:
    return as_col(c).rlike(INTEGER_PATTERN)


def parse_int(c) -> Column:
    """An int for an optional sign and digits, else NULL ('', '1.5', 'two')."""
    c = as_col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
