"""Text normalisers for codes, emails, phones and names.

Spark's ``trim`` removes only the space character (U+0020); tabs and other
white space inside or around a value are kept on purpose, so a name with a
tab stays visibly different from one without.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col


def trim_spaces(c) -> Column:
    """Remove outer spaces only; NULL stays NULL."""
    return F.trim(as_col(c))


def normalize_code(c) -> Column:
    """Status, category and country codes: outer spaces removed, upper case."""
    return F.upper(F.trim(as_col(c)))


def normalize_email(c) -> Column:
    """Outer spaces removed, then lower case. Not validated."""
    return F.lower(F.trim(as_col(c)))


def normalize_phone(c) -> Column:
    """Keep digits and every '+', wherever it stands: 'n/a' becomes ''."""
    return F.regexp_replace(as_col(c), "[^0-9+]", "")


def default_country(c, default: str = "IN") -> Column:
    """NULL becomes ``default``; then normalised like a code. Blank text stays
    blank (''), it is not replaced by the default."""
    return normalize_code(F.coalesce(as_col(c), F.lit(default)))
