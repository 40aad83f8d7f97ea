"""Exact money arithmetic.

Money is stored as a double rounded to cents, but every aggregate works in
``decimal`` so that sums are exact to the cent and independent of row order,
and every rounded ratio is computed on whole cents with halves rounded away
from zero. Binary floating point never decides a rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col

CENTS = "decimal(38,2)"
WHOLE = "decimal(38,0)"
#: From here on a double has no cents, and division as doubles loses nothing.
NO_CENTS = 2.0**53 / 100


def _cents(c) -> Column:
    """A money value as a whole number of cents."""
    return (as_col(c).cast(CENTS) * 100).cast(WHOLE)


def round_half_away(num, den) -> Column:
    """num / den rounded to a whole number, halves away from zero, for whole
    numbers num and den. NULL when den is 0 or NULL. Exact: it uses only
    integer remainders, never a rounded quotient."""
    num, den = as_col(num).cast(WHOLE), as_col(den).cast(WHOLE)
    top = F.abs(num) * 2 + F.abs(den)
    bottom = F.abs(den) * 2
    quotient = ((top - top % bottom) / bottom).cast(WHOLE)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (num != 0), -quotient).otherwise(quotient)
    return F.when(den != 0, signed)


def _divide_money(num, den) -> Column:
    """num / den for money num and a whole number den, rounded half away from zero to cents; NULL
    when den is 0 or NULL."""
    large = F.abs(num.cast("double")) >= NO_CENTS
    exact = (round_half_away(_cents(F.when(~large, num)), den) / 100).cast("double")
    return F.when(large, F.try_divide(num.cast("double"), as_col(den).cast("double"))).otherwise(exact)


def exact_sum(c) -> Column:
    """Aggregate: sum of non-NULL money, exact to the cent; NULL if none."""
    return F.sum(as_col(c).cast(CENTS)).cast("double")


def money_sum_or_zero(c) -> Column:
    """Aggregate: like ``exact_sum`` but 0 when there is nothing to add."""
    return F.coalesce(F.sum(as_col(c).cast(CENTS)), F.lit(0).cast(CENTS)).cast("double")


def sum_of_products(quantity, price) -> Column:
    """Aggregate: sum of quantity x price over rows where both are non-NULL,
    exact, so rounding to cents happens once at the end; NULL if none."""
    return F.sum(as_col(quantity).cast("decimal(18,0)") * as_col(price).cast(CENTS)).cast(
        "double"
    )


def money_mean(c) -> Column:
    """Aggregate: mean of non-NULL money rounded half away from zero to cents;
    NULL if none."""
    amount = as_col(c).cast(CENTS)
    return _divide_money(F.sum(amount), F.count(amount))


def ratio_to_cents(num, den) -> Column:
    """num / den for money num and a count den, rounded half away from zero
    to cents; NULL when den is 0 or NULL."""
    return _divide_money(as_col(num), den)


def truncated_mean(c) -> Column:
    """Aggregate: integer mean with the remainder dropped, truncated toward
    zero, as an integer AVG does in many SQL engines."""
    x = as_col(c).cast("long")
    total, n = F.sum(x), F.count(x)
    q = (F.abs(total) - F.abs(total) % n) / n
    return F.when(n > 0, F.when(total < 0, -q).otherwise(q).cast("long"))


def growth_pct(current, previous) -> Column:
    """(current - previous) / previous x 100 on cent values, rounded half
    away from zero to 2 places; NULL when previous is NULL or 0."""
    now, before = as_col(current).cast("double"), as_col(previous).cast("double")
    large = F.greatest(F.abs(now), F.abs(before)) >= NO_CENTS
    last = _cents(F.when(~large, as_col(previous)))
    exact = (round_half_away((_cents(F.when(~large, as_col(current))) - last) * 10000, last) / 100).cast("double")
    return F.when(large, F.round(F.try_divide(now - before, before) * 100, 2)).otherwise(exact)
