"""DuckDB SQL fragments that state the column functions independently of
Spark. The DuckDB queries of each module are built from them and tests
compare every Spark job with its DuckDB query."""


def iso_date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def money(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DOUBLE) END)"
    )


def integer(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def cents(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(18,2)) * 100 AS HUGEINT)"


def half_away(num: str, den: str) -> str:
    """num / den rounded to a whole number, halves away from zero."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)"
    )


def exact_sum(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


def sum_or_zero(c: str) -> str:
    return f"CAST(coalesce(sum(CAST({c} AS DECIMAL(18,2))), 0) AS DOUBLE)"


def mean(c: str) -> str:
    return f"CAST({half_away(f'sum({cents(c)})', f'count({c})')} AS DOUBLE) / 100"


def sum_of_products(q: str, p: str) -> str:
    return f"CAST(sum(CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(18,2))) AS DOUBLE)"


def growth(cur: str, prev: str) -> str:
    d = f"({cents(cur)} - {cents(prev)})"
    return f"CAST({half_away(f'{d} * 10000', cents(prev))} AS DOUBLE) / 100"


def ratio_cents(num: str, den: str) -> str:
    return f"CAST({half_away(cents(num), den)} AS DOUBLE) / 100"


def utc(ts: str) -> str:
    """A landing time as a plain UTC timestamp."""
    return f"timezone('UTC', {ts})"


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"
