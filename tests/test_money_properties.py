"""Money arithmetic against Python's decimal module on generated values:
parsing rounds half away from zero on the written digits, means and growth
round exactly on whole cents."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import growth_pct, money_mean, parse_money

CENT = Decimal("0.01")

amount_text = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}.{frac}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.integers(0, 10**9),
    st.from_regex(r"[0-9]{1,4}", fullmatch=True),
    st.sampled_from(["", " ", "  "]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=20))
def test_parse_money_matches_decimal(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t")).collect()]
    expected = [float(Decimal(t.strip()).quantize(CENT, rounding=ROUND_HALF_UP)) for t in texts]
    assert got == expected


cents = st.integers(-(10**9), 10**9)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=30))
def test_mean_rounds_on_whole_cents(spark, values):
    df = spark.createDataFrame([(v / 100,) for v in values], "a double")
    got = df.agg(money_mean("a")).first()[0]
    exact = (Decimal(sum(values)) / Decimal(len(values)) / 100).quantize(CENT, rounding=ROUND_HALF_UP)
    assert got == float(exact)


@settings(max_examples=25, deadline=None)
@given(cents, cents)
def test_growth_rounds_on_whole_cents(spark, a, b):
    df = spark.createDataFrame([(a / 100, b / 100)], "a double, b double")
    got = df.select(growth_pct(F.col("a"), F.col("b"))).first()[0]
    if b == 0:
        assert got is None
    else:
        exact = ((Decimal(a) - Decimal(b)) / Decimal(b) * 100).quantize(CENT, rounding=ROUND_HALF_UP)
        assert got == float(exact)
