"""Repurchase scores: what is known on a day, no look into the future, and useful ranks."""

import datetime as dt
import math
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesmart.jobs.inputs import Inputs
from salesmart.operators.repurchase import customers_on_days, repurchase_scores

AS_OF = dt.date(2024, 10, 1)
SCHEMA = "order_id string, customer_id string, order_date date"


def day(back):
    return AS_OF - dt.timedelta(days=back)


def test_what_is_known_on_a_day(spark):
    rows = [
        ("1", "a", day(10)), ("2", "a", day(100)), ("3", "a", day(-89)),  # buys again on the last day that counts
        ("4", "b", day(5)), ("5", "b", day(-90)),  # a day too late
        ("6", "c", AS_OF),  # no order before
        ("7", "d", None), ("8", None, day(3)), ("9", "e", day(1)), ("9", "e", day(1)),
    ]
    found = customers_on_days(spark.createDataFrame(rows, SCHEMA), [F.lit(AS_OF)]).collect()
    known = {r.customer_id: (r.bought_again, *(round(math.expm1(r[c])) for c in ("orders", "recency", "tenure"))) for r in found}
    assert known == {"a": (True, 2, 10, 100), "b": (False, 1, 5, 5), "e": (False, 2, 1, 1)}


def test_later_orders_change_no_probability(spark):
    rng = random.Random(1)
    past = [(str(k), f"c{rng.randint(1, 60)}", day(rng.randint(1, 700))) for k in range(600)]
    later = [(f"n{k}", f"c{rng.randint(1, 80)}", day(-rng.randint(0, 200))) for k in range(300)]
    alone, known = (repurchase_scores(spark.createDataFrame(rows, SCHEMA), AS_OF).toPandas().set_index("customer_id").sort_index() for rows in (past, past + later))
    assert alone.index.equals(known.index)
    assert (alone.probability - known.probability).abs().max() < 1e-12
    assert not alone.bought_again.any() and known.bought_again.any()


def test_scores_after_an_observed_write(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert counted.get == {"rows": 3}
    rng = random.Random(2)
    rows = [(str(k), f"c{rng.randint(1, 60)}", day(rng.randint(1, 700))) for k in range(600)]
    found = repurchase_scores(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()
    assert {r.customer_id for r in found} == {r[1] for r in rows} and all(0 < r.probability < 1 for r in found)


def test_nothing_to_learn_from(spark):
    found = repurchase_scores(spark.createDataFrame([("1", "a", day(3))], SCHEMA), AS_OF).collect()
    assert [tuple(r) for r in found] == [("a", 0.5, False)]
    assert repurchase_scores(spark.createDataFrame([], SCHEMA), AS_OF).count() == 0


def ranked_right(scores, bought):
    """Share of pairs of a buyer and a non-buyer in which the buyer has the higher score."""
    buyers = bought.sum()
    return (scores.rank()[bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(bought) - buyers))


def test_scores_are_useful(spark, data_dir):
    orders = Inputs(spark, f"{data_dir}/sf0.01").orders
    found = repurchase_scores(orders, AS_OF).toPandas().set_index("customer_id")
    counts = orders.where(F.col("order_date") < F.lit(AS_OF)).groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    assert set(found.index) == set(counts.index) and found.probability.between(0, 1).all()
    by_count = ranked_right(counts.loc[found.index], found.bought_again)
    assert ranked_right(found.probability, found.bought_again) >= by_count - 0.02
    assert abs(found.probability.mean() - found.bought_again.mean()) < 0.15
