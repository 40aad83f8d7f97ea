"""How likely each customer is to buy again soon, learned from past orders.

The model is trained on earlier days: what a customer looked like on such a day, and whether an
order followed within the horizon. One day lies a horizon back, the newest whose outcome is known;
one lies a year back, in the same season as the time to predict. Nothing dated on or after the day of
the prediction enters the features, the outcomes that the model learns, or the model itself.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import as_date_col, new_run_dir

HORIZON_DAYS = 90
#: Orders so far, and the days since the last and since the first of them.
FEATURES = ("orders", "recency", "tenure")


def customers_on_days(orders: DataFrame, days: Sequence[Column], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per day and customer with an order dated before it: the features known on that
    day, and ``bought_again``, whether an order is dated from that day up to, not including,
    ``horizon_days`` later. Counts and spans are logarithms.

    All days share one scan and one shuffle, which carries sums per customer, not orders."""
    day, date = F.col("day"), F.col("order_date")
    before, age = date < day, F.datediff(day, date)
    seen = (
        orders.where("order_date is not null and customer_id is not null")
        .select("customer_id", "order_date", F.explode(F.array(*days)).alias("day"))
        .where(date < F.date_add(day, horizon_days))
        .groupBy("day", "customer_id")
        .agg(
            F.count_if(before).alias("orders"),
            F.min(F.when(before, age)).alias("recency"),
            F.max(F.when(before, age)).alias("tenure"),
            F.coalesce(F.bool_or(~before), F.lit(False)).alias("bought_again"),
        )
        .where("orders > 0")
    )
    return seen.select("day", "customer_id", "bought_again", *(F.log1p(c).alias(c) for c in FEATURES))


def repurchase_scores(orders: DataFrame, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``customer_id, probability, bought_again`` of every customer with an order dated before
    ``as_of``: the learned chance of another order within ``horizon_days`` from that day on, and
    whether there was one.

    Without past outcomes of both kinds there is nothing to learn from, and everybody gets the
    share of customers who bought again, counted with one more of each kind."""
    spark = orders.sparkSession
    as_of = as_date_col(as_of)
    path = new_run_dir(spark, "repurchase")
    last, year_ago = F.date_sub(as_of, horizon_days), F.add_months(as_of, -12)
    customers_on_days(orders, [as_of, last, F.least(last, year_ago)], horizon_days).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    now, past = rows.where(F.col("day") == as_of), rows.where(F.col("day") < as_of)
    bought, not_bought = past.agg(F.count_if("bought_again"), F.count_if(~F.col("bought_again"))).first()
    if not bought or not not_bought:
        share = F.lit((bought + 1) / (bought + not_bought + 2))
        return now.select("customer_id", share.alias("probability"), "bought_again")
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = features.transform(past).withColumn("label", F.col("bought_again").cast("double"))
    # A model just fitted holds its training summary, and with that the session, which can't be sent
    # to tasks once the session has observed a write. A stored model holds neither.
    LogisticRegression(regParam=1e-4).fit(labelled).save(f"{path}/model")
    model = LogisticRegressionModel.load(f"{path}/model")
    scored = model.transform(features.transform(now))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"), "bought_again")
