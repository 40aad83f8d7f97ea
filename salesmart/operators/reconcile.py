"""Checks between clean orders, their lines and the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import CENTS


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Clean orders with no clean line: the revenue line-grain totals miss."""
    with_lines = items.select("order_id").distinct()
    return orders.join(with_lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "total_amount", "status"
    )


def orphan_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines, repeats included, whose order or product is missing from
    the clean tables: missing is 'order', 'product' or 'both'."""
    o = orders.select("order_id", F.lit(True).alias("_has_order"))
    p = products.select("product_id", F.lit(True).alias("_has_product"))
    lines = items.join(o, "order_id", "left").join(p, "product_id", "left")
    missing = (
        F.when(F.col("_has_order").isNull() & F.col("_has_product").isNull(), "both")
        .when(F.col("_has_order").isNull(), "order")
        .when(F.col("_has_product").isNull(), "product")
    )
    return (
        lines.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("order_id", "product_id", "quantity", "_source_file", "missing")
    )


def order_line_reconciliation(
    orders: DataFrame, items: DataFrame, products: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Each order's stated total against its lines at catalogue price:
    'match' within ``tolerance``, 'mismatch', or 'unpriced' when either side
    is unknown. Lines are totalled per order before meeting the orders."""
    priced = items.select("order_id", "product_id", "quantity").join(
        products.select("product_id", "price"), "product_id", "left"
    )
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    per_order = priced.groupBy("order_id").agg(
        F.sum(F.when(both, F.col("quantity").cast("decimal(18,0)") * F.col("price").cast(CENTS))).alias(
            "_line_total"
        ),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(both, 1)).alias("priced_lines"),
    )
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id")
    diff = F.col("total_amount").cast(CENTS) - F.col("_line_total")
    verdict = (
        F.when(F.col("_line_total").isNull() | F.col("total_amount").isNull(), "unpriced")
        .when(F.abs(diff) <= F.lit(tolerance), "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "order_id",
        "total_amount",
        F.col("_line_total").cast("double").alias("line_total"),
        "lines",
        "priced_lines",
        diff.cast("double").alias("difference"),
        verdict.alias("verdict"),
    )
