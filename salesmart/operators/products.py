"""Product analyses over clean order lines and products.

Lines are joined only to what each analysis needs: the product for price and
category, the order for its month. Grouping happens on product_id and the
descriptive columns are joined back afterwards, on one row per product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money_mean, sum_of_products, utc_date
from salesmart.functions.money import CENTS
from salesmart.operators.customers import dated
from salesmart.operators.marts import line_totals, lines_with_orders, priced


def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Clean products that appear on no clean order line (an anti join)."""
    # Distinct line products first: a best-selling product collapses to one
    # row map-side instead of filling one task of the anti join.
    sold = items.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category", "price", "price_tier"
    )


# Products of one order paired within a single join task at most.
PAIR_SLICE_SIZE = 1024


def product_pair_cooccurrence(
    items: DataFrame, min_orders: int = 10, slice_size: int = PAIR_SLICE_SIZE
) -> DataFrame:
    """Orders containing both products of each unordered pair, for pairs
    seen together on at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its products does, so
    lines of rarer products are dropped before pairing (exact pruning). Pairs
    are formed by a self join on the order, salted for large orders: an order
    with more than ``slice_size`` products is cut into slices, each product
    sits in one slice on the left side and is repeated in every slice on the
    right, so every pair is formed exactly once and no task pairs more than
    one slice of an order. Pair counts are partially aggregated before the
    shuffle.
    """
    baskets = items.select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = support.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(slice_size))).cast("int").alias("_slices")
    )
    sliced = kept.join(sizes, "order_id")
    a = sliced.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("_slices")).cast("int").alias("_slice"),
    )
    b = sliced.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
    )
    pairs = (
        a.join(b, ["order_id", "_slice"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b"
    )


def _priced_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    return lines_with_orders(items, orders).join(
        products.select("product_id", "category", "price", "price_tier"), "product_id", "left"
    )


def product_monthly_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, catalogue revenue and orders per product and month. Lines get
    their month from the order, are reduced per product and month, and only
    then meet the catalogue price."""
    lines = lines_with_orders(items, orders).where(F.col("order_year").isNotNull())
    totals = line_totals(lines, ("product_id", "order_year", "order_month"))
    return priced(totals, products).select(
        "product_id",
        "order_year",
        "order_month",
        F.col("units_sold").alias("units"),
        F.col("product_revenue").alias("line_revenue"),
        F.col("order_count").alias("orders"),
    )


def category_price_stats(products: DataFrame) -> DataFrame:
    """Per cleaned category (NULL and '' each a group): product count, price
    range and mean, and products per price tier."""
    def tier(t):
        return F.count(F.when(F.col("price_tier") == t, 1)).alias(t.lower())

    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        money_mean("price").alias("avg_price"),
        tier("BUDGET"),
        tier("MID"),
        tier("PREMIUM"),
    )


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Names (ignoring case and outer spaces) used by several product ids."""
    return (
        products.withColumn("name_key", F.lower(F.trim("product_name")))
        .groupBy("name_key")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("category").alias("categories"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("products") >= 2)
    )


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders by number of lines (0 for none), with their mean amount and
    units."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    return (
        joined.withColumn("lines", F.coalesce("lines", F.lit(0)).cast("long"))
        .groupBy("lines")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_mean("total_amount").alias("avg_order_value"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        )
    )


def revenue_by_category_month(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue revenue, units and orders per month and category."""
    lines = _priced_lines(items, orders, products).where(
        F.col("order_year").isNotNull() & F.col("category").isNotNull()
    )
    return lines.groupBy("order_year", "order_month", "category").agg(
        F.sum("quantity").cast("long").alias("units"),
        sum_of_products("quantity", "price").alias("line_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_products_per_category(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Products ranked by catalogue revenue within their category; rank <= n,
    ties kept. Lines are reduced per product before the catalogue join, and
    the rank filter lets Spark keep only each partition's top n per category
    before the window's shuffle."""
    sales = priced(line_totals(items), products, ("category", "product_name")).where(
        F.col("category").isNotNull()
    )
    ranked = sales.withColumn(
        "category_rank",
        F.rank().over(Window.partitionBy("category").orderBy(F.desc_nulls_last("product_revenue"))),
    ).where(F.col("category_rank") <= n)
    return ranked.select(
        "category",
        "product_id",
        "product_name",
        "units_sold",
        "product_revenue",
        "order_count",
        "category_rank",
    )


def price_tier_summary(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products, units, catalogue revenue and orders per price tier; lines of
    unknown products form the NULL tier."""
    lines = items.select("order_id", "product_id", "quantity").join(
        products.select("product_id", "price", "price_tier"), "product_id", "left"
    )
    return lines.groupBy("price_tier").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("long").alias("units"),
        sum_of_products("quantity", "price").alias("line_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


RETURNED_STATUSES = ("RETURNED", "CANCELLED")


def returns_rate_by_product(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product on lines of known orders: units, units on orders whose
    cleaned status is RETURNED or CANCELLED, and their share of the units
    (NULL when the product has no units)."""
    lines = items.select("order_id", "product_id", "quantity").join(
        orders.select("order_id", "status"), "order_id"
    )
    returned = F.when(F.col("status") == "RETURNED", F.col("quantity"))
    cancelled = F.when(F.col("status") == "CANCELLED", F.col("quantity"))
    per = lines.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(returned), F.lit(0)).cast("long").alias("returned_units"),
        F.coalesce(F.sum(cancelled), F.lit(0)).cast("long").alias("cancelled_units"),
    )
    return per.withColumn(
        "return_rate",
        F.when(
            F.col("units") != 0,
            (F.col("returned_units") + F.col("cancelled_units")) / F.col("units"),
        ),
    )


def product_revenue_at_sale_price(items: DataFrame, orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Each product's sales at the list price of the order day, and at today's.
    ``prices`` are the periods of ``product_price_history``; sales before the
    first one take its price. Lines are summed per product and day before they
    meet the prices, so a best seller brings one row per day."""
    days = dated(orders).select("order_id", "order_date")
    sold = items.join(days, "order_id").groupBy("product_id", "order_date").agg(F.sum("quantity").alias("quantity"))
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    periods = prices.select(
        "product_id",
        F.col("price").alias("sale_price"),
        F.when(F.row_number().over(by_time) > 1, utc_date("valid_from")).alias("since"),
        utc_date("valid_to").alias("until"),
    )
    today = prices.where("is_current").select("product_id", F.col("price").alias("current_price"))
    in_force = (F.col("since").isNull() | (F.col("since") <= F.col("order_date"))) & (
        F.col("until").isNull() | (F.col("order_date") < F.col("until"))
    )
    sums = sold.join(periods, "product_id").where(in_force).join(today, "product_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        sum_of_products("quantity", "sale_price").alias("revenue_at_sale_price"),
        sum_of_products("quantity", "current_price").alias("revenue_at_current_price"),
    )
    difference = F.col("revenue_at_sale_price").cast(CENTS) - F.col("revenue_at_current_price").cast(CENTS)
    return sums.withColumn("difference", difference.cast("double"))


def repeat_purchase_interval_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Median days between a customer's consecutive purchases in a category. An
    order is one purchase in each category among its lines. Purchases are
    counted per day first: those of one day are 0 days apart, and only days
    are put in order."""
    categories = products.where(F.col("category").isNotNull()).select("product_id", "category")
    bought = items.join(categories, "product_id").select("order_id", "category").distinct()
    daily = bought.join(dated(orders), "order_id").groupBy("category", "customer_id", "order_date").agg(F.count("*").alias("n"))
    before = F.lag("order_date").over(Window.partitionBy("category", "customer_id").orderBy("order_date"))
    gaps = daily.withColumn("days", F.date_diff("order_date", before)).select(
        "category",
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                F.struct("days", F.when(F.col("days").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("times")),
            )
        ).alias("gap"),
    ).select("category", "customer_id", "gap.*").where("times > 0")
    customers = gaps.select("category", "customer_id").distinct().groupBy("category").agg(F.count("*").alias("repeat_customers"))
    lengths = gaps.groupBy("category", "days").agg(F.sum("times").alias("times"))
    medians = lengths.groupBy("category").agg(
        F.sum("times").alias("repeat_purchases"), F.percentile("days", 0.5, F.col("times")).alias("median_days")
    )
    return medians.join(customers, "category").select("category", "repeat_purchases", "repeat_customers", "median_days")
