"""Declared schemas of every stored layer.

Landing files are always read under these schemas, never inferred: inference
would turn a phone such as 098765-43210 into a number or drop a '+'. Payload
columns are text; parsing happens in silver.
"""

from pyspark.sql import types as T

S = T.StringType()

ORDER_PAYLOAD = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "total_amount",
    "status",
    "quantity",
)
ORDER_ITEM_PAYLOAD = ("order_id", "product_id", "quantity")
CUSTOMER_PAYLOAD = ("customer_id", "email", "full_name", "phone", "country_code")
PRODUCT_PAYLOAD = ("product_id", "product_name", "category", "price", "attributes", "tags")

PRODUCT_ATTRIBUTES = T.StructType(
    [
        T.StructField("brand", S),
        T.StructField("color", S),
        T.StructField("weight_kg", T.DoubleType()),
    ]
)


def _text(cols):
    return T.StructType([T.StructField(c, S) for c in cols])


ORDER_FILE_SCHEMA = _text(ORDER_PAYLOAD)
ORDER_ITEM_FILE_SCHEMA = _text(ORDER_ITEM_PAYLOAD)
CUSTOMER_FILE_SCHEMA = _text(CUSTOMER_PAYLOAD)
PRODUCT_FILE_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in PRODUCT_PAYLOAD[:4]]
    + [
        T.StructField("attributes", PRODUCT_ATTRIBUTES),
        T.StructField("tags", T.ArrayType(S)),
    ]
)

# The key column of each feed and its payload columns, by source name.
FEEDS = {
    "orders": ("order_id", ORDER_PAYLOAD),
    "order_items": ("order_id", ORDER_ITEM_PAYLOAD),
    "customers": ("customer_id", CUSTOMER_PAYLOAD),
    "products": ("product_id", PRODUCT_PAYLOAD),
}

FILE_SCHEMAS = {
    "orders": ORDER_FILE_SCHEMA,
    "order_items": ORDER_ITEM_FILE_SCHEMA,
    "customers": CUSTOMER_FILE_SCHEMA,
    "products": PRODUCT_FILE_SCHEMA,
}

AUDIT_COLUMNS = ("_ingestion_timestamp", "_source_file", "_source_name")


def landing_schema(source_name: str) -> T.StructType:
    """A landing table's columns: the payload plus the landed file's path
    (``source_file``) and landing time (``landed_at``)."""
    return T.StructType(
        list(FILE_SCHEMAS[source_name].fields)
        + [T.StructField("source_file", S), T.StructField("landed_at", T.TimestampType())]
    )


def bronze_schema(source_name: str) -> T.StructType:
    """Payload columns plus the three audit columns."""
    return T.StructType(
        list(FILE_SCHEMAS[source_name].fields)
        + [
            T.StructField("_ingestion_timestamp", T.TimestampType()),
            T.StructField("_source_file", S),
            T.StructField("_source_name", S),
        ]
    )


MONTHLY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("order_year", S),
        T.StructField("order_month", S),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("max_order_value", T.DoubleType()),
        T.StructField("_gold_timestamp", T.TimestampType()),
    ]
)

TOP_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("category", S),
        T.StructField("price_tier", S),
        T.StructField("units_sold", T.LongType()),
        T.StructField("product_revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("revenue_rank", T.IntegerType()),
        T.StructField("_gold_timestamp", T.TimestampType()),
    ]
)

CUSTOMER_CLV_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("full_name", S),
        T.StructField("email", S),
        T.StructField("country_code", S),
        T.StructField("lifetime_value", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("first_order_date", T.DateType()),
        T.StructField("last_order_date", T.DateType()),
        T.StructField("clv_segment", S),
        T.StructField("_gold_timestamp", T.TimestampType()),
    ]
)

# Gold tables, their partition columns and the column each is clustered on.
GOLD_TABLES = {
    "monthly_revenue": (MONTHLY_REVENUE_SCHEMA, ("order_year", "order_month"), None),
    "top_products": (TOP_PRODUCTS_SCHEMA, ("category",), "revenue_rank"),
    "customer_clv": (CUSTOMER_CLV_SCHEMA, ("clv_segment",), "lifetime_value"),
}
