"""Customer values and product totals, kept current batch by batch.

A batch's orders or lines replace earlier versions. The old versions are subtracted from the totals
of their customers or products and the new ones added, so a batch costs what it changes, not the
whole history. First and last order dates can't be subtracted: they are looked up again only for
customers who lost one of them.

Every table is stored as changes: a batch appends the rows it changes in a folder of its own, and
of several rows for a key the newest batch's count. A batch repeated after a failure replaces what
it had written; one that has finished is left as it is. Batches come in the order of their names.
The totals, most of whose keys many batches change, are also stored whole every few batches, so that
a batch need not read all changes since the first.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import at_least_tiers
from salesmart.functions.money import CENTS, ratio_to_cents
from salesmart.functions.tiers import CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS
from salesmart.operators import silver
from salesmart.operators.dedup import LOAD_ORDER, rows_of_newest_file
from salesmart.operators.key_filter import rows_of_keys
from salesmart.operators.marts import CUSTOMER_FIELDS, priced
from salesmart.plans.incremental import landing_days
from salesmart.session import as_timestamp_col, storage_root
from salesmart.sources.tables import file_system, path_exists

#: Totals are stored whole after so many batches of changes.
BATCHES_PER_COPY = 4
VERSION = "_ingestion_timestamp timestamp, _source_file string"
VALUE_COLUMNS = (
    "full_name", "email", "country_code", "lifetime_value", "total_orders",
    "avg_order_value", "first_order_date", "last_order_date", "clv_segment",
)
PRODUCT_COLUMNS = ("product_name", "category", "price_tier", "units_sold", "product_revenue", "order_count")


class StoredChanges:
    """Rows by key, stored as the changes of each batch."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema

    def rows(self) -> DataFrame:
        """All rows as they were written, with their ``batch``."""
        schema = f"{self.schema}, batch string"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def current(self, keys: DataFrame | None = None, before: str | None = None) -> DataFrame:
        """The newest rows of each key, or of ``keys`` only, as of the batches ``before`` one."""
        rows = self.rows()
        copied = [b for b in self._names(self._copies) if before is None or b < before]
        if copied:
            copy = self.spark.read.schema(rows.schema).parquet(f"{self._copies}/batch={copied[-1]}")
            rows = rows.where(F.col("batch") > copied[-1]).unionByName(copy.withColumn("batch", F.lit(copied[-1])))
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        if keys is not None:
            rows = rows_of_keys(rows, keys, self.key)
        return rows_of_newest_file(rows, self.key, ("batch",)).drop("batch")

    def write(self, rows: DataFrame, batch: str) -> DataFrame:
        """Store a batch's rows and read them back."""
        names = [c for c in self.rows().columns if c != "batch"]
        rows.select(names).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        return self.rows().where(F.col("batch") == batch).drop("batch")

    def replace(self, incoming: DataFrame, landed: DataFrame, batch: str) -> tuple[DataFrame, DataFrame]:
        """Store those keys of ``incoming`` that landed later than what is stored; returns them, and
        the rows that they replace. ``landed`` holds the keys to look for, and maybe others."""
        known = self.current(landed, before=batch).checkpoint()
        stored = known.groupBy(self.key).agg(F.max(F.struct(*LOAD_ORDER)).alias("_stored"))
        newer = F.col("_stored").isNull() | (F.struct(*LOAD_ORDER) > F.col("_stored"))
        fresh = self.write(incoming.join(stored, self.key, "left").where(newer), batch)
        return fresh, known.join(fresh.select(self.key), self.key, "left_semi")

    @property
    def _copies(self) -> str:
        return f"{self.path}-whole"

    def _names(self, path: str) -> list[str]:
        """The finished batches with a folder in ``path``, in order."""
        fs, place = file_system(self.spark, path)
        names = [f.getPath().getName() for f in fs.listStatus(place)] if fs.exists(place) else []
        return sorted(n.removeprefix("batch=") for n in names if path_exists(self.spark, f"{path}/{n}/_SUCCESS"))

    def copy_whole(self) -> None:
        """Store the newest row of every key, if enough batches came since that was done last."""
        copied = self._names(self._copies)
        since = [b for b in self._names(self.path) if not copied or b > copied[-1]]
        if len(since) >= BATCHES_PER_COPY:
            self.current().write.mode("overwrite").parquet(f"{self._copies}/batch={since[-1]}")

    def finished(self, batch: str) -> bool:
        return path_exists(self.spark, f"{self.path}/batch={batch}/_SUCCESS")


def signed(fresh: DataFrame, replaced: DataFrame) -> DataFrame:
    """A batch's rows with ``sign`` 1, and with -1 those that they replace."""
    return fresh.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))


class KeptTable:
    """A stored table of totals with one row per key. ``columns`` are what readers see, ``sums`` what
    later batches go on from, and ``count`` is the column that is 0 once a key has nothing left."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, columns: Sequence[str], sums: Sequence[str], count: str):
        schema = f"{key} string, {schema}, _gold_timestamp timestamp, change string"
        self.stored = StoredChanges(spark, path, key, schema)
        self.key, self.columns, self.sums, self.count = key, columns, sums, count

    def table(self) -> DataFrame:
        return self._present(self.stored.current()).select(self.key, *self.columns, "_gold_timestamp")

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col(self.count) > 0)

    def before(self, keys: DataFrame, batch: str) -> DataFrame:
        """The rows of ``keys`` as earlier batches left them, each as a struct ``was``."""
        rows = self._present(self.stored.current(keys, before=batch))
        return rows.select(self.key, F.struct(*[c for c in rows.columns if c != self.key]).alias("was"))

    def merge(self, rows: DataFrame, batch: str, run_ts=None) -> None:
        """Store the rows that differ from what they were. One whose visible columns hold the same
        values keeps its time."""

        def differ(names: Sequence[str]) -> Column:
            return ~F.struct(*names).eqNullSafe(F.struct(*[F.col(f"was.{c}") for c in names]))

        change = (
            F.when(F.col("was").isNull(), F.when(F.col(self.count) > 0, "added"))
            .when(F.col(self.count) == 0, "removed")
            .when(differ(self.columns), "changed")
            .when(differ(self.sums), "same")
        )
        changed = rows.withColumn("change", change).where("change is not null")
        time = F.when(F.col("change") == "same", F.col("was._gold_timestamp")).otherwise(as_timestamp_col(run_ts))
        self.stored.write(changed.withColumn("_gold_timestamp", time), batch)
        self.stored.copy_whole()

    def report(self) -> DataFrame:
        """Keys added, changed and removed per batch."""
        counts = [F.count_if(F.col("change") == c).alias(c) for c in ("added", "changed", "removed")]
        return self.stored.rows().groupBy("batch").agg(*counts)


def _plus(old: str, change: str) -> Column:
    return F.coalesce(F.col(f"was.{old}"), F.lit(0)) + F.coalesce(F.col(change), F.lit(0))


class CustomerValues:
    """Every customer's lifetime value, each order counted once."""

    def __init__(self, spark: SparkSession, path: str, run_ts=None):
        storage_root(spark)
        self.run_ts = run_ts
        self.orders = StoredChanges(
            spark, f"{path}/orders", "order_id",
            f"order_id string, customer_id string, order_date date, total_amount double, {VERSION}",
        )
        self.contacts = StoredChanges(
            spark, f"{path}/contacts", "customer_id",
            f"customer_id string, full_name string, email string, country_code string, {VERSION}",
        )
        self.values = KeptTable(
            spark, f"{path}/customer_values", "customer_id",
            "full_name string, email string, country_code string, lifetime_value double, total_orders bigint, "
            "avg_order_value double, first_order_date date, last_order_date date, clv_segment string, "
            f"revenue {CENTS}, amounts bigint",
            VALUE_COLUMNS, ("revenue", "amounts"), "total_orders",
        )

    def apply(self, orders: DataFrame, customers: DataFrame, batch: str) -> None:
        """Merge one batch of landed orders and contact details."""
        if self.values.stored.finished(batch):
            return
        fresh, replaced = self.orders.replace(silver.silver_orders(orders), orders, batch)
        contacts, _ = self.contacts.replace(silver.silver_customers(customers), customers, batch)
        added, amount = F.col("sign") == 1, F.col("total_amount").cast(CENTS)
        change = signed(fresh, replaced).groupBy("customer_id").agg(
            F.sum("sign").alias("d_orders"),
            F.sum(F.when(added, amount).otherwise(-amount)).alias("d_revenue"),
            F.sum(F.when(amount.isNotNull(), F.col("sign"))).alias("d_amounts"),
            F.min(F.when(added, F.col("order_date"))).alias("new_first"),
            F.max(F.when(added, F.col("order_date"))).alias("new_last"),
            F.min(F.when(~added, F.col("order_date"))).alias("old_first"),
            F.max(F.when(~added, F.col("order_date"))).alias("old_last"),
        )
        keys = change.join(contacts.select("customer_id"), "customer_id", "full_outer").checkpoint()
        touched = keys.join(self.values.before(keys, batch), "customer_id", "left")
        first, last = F.col("was.first_order_date"), F.col("was.last_order_date")
        lost = ((F.col("old_first") == first) & ~F.coalesce(F.col("new_first") <= first, F.lit(False))) | (
            (F.col("old_last") == last) & ~F.coalesce(F.col("new_last") >= last, F.lit(False))
        )
        touched = touched.withColumn("lost", F.coalesce(lost, F.lit(False))).checkpoint()
        rows = (
            touched.join(self._dates(touched.where("lost")), "customer_id", "left")
            .join(self.contacts.current(keys).select(*CUSTOMER_FIELDS), "customer_id", "left")
            .withColumns({
                "total_orders": _plus("total_orders", "d_orders"),
                "revenue": _plus("revenue", "d_revenue").cast(CENTS),
                "amounts": _plus("amounts", "d_amounts"),
                "first_order_date": F.when(F.col("lost"), F.col("first_left")).otherwise(F.least(first, "new_first")),
                "last_order_date": F.when(F.col("lost"), F.col("last_left")).otherwise(F.greatest(last, "new_last")),
            })
            .withColumn("lifetime_value", F.when(F.col("amounts") > 0, F.col("revenue").cast("double")))
            .withColumn("avg_order_value", ratio_to_cents("revenue", "amounts"))
            .withColumn("clv_segment", at_least_tiers("lifetime_value", CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS))
        )
        self.values.merge(rows, batch, self.run_ts)

    def _dates(self, customers: DataFrame) -> DataFrame:
        """First and last order dates of some customers, from all stored orders."""
        ids = customers.select("customer_id")
        ever = rows_of_keys(self.orders.rows(), ids, "customer_id").select("order_id").checkpoint()
        return self.orders.current(ever).join(ids, "customer_id", "left_semi").groupBy("customer_id").agg(
            F.min("order_date").alias("first_left"), F.max("order_date").alias("last_left")
        )

    def table(self) -> DataFrame:
        return self.values.table()

    def report(self) -> DataFrame:
        return self.values.report()


class ProductTotals:
    """Every sold product's units, orders and revenue at its current list price."""

    def __init__(self, spark: SparkSession, path: str, run_ts=None):
        storage_root(spark)
        self.run_ts = run_ts
        self.lines = StoredChanges(
            spark, f"{path}/lines", "order_id",
            f"order_id string, product_id string, units bigint, quantities bigint, {VERSION}",
        )
        self.catalogue = StoredChanges(
            spark, f"{path}/catalogue", "product_id",
            f"product_id string, product_name string, category string, price double, price_tier string, {VERSION}",
        )
        self.totals = KeptTable(
            spark, f"{path}/product_totals", "product_id",
            "product_name string, category string, price_tier string, units_sold bigint, product_revenue double, "
            "order_count bigint, units bigint, quantities bigint",
            PRODUCT_COLUMNS, ("units", "quantities"), "order_count",
        )

    def apply(self, items: DataFrame, products: DataFrame, batch: str) -> None:
        """Merge one batch of landed order lines and catalogue entries."""
        if self.totals.stored.finished(batch):
            return
        lines = silver.silver_order_items(items).groupBy("order_id", "product_id", *LOAD_ORDER).agg(
            F.sum("quantity").alias("units"), F.count("quantity").alias("quantities")
        )
        fresh, replaced = self.lines.replace(lines, items, batch)
        catalogue, _ = self.catalogue.replace(silver.silver_products(products), products, batch)
        change = signed(fresh, replaced).groupBy("product_id").agg(
            F.sum("sign").alias("d_orders"),
            F.sum(F.col("sign") * F.col("units")).alias("d_units"),
            F.sum(F.col("sign") * F.col("quantities")).alias("d_quantities"),
        )
        keys = change.join(catalogue.select("product_id"), "product_id", "full_outer").checkpoint()
        totals = keys.join(self.totals.before(keys, batch), "product_id", "left").withColumns({
            "order_count": _plus("order_count", "d_orders"),
            "units": _plus("units", "d_units"),
            "quantities": _plus("quantities", "d_quantities"),
        })
        totals = totals.withColumn("units_sold", F.when(F.col("quantities") > 0, F.col("units")))
        rows = priced(totals, self.catalogue.current(keys), ("product_name", "category", "price_tier"))
        self.totals.merge(rows, batch, self.run_ts)

    def table(self) -> DataFrame:
        return self.totals.table()

    def report(self) -> DataFrame:
        return self.totals.report()


def apply_in_batches(apply: Callable, first: DataFrame, second: DataFrame, work_dir: str, batch_days: int = 1) -> None:
    """Pass two landed feeds to ``apply`` together, ``batch_days`` whole UTC landing days at a time,
    counted from the first. A batch is named for its first day."""
    spark = first.sparkSession
    feeds = [landing_days(spark, feed, f"{work_dir}/{name}") for name, feed in (("first", first), ("second", second))]
    days = sorted({day for found, _ in feeds for day in found})
    for start in sorted({day - timedelta((day - days[0]).days % batch_days) for day in days}):
        end = start + timedelta(batch_days - 1)
        in_batch = F.col("_landing_month").between(f"{start:%Y-%m}", f"{end:%Y-%m}") & F.col("_landing_date").between(start, end)
        apply(*(split.where(in_batch).drop("_landing_date", "_landing_month") for _, split in feeds), f"{start}")
