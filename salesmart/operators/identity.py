"""Customer identity clusters: customer ids linked through a shared email or
a shared phone number, transitively (connected components).

Links are never expanded into all pairs of a group. Each group of customers
sharing a value is linked as a star to its smallest id, which keeps the edge
count linear in the number of customers even when one mailbox is shared by a
large share of them. Components are then found by alternating two steps on the
links: every id hands its larger neighbours to its smallest one, then all its
smaller neighbours to the smallest of them. Chains halve with each round, so
the number of rounds grows with the logarithm of their length. The links are
checkpointed to the shared checkpoint folder every round, so lineage stays
short and a lost executor only costs the current round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import storage_root

# Phones link customers only when they hold at least this many digits.
MIN_PHONE_DIGITS = 8


def link_edges(customers: DataFrame, min_phone_digits: int = MIN_PHONE_DIGITS) -> DataFrame:
    """Undirected star edges (src, dst) between customers sharing a value."""
    digits = F.length(F.regexp_replace("phone", "[^0-9]", ""))
    keys = customers.select(
        "customer_id",
        F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.col("email")).alias("email_key"),
        F.when(digits >= min_phone_digits, F.col("phone")).alias("phone_key"),
    )
    edges = None
    for k in ("email_key", "phone_key"):
        members = keys.where(F.col(k).isNotNull()).select(F.lit(k).alias("kind"), F.col(k).alias("value"), "customer_id")
        anchors = members.groupBy("kind", "value").agg(F.min("customer_id").alias("anchor"))
        star = members.join(anchors, ["kind", "value"]).where(F.col("customer_id") != F.col("anchor"))
        part = star.select(F.col("customer_id").alias("src"), F.col("anchor").alias("dst"))
        edges = part if edges is None else edges.unionByName(part)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id in the node's component.
    ``nodes`` has column id; ``edges`` has src, dst, in one direction or both."""
    storage_root(nodes.sparkSession)
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        heads = both.groupBy("src").agg(F.min("dst").alias("head")).select("src", F.least("src", "head").alias("head"))
        handed = both.join(heads, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("head").alias("dst")).distinct()
        smallest = handed.groupBy("src").agg(F.min("dst").alias("head"))
        others = handed.join(smallest, "src").where("dst != head").select(F.col("dst").alias("src"), F.col("head").alias("dst"))
        links = smallest.withColumnRenamed("head", "dst").unionByName(others).distinct().checkpoint()
        before, now = now, _fingerprint(links)
    labels = links.select(F.col("src").alias("id"), F.col("dst").alias("label"))
    return nodes.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links, which end the rounds."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer: cluster_id (the smallest customer_id of its
    cluster) and cluster_size."""
    nodes = customers.select(F.col("customer_id").alias("id")).distinct()
    labels = connected_labels(nodes, link_edges(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
