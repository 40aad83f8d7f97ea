"""Identity clusters against a brute-force union-find, on the generated
customers and on small hand-built rows."""

from collections import defaultdict

from salesmart.jobs.analytics import customer_identity_clusters
from salesmart.jobs.core import silver_customers
from salesmart.operators.customers import unified_customers
from salesmart.operators.identity import customer_identity_clusters as clusters


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for cid, email, phone in rows:
        if email:
            groups[("e", email)].append(cid)
        if phone and sum(ch.isdigit() for ch in phone) >= 8:
            groups[("p", phone)].append(cid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = defaultdict(list)
    for cid in parent:
        comp[find(cid)].append(cid)
    out = {}
    for members in comp.values():
        head = min(members)
        for m in members:
            out[m] = (head, len(members))
    return out


def test_generated_customers(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [tuple(r) for r in silver_customers(spark, root).select("customer_id", "email", "phone").collect()]
    expected = brute_force(rows)
    got = {r[0]: (r[1], r[2]) for r in customer_identity_clusters(spark, root).collect()}
    assert got == expected


def test_chain_and_short_phones(spark):
    # Made-up customers: c1-c2 share an email, c2-c3 a phone, c3-c4 an email;
    # c5 and c6 share a phone that is too short to link; c7 has an empty email.
    rows = [
        ("c4", "d@x", "+91 111"),
        ("c1", "a@x", "1234"),
        ("c2", "a@x", "+919999999999"),
        ("c3", "d@x", "+919999999999"),
        ("c5", "e@x", "1234567"),
        ("c6", "f@x", "1234567"),
        ("c7", "", None),
        ("c8", "", None),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r[0]: (r[1], r[2]) for r in clusters(df).collect()}
    assert got == brute_force(rows)
    assert got["c4"] == ("c1", 4) and got["c5"] == ("c5", 1) and got["c7"] == ("c7", 1)


def test_independent_of_row_order(spark, data_dir):
    from pyspark.sql import functions as F

    customers = silver_customers(spark, f"{data_dir}/odd").select("customer_id", "email", "phone")
    shuffled = customers.repartition(5, F.rand(seed=11))
    a = clusters(customers)
    b = clusters(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    heads = a.where("customer_id = cluster_id").count()
    assert heads == a.select("cluster_id").distinct().count()


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    # Made-up ids in one chain of 300 links, in shuffled order.
    from salesmart.operators import identity

    rounds = []
    fingerprint = identity._fingerprint
    monkeypatch.setattr(identity, "_fingerprint", lambda links: rounds.append(1) or fingerprint(links))
    order = [(k * 89) % 301 for k in range(301)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = identity.connected_labels(spark.range(302), edges).collect()
    assert {r.id: r.label for r in labels} == {**dict.fromkeys(range(301), 0), 301: 301}
    assert len(rounds) <= 14


def test_one_record_per_person(spark):
    # Made-up customers: a and b are one person, and b's details landed last. b's only
    # order has no amount, x is an unknown customer.
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "customer_id string, cluster_id string")
    people = spark.createDataFrame(
        [("a", "a@x.test", "Ann", "1", "IN", 1), ("b", None, "Ann B", None, "US", 2), ("c", "c@x.test", "Cy", "3", "IN", 1)],
        "customer_id string, email string, full_name string, phone string, country_code string, day int",
    ).selectExpr("* except (day)", "timestamp_seconds(day) as _ingestion_timestamp")
    orders = spark.createDataFrame([("a", 4000.5), ("a", 1000.0), ("b", None), ("x", 9.0)], "customer_id string, total_amount double")
    rows = {r.cluster_id: tuple(r)[1:] for r in unified_customers(clusters, people, orders).collect()}
    assert rows == {
        "a": (["a", "b"], None, "Ann B", None, "US", 3, 5000.5, "GOLD"),
        "c": (["c"], "c@x.test", "Cy", "3", "IN", 0, None, "BRONZE"),
    }
