"""Product pairs: salting large orders into slices gives exactly the
unsalted counts, on made-up baskets and on the generated lines."""

from itertools import combinations

from salesmart.jobs.inputs import Inputs
from salesmart.operators.products import product_pair_cooccurrence
from salesmart.operators.silver import silver_order_items


def brute(rows, min_orders):
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    support, pairs = {}, {}
    for ps in baskets.values():
        for p in ps:
            support[p] = support.get(p, 0) + 1
        for a, b in combinations(sorted(ps), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    return {
        (a, b, n, support[a], support[b]) for (a, b), n in pairs.items() if n >= min_orders
    }


def test_salted_pairs_on_made_up_baskets(spark):
    # Made-up baskets: one large order with 9 products, repeated lines, and
    # small orders sharing some of them.
    rows = [("big", f"p{i}") for i in range(9)] + [("big", "p1")]
    rows += [(f"o{k}", f"p{k % 4}") for k in range(12)] + [(f"o{k}", f"p{(k + 1) % 4}") for k in range(12)]
    df = spark.createDataFrame([(o, p, 1) for o, p in rows], "order_id string, product_id string, quantity int")
    for size in (2, 3, 1024):
        got = {tuple(r) for r in product_pair_cooccurrence(df, min_orders=2, slice_size=size).collect()}
        assert got == brute(rows, 2), size


def test_salted_equals_unsalted_on_generated_lines(spark, data_dir):
    items = silver_order_items(Inputs(spark, f"{data_dir}/odd").bronze("order_items"), run_ts="2025-06-01 00:00:00")
    salted = product_pair_cooccurrence(items, min_orders=3, slice_size=2)
    plain = product_pair_cooccurrence(items, min_orders=3)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
