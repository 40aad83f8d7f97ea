"""Ranked search against scores of every document for every query."""

import math
import re
from collections import Counter

import pytest

from salesmart.llm import lexical_search
from tests.llm.rows import documents, mixed_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute_force(docs, items, k):
    counts = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None]
    sizes = [sum(c.values()) for _, c in counts]
    documents, total = sum(n > 0 for n in sizes), sum(sizes)
    found = []
    for item_id, text in items:
        scores = []
        for (doc_id, own), n in zip(counts, sizes):
            score = 0
            for term in terms(text).keys() & own.keys():
                holders = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
                length = 10 + 90 * n * documents // total
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * length))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("first,slice_bytes,query_bytes", [(256, 1 << 20, 8 << 20), (1, 40, 200)])
def test_same_as_scoring_everything(spark, monkeypatch, first, slice_bytes, query_bytes):
    monkeypatch.setattr(lexical_search, "FIRST", first)
    monkeypatch.setattr(lexical_search, "SLICE", slice_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    texts = [*mixed_texts(3), "w1 " * 30_000, "W1 w2", "w2 w1"]
    docs = documents(spark, texts).repartition(3)
    items = [(1, "w1 w2 W2 w3"), (2, texts[0]), (3, "nothing-here"), (4, None), (5, ""), (6, texts[1]), (2, "É w9")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.rank_documents(docs, queries, k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, items, 5)


def test_empty_tables(spark):
    docs, queries = documents(spark, []), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, queries).count() == 0
    assert lexical_search.rank_documents(documents(spark, ["w1"]), queries.limit(0)).count() == 0


def test_a_list_is_not_read_to_its_end(spark):
    """The best document of one common word is certain after the first entries."""
    import numpy as np

    count = 100_000
    shard = {
        "ids": np.arange(count), "sizes": np.full(count, 10), "terms": np.array([0], np.int32),
        "holders": np.array([count], np.int32), "rows": np.arange(count, dtype=np.int32),
        "times": np.where(np.arange(count) < 3, 5, 1).astype(np.int32),
    }
    postings = lexical_search.Postings(shard, np.array([7]), count, 10 * count)
    postings.rows[1000:] = -(10**9)  # reading these would fail
    assert postings.best(np.array([0]), 3)[0].tolist() == [0, 1, 2]
