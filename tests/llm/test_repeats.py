"""Repeats across documents, against brute force over made-up texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import contamination, near_duplicates, passages, suffix_index
from tests.llm.rows import documents, mixed_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LAST = 1 << 62


def lower_words(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def pairs_of(table):
    return [(r.doc_id, r.text) for r in table.collect()]


def covered(size, starts, width):
    hit = [False] * size
    for at in starts:
        hit[at : at + width] = [True] * width
    return hit


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_of_earlier_documents_go(spark, seed):
    docs = documents(spark, mixed_texts(seed))
    rows = [(LAST if i is None else i, i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in pairs_of(docs)]
    first = {}
    for order, _, words in rows:
        for k in range(len(words) - 12):
            first[tuple(words[k : k + 13])] = min(order, first.get(tuple(words[k : k + 13]), LAST))
    expected = []
    for order, i, words in rows:
        hit = covered(len(words), [k for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < order], 13)
        expected.append((i, " ".join(w for w, h in zip(words, hit) if not h), len(words), sum(hit)))
    got = [tuple(r) for r in passages.remove_repeated_passages(docs).collect()]
    assert Counter(got) == Counter(expected) and sum(r[3] for r in got) > 100


def test_bytes_that_occur_again_go(spark):
    texts = mixed_texts(3, count=12, words=300)
    long = " ".join(f"é{k}" for k in range(150))
    docs = documents(spark, [*texts, "a" + long, long + "b", long[:399], "z" * 1000, "yz" * 500 + long[5:500]])
    rows = [(i, (t or "").encode()) for i, t in pairs_of(docs)]
    seen = Counter(t[k : k + 400] for _, t in rows for k in range(len(t) - 399))
    expected = []
    for i, text in rows:
        hit = covered(len(text), [k for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1], 400)
        runs = sum(h and not before for h, before in zip(hit, [False, *hit]))
        expected.append((i, len(text), sum(hit), runs, bytes(b for b, h in zip(text, hit) if not h)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in suffix_index.remove_repeats(docs).collect()]
    assert Counter(got) == Counter(expected)


def test_near_duplicate_classes_and_links(spark):
    base = [f"b{k}" for k in range(100)]
    copies = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 60, 4)]
    docs = documents(spark, [*mixed_texts(4), *copies, " ".join(base).upper(), "a b c", "A, b; c"])
    rows = [(i, lower_words(t)) for i, t in pairs_of(docs)]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                label = [label[b] if x == label[a] else x for x in label]
    names = {x: min((i for (i, _), y in zip(rows, label) if x == y and i is not None), default=None) for x in set(label)}
    expected = Counter((i, names[x], n) for (i, _), x, n in zip(rows, label, links))
    assert Counter(tuple(r) for r in near_duplicates.group_near_duplicates(docs).collect()) == expected

    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_shingles_are_compared_in_full():
    own = np.arange(1, 101, dtype=np.uint64)
    other = own + (np.arange(100, dtype=np.uint64) % np.uint64(2) << np.uint64(40))  # half of them agree in the low bits only
    sets = [near_duplicates.packed(s).tobytes() for s in (own, other, own)]
    rows = pa.table({"set": [1, 2, 3], "copies": [1, 1, 1], "part": [0, 0, 0], "low": [0, 0, 0], "high": [0, 0, 0], "shingles": sets})
    assert near_duplicates._compare(0.8)(rows)["links"].to_pylist() == [1, 0, 1]


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    base = [f"b{k}" for k in range(100)]
    docs = documents(spark, [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 96, 3)])
    whole = Counter(near_duplicates.group_near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "PART_SETS", 5)
    assert Counter(near_duplicates.group_near_duplicates(docs).collect()) == whole


def test_benchmark_passages_are_found(spark, monkeypatch):
    texts = mixed_texts(5)
    items = [("i1", " ".join(texts[0].split()[:25])), ("i2", "One!"), ("i3", None), ("i4", ""), ("i5", texts[2].upper()), ("i5", texts[2])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, texts)
    windows = {}
    for name, text in items:
        words = lower_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(name)
    expected = Counter()
    for i, text in pairs_of(docs):
        words, hit, names = lower_words(text), set(), set()
        for window, items_with in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= items_with
        expected[i, len(words), len(hit), tuple(sorted(names))] += 1

    def found():
        rows = contamination.find_contamination(docs, benchmark).select("doc_id", "contamination.*").collect()
        return Counter((r.doc_id, r.n_words, sum(s.end - s.start for s in r.hits), tuple(sorted({m.item_id for m in r.matches}))) for r in rows)

    assert found() == expected
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 150)  # several passes over the documents
    assert found() == expected
    kept = contamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(n for key, n in expected.items() if not key[2])


def test_longest_matches_of_items_that_repeat_themselves():
    rng = np.random.default_rng(4)
    for _ in range(60):
        item, text = (" ".join(rng.choice(["a", "b"], size, p=[0.9, 0.1])) for size in (40, 120))
        have, words, at, expected = item.split(), text.split(), 0, []
        while at + 10 <= len(words):
            sizes = []
            for k in range(len(have) - 9):
                size = 0
                while max(at + size - len(words), k + size - len(have)) < 0 and words[at + size] == have[k + size]:
                    size += 1
                sizes.append(size)
            longest = max(sizes)
            if longest >= 10:
                expected.append({"item_id": "i", "item_word": sizes.index(longest), "doc_word": at, "n_words": longest})
            at += max(1, longest - 9)
        ((n_words, hit, matches),) = contamination.find_in_shard([text.encode()], contamination.Benchmark([("i", item)]))
        assert n_words == 120 and matches == expected
        assert hit.tolist() == [any(m["doc_word"] <= k < m["doc_word"] + m["n_words"] for m in expected) for k in range(120)]


def test_a_million_equal_words():
    items = contamination.Benchmark([(f"i{k}", "0 " * 50) for k in range(3)])
    ((n_words, hit, matches),) = contamination.find_in_shard([b"0 " * 1_000_000], items)
    assert n_words == 1_000_000 and hit.all()
    assert len(matches) == 3 * -(-999_991 // 41) and max(m["n_words"] for m in matches) == 50


def test_empty_tables(spark):
    none = documents(spark, [])
    assert passages.remove_repeated_passages(none).count() == 0
    assert suffix_index.remove_repeats(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    benchmark = spark.createDataFrame([], "item_id string, text string")
    docs = documents(spark, ["a b", None])
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert contamination.remove_contaminated(docs, benchmark).count() == docs.count()

