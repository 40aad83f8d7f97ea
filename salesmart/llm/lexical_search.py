"""Exact ranked search for documents by the words of a query, reading only as far as needed.

Each shard of documents keeps, for every word that a query has, the documents holding it by
falling impact. All lists of a query are read from the top, so every document has a lower bound
for its score (what was read of it) and an upper one (what it could still have in the lists
where it has not come up). Reading goes on until the best documents, their order and their
scores are certain; then the best of all shards are merged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.hashing import Words, contains
from salesmart.session import new_run_dir

#: Text of a shard, and of what is split into words at once.
SHARD_BYTES, SLICE = 32 << 20, 1 << 20
#: Text of queries that are searched together; more take further passes.
QUERY_BYTES = 8 << 20
#: Entries read of every list at first; each further step reads this many times as far.
FIRST, FURTHER = 256, 4
#: After lower-casing, words are digits, the letters a to z, and everything beyond ASCII.
BETWEEN = np.array([not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256)])
NO_WORD = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]")
SHARD = pa.schema(
    [("documents", pa.int64()), ("words", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in ("terms", "holders", "rows", "times")]
)


class Shard:
    """Collects the words of documents that some query has."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.ids: list[int] = []
        self.size = 0
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.sizes: list[np.ndarray] = []
        self._wait()

    def _wait(self) -> None:
        self.texts, self.of, self.waiting = [], [], 0

    def add(self, doc_id: int, text: bytes) -> None:
        at = 0
        while True:
            cut = NO_WORD.search(text, at + SLICE)
            end = cut.start() if cut else len(text)
            self.texts.append(text[at:end].lower())
            self.of.append(len(self.ids))
            self.waiting += end - at
            if self.waiting >= SLICE:
                self._count()
            at = end
            if at >= len(text):
                break
        self.ids.append(doc_id)
        self.size += len(text)

    def _count(self) -> None:
        words, of = Words(self.texts, BETWEEN), np.array(self.of, np.int64)
        known = contains(self.vocabulary, words.hashes)
        term = np.searchsorted(self.vocabulary, words.hashes[known])
        self.found.append(np.unique(term << 32 | of[words.doc[known]], return_counts=True))
        self.sizes.append(np.bincount(of, words.counts, len(self.ids) + 1).astype(np.int64))
        self._wait()

    def packed(self) -> pa.RecordBatch:
        """The shard as one row: document ids, their numbers of words, and per term its postings."""
        if self.texts:
            self._count()
        sizes = np.zeros(len(self.ids), np.int64)
        for part in self.sizes:
            sizes[: len(part)] += part[: len(sizes)]
        # A text in several slices has a term in each of them.
        keys, which = np.unique(np.concatenate([k for k, _ in self.found]), return_inverse=True)
        times = np.bincount(which, np.concatenate([n for _, n in self.found]), len(keys))
        terms, holders = np.unique(keys >> 32, return_counts=True)
        row = [np.count_nonzero(sizes), sizes.sum(), self.ids, sizes, terms, holders, keys & 0xFFFFFFFF, times.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SHARD)], schema=SHARD)


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """A stored table of shards with the postings of all terms whose hashes are in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]):
        shard = Shard(shared.value)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shard.add(doc_id, text.as_py().encode())
                if shard.size >= SHARD_BYTES:
                    yield shard.packed()
                    shard = Shard(shared.value)
        if shard.ids:
            yield shard.packed()

    path = new_run_dir(docs.sparkSession, "postings")
    lists = "terms array<int>, holders array<int>, rows array<int>, times array<int>"
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    texts.mapInArrow(index, f"documents long, words long, ids array<long>, sizes array<long>, {lists}").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Postings:
    """The postings of a shard with what each adds to a score, by falling impact per term."""

    def __init__(self, shard: dict[str, np.ndarray], weights: np.ndarray, documents: int, words: int):
        self.ids, self.terms = shard["ids"], shard["terms"]
        lengths = np.array([10 + 90 * n * documents // words for n in shard["sizes"].tolist()], np.int64)
        self.ends = np.cumsum(shard["holders"], dtype=np.int64)
        term = np.repeat(np.arange(len(self.terms)), shard["holders"])
        times = shard["times"].astype(np.int64)
        impact = 1_000_000_000 * times // (1000 * times + 8 * lengths[shard["rows"]])
        order = np.lexsort((-impact, term))
        self.rows, self.adds = shard["rows"][order], weights[self.terms[term]] * impact[order]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best documents for the terms of a query, the best first."""
        at = np.searchsorted(self.terms, terms)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms] if len(self.terms) else at[:0]
        ends = self.ends[at]
        lists = [(a, b) for a, b in zip(np.where(at > 0, self.ends[at - 1], 0).tolist(), ends.tolist())]
        low, done, depth = np.zeros(len(self.ids), np.int64), 0, FIRST
        while True:
            for a, b in lists:
                read = slice(a + done, min(b, a + depth))
                low[self.rows[read]] += self.adds[read]  # a list has a document once
            heads = [int(self.adds[a + depth]) if a + depth < b else 0 for a, b in lists]
            best = self._first(low, k)
            if not any(heads):
                return best, low[best]
            high = low + sum(heads)
            for (a, _), head in zip(lists, heads):
                if head:
                    high[self.rows[a : a + depth]] -= head
            if len(best) == k and (high[best] == low[best]).all():
                last = best[-1]
                rivals = (high > low[last]) | (high == low[last]) & (self.ids < self.ids[last])
                rivals[best] = False
                if not rivals.any():
                    return best, low[best]
            done, depth = depth, depth * FURTHER

    def _first(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Rows of the ``k`` highest scores above 0, equal ones by ascending id."""
        least = max(1, np.partition(scores, -k)[-k]) if len(scores) > k else 1
        rows = np.flatnonzero(scores >= least)
        return rows[np.lexsort((self.ids[rows], -scores[rows]))][:k]


def _weights(index: DataFrame, terms: int, documents: int) -> np.ndarray:
    """Each term's weight; the rarer a term, the higher."""
    holders = np.zeros(terms, np.int64)
    for row in index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n")).collect():
        holders[row.terms] = row.n
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def _search(docs: DataFrame, items: list[tuple[str | None, str]], k: int) -> DataFrame:
    words = Words([text.encode().lower() for _, text in items], BETWEEN)
    vocabulary = np.unique(words.hashes)
    index = build_index(docs, vocabulary)
    documents, total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    weights = _weights(index, len(vocabulary), documents)
    asked = [np.unique(np.searchsorted(vocabulary, words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
    shared = docs.sparkSession.sparkContext.broadcast((asked, [item_id for item_id, _ in items], weights))

    def search(batches: Iterator[pa.RecordBatch]):
        queries, names, weight = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                postings = Postings({f.name: batch[f.name][row].values.to_numpy() for f in SHARD if pa.types.is_list(f.type)}, weight, documents, max(total, 1))
                for number, terms in enumerate(queries):
                    rows, scores = postings.best(terms, k)
                    columns = [np.full(len(rows), number), pa.array([names[number]] * len(rows), pa.string()), postings.ids[rows], scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "item_id", "doc_id", "score"])

    found = index.mapInArrow(search, "item long, item_id string, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each query's words best.

    Rare words, words that a document repeats, and short documents score higher; scores are whole
    numbers. Equal scores rank by the smaller doc_id. Documents without any word of the query are
    not listed. Null texts have no words; documents without an id take no part. Repeated documents
    each have a rank; a query repeated with the same id and text counts once.
    """
    kind = queries.schema["item_id"].dataType
    items = queries.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    found = None
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        ranked = _search(docs, [tuple(row) for row in rows.toLocalIterator()], k)
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
