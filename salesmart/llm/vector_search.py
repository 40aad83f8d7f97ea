"""Exact search for the vectors with the largest inner products, by score bounds.

Vectors have whole numbers as components. The components of a query are its terms. In every
shard each term has a bound, the most it can add to a score. The terms with the smallest
bounds, which together can't lift a vector among the best, are not essential: scores are first
added up over the essential terms alone, and only vectors that can still compete with the best
so far are scored over the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

#: Steps between whole numbers that a component of 1 is divided into.
SCALE = 64
#: Vectors of a shard, queries that are looked up together, and shards that one task searches in turn.
SHARD, TOGETHER, TURN = 4096, 1024, 8


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """A stored table of shards from ``vec_id, asks, embedding``. The rows of a shard have the
    numbers ``first``, ``first + 1`` and so on, which no other shard uses."""

    def shard(rows: list[tuple[int, bool, np.ndarray]], first: int) -> pa.RecordBatch:
        values = np.zeros((len(rows), max(len(v) for _, _, v in rows)))
        for row, (_, _, v) in zip(values, rows):
            row[: len(v)] = v
        ids, asks = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], bool)
        return pa.RecordBatch.from_pydict({"first": [first], "ids": [ids.tobytes()], "asks": [asks.tobytes()], "vectors": [values.tobytes()]})

    def pack(batches):
        first, rows = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            for vec_id, asks, vector in zip(batch["vec_id"].to_pylist(), batch["asks"].to_pylist(), batch["embedding"]):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(float)
                if np.isfinite(values).all():
                    rows.append((vec_id, bool(asks), np.floor(SCALE * values)))
                if len(rows) == SHARD:
                    yield shard(rows, first)
                    first, rows = first + SHARD, []
        if rows:
            yield shard(rows, first)

    path = new_run_dir(vectors.sparkSession, "vectors")
    vectors.mapInArrow(pack, "first long, ids binary, asks binary, vectors binary").write.option("compression", "zstd").parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed).reshape(rows, -1)


def _questions(shards: DataFrame) -> DataFrame:
    """The vectors that ask, in blocks: their row numbers, ids and components."""

    def gather(batches):
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def block():
            width = max(m.shape[1] for _, _, m in waiting)
            queries = np.concatenate([_widened(m, width) for _, _, m in waiting])
            return pa.RecordBatch.from_pydict({"places": [np.concatenate([w[0] for w in waiting]).tobytes()], "ids": [np.concatenate([w[1] for w in waiting]).tobytes()], "queries": [queries.tobytes()]})

        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                asking = np.flatnonzero(np.frombuffer(row["asks"], bool))
                for at in np.split(asking, range(TOGETHER, len(asking), TOGETHER)):
                    if waiting and sum(len(w[0]) for w in waiting) + len(at) > TOGETHER:
                        yield block()
                        waiting = []
                    if len(at):
                        waiting.append((row["first"] + at, ids[at], _matrix(row["vectors"], len(ids))[at]))
        if waiting:
            yield block()

    return shards.mapInArrow(gather, "places binary, ids binary, queries binary")


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


class Best:
    """The best ``k`` vectors so far for each of some queries; of equal scores the smallest ids."""

    def __init__(self, places: np.ndarray, queries: np.ndarray, k: int):
        self.places, self.queries, self.k = places, queries, k
        self.found = np.zeros((0, 3), np.int64)  # query, vector, score
        self.least = np.full(len(places), -np.inf)

    def look_through(self, ids: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> None:
        """Adds one shard. Rows' numbers tell a query from other rows with its id."""
        width = max(vectors.shape[1], self.queries.shape[1])
        queries, vectors = _widened(self.queries, width), _widened(vectors, width)
        bounds = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
        terms = np.argsort(bounds.mean(axis=0))
        least = self.least[np.isfinite(self.least)]
        split = int(np.searchsorted(np.cumsum(bounds.mean(axis=0)[terms]), least.mean())) if len(least) else 0
        others, essential = terms[:split], terms[split:]
        scores = queries[:, essential] @ vectors[:, essential].T
        scores[self.places[:, None] == places] = -np.inf
        least = np.maximum(self.least, -1e300)
        if not split and len(ids) >= self.k:  # whole scores: this shard's own best rule out the rest
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero(scores + bounds[:, others].sum(axis=1)[:, None] >= least[:, None])
        score = scores[query, row] + np.einsum("ij,ij->i", queries[query][:, others], vectors[row][:, others])
        self._keep(query, ids[row], score)

    def _keep(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        fits = score >= self.least[query]
        rows = np.stack([query, ids, score.astype(np.int64)], axis=1)[fits]
        rows = np.concatenate([self.found, rows])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], np.arange(len(self.places) + 1))
        self.found = rows[np.arange(len(rows)) - first[rows[:, 0]] < self.k]
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.least[full] = rows[first[full] + self.k - 1, 2]


def nearest(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``asks`` selects, the ``k`` other rows
    with the largest inner products, each component x taken as floor(64 x).

    Equal scores rank by the smaller vec_id. Rows whose id or vector is null, or whose vector has
    a null or non-finite component, take no part. Repeated rows find each other, and each repeated
    query has its own ranks. Shorter vectors count as filled up with zeros. Scores are exact below
    2**53.
    """
    shards = pack_vectors(vectors.select("vec_id", asks.alias("asks"), "embedding"))
    turns = -(-shards.count() // TURN)
    in_turns = shards.groupBy(F.pmod(F.xxhash64("first"), F.lit(max(turns, 1))).alias("turn")).agg(F.collect_list(F.struct("first", "ids", "vectors")).alias("shards"))
    asked = _questions(shards).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max(turns, 1) - 1))))

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                places, ids = (np.frombuffer(batch[c][row].as_py(), np.int64) for c in ("places", "ids"))
                best = Best(places, _matrix(batch["queries"][row].as_py(), len(places)), k)
                for shard in batch["shards"][row]:
                    others = np.frombuffer(shard["ids"].as_py(), np.int64)
                    best.look_through(others, shard["first"].as_py() + np.arange(len(others)), _matrix(shard["vectors"].as_py(), len(others)))
                query, vec_id, score = best.found.T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (places[query], ids[query], vec_id, score)], ["place", "query_id", "vec_id", "score"])

    found = asked.join(in_turns, "turn").select("places", "ids", "queries", "shards").mapInArrow(search, "place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
