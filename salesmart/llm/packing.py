"""Packing tokenized documents into as few sequences of a fixed length as possible.

How many pieces there are of each length decides everything, so the plan is made on that
histogram: which lengths share a sequence (a configuration), and how many such sequences. The
linear program over all configurations is solved by multiplicative weights: each length has a
price that falls as it gets covered, and a knapsack finds the configurations worth most.
Rounding keeps whole sequences of full configurations; what is left goes by best fit. Pieces are
then numbered within their length, and the number tells a piece its place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.byte_tokens import byte_tokens
from salesmart.llm.token_counts import default_tokenizer
from salesmart.session import new_run_dir

#: Lengths and how many pieces of each a sequence holds, longest first.
Configuration = tuple[tuple[int, int], ...]

#: Rounds of multiplicative weights, how fast a covered length gets cheaper, and how far below the
#: best configuration others still count.
ROUNDS, STEP, SLACK = 30, 1.0, 0.02
#: Least part of a sequence that a configuration kept by rounding fills, and least part of all
#: tokens that solving again has to place.
FULL, PROGRESS = 0.999, 0.02


def knapsack(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest total price of pieces in every space up to ``capacity``, and the length of the
    last piece, or 0 where one token stays free. ``prices[n]`` is that of a piece of length n."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        totals = prices[1 : space + 1] + best[space - 1 :: -1][:space]
        length = int(totals.argmax())
        best[space] = best[space - 1]
        if totals[length] > best[space]:
            best[space], last[space] = totals[length], length + 1
    return best, last


def _filled(length: int, last: np.ndarray) -> Configuration:
    """A piece of ``length`` with the best ones beside it."""
    pieces, space = Counter([length]), len(last) - 1 - length
    while space:
        pieces[int(last[space])] += 1
        space -= int(last[space]) or 1
    del pieces[0]
    return tuple(sorted(pieces.items(), reverse=True))


def solve_configurations(counts: np.ndarray) -> dict[Configuration, float]:
    """About how many sequences of each configuration hold ``counts[n]`` pieces of every length n.

    Approximately solves the linear program; no length is covered more often than it occurs."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    found: dict[Configuration, float] = defaultdict(float)
    for _ in range(ROUNDS):
        prices = np.full(capacity + 1, -np.inf)
        prices[lengths] = lengths * np.exp(STEP * (covered[lengths].min() - covered[lengths]))
        best, last = knapsack(prices, capacity)
        worth = lengths[prices[lengths] + best[capacity - lengths] >= (1 - SLACK) * best[capacity]]
        added = np.zeros(capacity + 1)
        for length in worth[np.argsort(covered[worth], kind="stable")].tolist():
            pieces = _filled(length, last)
            times = min((1 - added[n]) * counts[n] / k for n, k in pieces)
            if times > 1e-9:
                found[pieces] += times
                for n, k in pieces:
                    added[n] += k * times / counts[n]
        covered += added
    return {pieces: times / covered.max() for pieces, times in found.items()}


def best_fit(counts: np.ndarray) -> Counter[Configuration]:
    """Places pieces from the longest on, each into the sequence it fills best. Sequences with
    equal contents are handled together, so the work doesn't grow with their number."""
    capacity = len(counts) - 1
    by_space: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            space = next((s for s in range(length, capacity) if by_space.get(s)), capacity)
            pieces, sequences = next(iter(by_space[space].items())) if space < capacity else ((), left)
            fits = min(space // length, left)
            changed = min(sequences, left // fits)
            if space < capacity:
                by_space[space][pieces] -= changed
                by_space[space] += Counter()  # drops what has no sequences left
            by_space[space - fits * length][(*pieces, (length, fits))] += changed
            left -= changed * fits
    return sum(by_space.values(), Counter())


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """How many sequences of each configuration together hold exactly ``counts[n]`` pieces of
    every length n; the longest length fills a sequence."""
    left, plan = counts.astype(np.int64), Counter()
    sizes = np.arange(len(counts))
    while tokens := int(left @ sizes):
        for pieces, times in sorted(solve_configurations(left).items(), key=lambda found: -found[1]):
            times = min(round(times), *(int(left[n]) // k for n, k in pieces), int(left.sum()))
            if times and sum(n * k for n, k in pieces) >= FULL * (len(counts) - 1):
                plan[pieces] += times
                for n, k in pieces:
                    left[n] -= k * times
        if left @ sizes > (1 - PROGRESS) * tokens:
            break
    return plan + best_fit(left)


class Places:
    """Where the pieces of each length go, by their number within the length."""

    def __init__(self, plan: Counter[Configuration]):
        rows, sequence = [], 0
        taken: Counter[int] = Counter()
        for pieces, times in plan.items():
            offset = 0
            for length, k in pieces:
                rows.append((length, taken[length], k, sequence, offset))
                taken[length] += k * times
                offset += length * k
            sequence += times
        rows.sort()
        self.length, self.first, self.each, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 5).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there."""
        row = np.zeros(len(length), np.int64)
        for n in np.unique(length):
            here = length == n
            low, high = np.searchsorted(self.length, [n, n + 1])
            row[here] = low + np.searchsorted(self.first[low:high], number[here], "right") - 1
        sequence, place = np.divmod(number - self.first[row], self.each[row])
        return self.sequence[row] + sequence, self.offset[row] + place * length


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """A stored copy of ``pieces`` with the task that wrote each row and the row's number among
    those of the same length there."""
    schema = T.StructType([*pieces.schema.fields, T.StructField("_task", T.LongType()), T.StructField("_number", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]):
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            own = np.bincount(length, minlength=capacity + 1)
            numbers = np.zeros(len(length), np.int64)
            numbers[order] = np.arange(len(length)) - (np.cumsum(own) - own - seen)[length[order]]
            seen += own
            columns = [*batch.columns, pa.array(np.full(len(length), TaskContext.get().partitionId())), pa.array(numbers)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    path = new_run_dir(pieces.sparkSession, "pieces")
    pieces.mapInArrow(number, schema).write.parquet(path)
    return pieces.sparkSession.read.schema(schema).parquet(path)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset`` (long): each row, ``length``
    tokens long, gets a place in a sequence of at most ``capacity`` tokens.

    Every sequence is filled from 0 on without gaps. ``length`` is from 1 to ``capacity``. Only the
    number of pieces per length reaches the driver. An empty table stays empty.
    """
    stored = _numbered(pieces, capacity)
    counts = stored.groupBy("_task", "length").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_task", "length", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in stored.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    places, kept = Places(plan_sequences(histogram)), pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            number = batch["_number"].to_numpy() + batch["_before"].to_numpy()
            found = places.find(batch["length"].to_numpy(), number)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, found)], schema.names)

    return stored.join(before, ["_task", "length"]).mapInArrow(place, schema)


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the tokens of every whole text and ``end_id`` after
    them, cut only if there are more than ``capacity``.

    All pieces of a cut document but the first have ``capacity`` tokens. ``start`` counts the tokens
    before a piece; ``ids`` are little-endian unsigned 32-bit numbers. Null texts are empty.
    Repeated rows stay; other columns are ignored.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]):
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(byte_tokens(tokenizer_file).encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                size += len(ids)
                if size > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
