"""Removing long byte strings that occur more than once, with a family of suffix indexes.

New documents come in batches. Each batch gets an index of its own: not a whole suffix array,
but one suffix for every stretch of text, keyed by a hash of its first 200 bytes. Equal keys in
it and the indexes of earlier batches are common beginnings. Indexes of equal size merge, so
that there are only logarithmically many and each suffix is rewritten as seldom.

Which suffix stands for a stretch depends on the text alone: of the 201 that begin in the
first half of a 400-byte window, the one with the least hash. Equal windows choose alike, so
every repeated window has a repeated suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import blocks as B
from salesmart.llm.hashing import BYTE_VALUES, contains, covered, span_hashes, window_hashes
from salesmart.session import new_run_dir

#: Bytes of a repeat, and of the beginning that sorts a suffix.
WINDOW, BEGINNING = 400, 200
#: Bytes that are hashed at once; each takes about 80 bytes of memory meanwhile.
SLICE = 256 << 10
#: Batches that a whole corpus is added in.
BATCHES = 4
#: Per distinct stretch of a block: its suffix, the whole stretch, and its first and last place.
ENTRIES = f"{B.KEYS}, stretch long"
RESULT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class Stretches:
    """The texts of a block cut into stretches of windows that share their chosen suffix: where
    each starts and ends, the suffix's key, and a hash of the whole stretch."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.borders = np.cumsum([0, *map(len, texts)])
        long = np.flatnonzero(np.diff(self.borders) >= WINDOW)
        self.first, self.last = self.borders[long], self.borders[long + 1] - WINDOW + 1  # of each text's windows
        found = [self._between(at, at + SLICE) for at in range(0, len(self.data) - WINDOW + 1, SLICE)]
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.starts, self.ends, self.keys, self.whole = map(np.concatenate, zip(empty, *found))

    def _between(self, low: int, high: int) -> tuple[np.ndarray, ...]:
        """Stretches that start from ``low`` to before ``high``. None is longer than the windows
        that can choose one suffix, so a little more text shows where the last one ends."""
        reach = WINDOW - BEGINNING + 1
        before = max(0, low - 1)
        values = BYTE_VALUES[self.data[before : high + reach + WINDOW]]
        least, offset, width = window_hashes(values, BEGINNING), np.zeros(len(values) - BEGINNING + 1, np.uint8), 1
        while width < reach:
            step = min(width, reach - width)
            later = least[step:] < least[:-step]
            least, offset = np.minimum(least[step:], least[:-step]), np.where(later, offset[step:] + np.uint8(step), offset[:-step])
            width += step
        inside = np.zeros(len(least), np.int8)
        inside[0] = np.searchsorted(self.first, before, "right") - np.searchsorted(self.last, before, "right")
        for borders, change in ((self.first, 1), (self.last, -1)):
            here = slice(*np.searchsorted(borders, [before + 1, before + len(least)]))
            inside[borders[here] - before] += change
        valid = np.cumsum(inside, dtype=np.int8) > 0
        chosen = np.where(valid, np.arange(len(least)) + offset, -1)
        starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        ends = np.append(starts[1:], len(least))
        own = valid[starts] & (starts >= low - before) & (starts < high - before)
        starts, ends = starts[own], ends[own]
        return starts + before, ends + before, least[starts], span_hashes(values, starts, ends + WINDOW - 1)

    def marked(self, which: np.ndarray) -> np.ndarray:
        """Marks every window start of the stretches that ``which`` selects."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts[which]] += 1
        edges[self.ends[which]] -= 1
        return np.cumsum(edges[:-1], dtype=np.int8) > 0

    def windows(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the windows that start at ``at``, in ascending order."""
        found = [np.zeros(0, np.uint64)]
        for low in range(0, len(self.data), SLICE):
            here = at[slice(*np.searchsorted(at, [low, low + SLICE]))]
            if len(here):
                found.append(window_hashes(BYTE_VALUES[self.data[low : low + SLICE + WINDOW - 1]], WINDOW)[here - low])
        return np.concatenate(found)


def index_entries(packed: DataFrame) -> DataFrame:
    """The suffixes of some blocks, each distinct stretch of a block once."""

    def index(batches):
        for batch in batches:
            for block, docs in zip(batch["block"].to_pylist(), batch["docs"].to_pylist()):
                found = Stretches(B.unpack(docs)[2])
                whole, first, last = B.grouped(found.whole, np.arange(len(found.whole)))
                rows = B.key_rows(block, found.keys[first], found.starts[first], found.starts[last])
                yield rows.append_column("stretch", pa.array(whole.view(np.int64)))

    return packed.mapInArrow(index, ENTRIES)


class SuffixIndex:
    """Indexes of the batches so far, as tables sorted by suffix, the largest first."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, "suffixes"), 0
        self.levels: list[tuple[int, DataFrame]] = []

    def _store(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        rows.write.parquet(f"{self.folder}/{self.count}")
        return self.spark.read.parquet(f"{self.folder}/{self.count}")

    def add(self, entries: DataFrame) -> DataFrame:
        """Adds a batch; returns all entries whose suffix begins like another, in this batch or an
        earlier one."""
        size, new = 1, self._store(entries.repartition("key").sortWithinPartitions("key"))
        together = new
        for _, level in self.levels:
            together = together.unionByName(level)
        matches = self._store(B.shared(together))
        while self.levels and self.levels[-1][0] == size:
            new = new.unionByName(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, self._store(new.repartition("key").sortWithinPartitions("key")) if size > 1 else new))
        return matches


def _sorted_out(matches: DataFrame) -> DataFrame:
    """Per block its stretches that occur elsewhere as a whole (``whole``), and those to compare
    window by window (``partly``): where one beginning has different stretches, each of them once."""
    same_key, same_stretch = Window.partitionBy("key"), Window.partitionBy("key", "stretch")
    return (
        matches.distinct()
        .withColumn("again", (F.count("*").over(same_stretch) > 1) | (F.col("low") != F.col("high")))
        .withColumn("mixed", F.min("stretch").over(same_key) != F.max("stretch").over(same_key))
        .withColumn("first", F.min("block").over(same_stretch) == F.col("block"))
        .select("block", F.expr("if(again, stretch, null)").alias("whole"), F.expr("if(mixed and first, stretch, null)").alias("partly"))
        .where("whole is not null or partly is not null")
    )


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept``: each text in UTF-8 without the bytes that a
    400-byte string covers which also starts anywhere else, in the same document too; ``spans``
    are the removed runs, ``kept`` the bytes that are left.

    All occurrences go, the first one too. Judged on the input, so that removing one never saves
    another. Null texts are empty; strings never reach across documents; repeated rows repeat
    each other. Cuts may fall inside a character, hence bytes.
    """
    packed = B.pack_documents(docs)
    index = SuffixIndex(docs.sparkSession)
    matches = None
    for k in range(batches):
        found = index.add(index_entries(packed.where(F.pmod(F.xxhash64("block"), F.lit(batches)) == k)))
        matches = found if matches is None else matches.unionByName(found)
    stretches = index._store(_sorted_out(matches))

    def send_windows(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                partly = np.sort(B.numbers(batch["partly"][row]).view(np.uint64))
                if len(partly):
                    own = Stretches(B.unpack(batch["docs"][row].as_py())[2])
                    at = np.flatnonzero(own.marked(contains(partly, own.whole)))
                    yield B.key_rows(batch["block"][row].as_py(), *B.grouped(own.windows(at), at))

    def remove(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, _, texts = B.unpack(batch["docs"][row].as_py())
                own = Stretches(texts)
                whole, partly, windows = (np.sort(B.numbers(batch[c][row]).view(np.uint64)) for c in ("whole", "partly", "windows"))
                starts = own.marked(contains(whole, own.whole))
                if len(windows):
                    at = np.flatnonzero(own.marked(contains(partly, own.whole)))
                    starts[at[contains(windows, own.windows(at))]] = True
                gone = covered(starts, WINDOW)
                found = []
                for text, start, end in zip(texts, own.borders[:-1], own.borders[1:]):
                    out = gone[start:end]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], out.astype(np.int8), [0]]))).tolist()
                    kept = np.frombuffer(text, np.uint8)[~out].tobytes() if edges else text
                    found.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])], kept))
                types = pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*found), types))], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    windows = B.shared(B.return_to_blocks(packed, stretches, partly="partly").mapInArrow(send_windows, B.KEYS))
    returned = stretches.unionByName(windows.select("block", F.col("key").alias("window")), allowMissingColumns=True)
    return B.return_to_blocks(packed, returned, whole="whole", partly="partly", windows="window").mapInArrow(remove, RESULT)
