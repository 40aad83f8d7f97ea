"""Finding benchmark passages in training documents with suffix arrays.

Documents are read in shards. Each shard sorts its suffixes by their first words, and every
suffix of every benchmark item is looked up by binary search, which gives all its occurrences
at once. Suffixes that begin with words no benchmark has can't match and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import slices
from salesmart.llm.hashing import Words, contains
from salesmart.session import new_run_dir

#: Words of a window; a shorter item is one window of its own length.
WINDOW = 10
#: Text of one shard.
SHARD_BYTES = 4 << 20
#: Benchmark text that is broadcast at once; more goes over the documents in further passes.
BROADCAST_BYTES = 32 << 20
#: Windows by which a match is made longer at once.
STEP = 64
#: After lower-casing, words are digits, the letters a to z, and everything beyond ASCII.
BETWEEN = np.array([not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256)])

FOUND = "contamination"
MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())])
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(SPAN)), ("matches", pa.list_(MATCH))])
FOUND_TYPE = (
    "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, "
    "matches: array<struct<item_id: string, item_word: bigint, doc_word: bigint, n_words: bigint>>>"
)


class Benchmark:
    """The suffixes of benchmark items that begin a window, ready for looking up."""

    def __init__(self, items: list[tuple[str, str]]):
        words = Words([text.encode().lower() for _, text in items], BETWEEN)
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(words.hashes)
        self.shortest = int(words.counts[words.counts > 0].min(initial=WINDOW))
        length = np.minimum(words.counts[words.doc], WINDOW)
        at = np.flatnonzero(words.left >= length)
        numbers = self.number(words.hashes)
        low = suffix_keys(numbers, at, length[at])
        # Windows that an item repeats are looked up once, at their first place.
        _, window = np.unique(low, return_inverse=True)
        _, once = np.unique(words.doc[at] * len(at) + window, return_index=True)
        places = np.bincount(words.doc[at], minlength=len(items))
        self.repeating = places > np.bincount(words.doc[at[once]], minlength=len(items))
        self.windows = np.split(window, np.cumsum(places)[:-1])
        self.low, self.window, at = low[once], window[once], at[once]
        self.length, self.item = length[at], words.doc[at]
        self.word = at - words.first[self.item]
        self.high = suffix_keys(numbers, at, self.length, filler=0xFFFFFFFF)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Words as numbers from 1 on; 0 for those that no item has."""
        return np.where(contains(self.vocabulary, hashes), np.searchsorted(self.vocabulary, hashes) + 1, 0)


def suffix_keys(numbers: np.ndarray, at: np.ndarray, length: np.ndarray, filler: int = 0) -> np.ndarray:
    """The first words of each suffix as fixed-width bytes that sort like the words do."""
    steps = np.arange(WINDOW)
    words = np.concatenate([numbers, np.zeros(WINDOW, numbers.dtype)])[at[:, None] + steps]
    words = np.where(steps < length[:, None], words, filler)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def longest_matches(windows: np.ndarray, at: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For an item that repeats windows: from each place in the text where the last match has ended, the
    longest one, as its place among ``at``, its word in the item and its number of windows.

    ``windows`` are the item's, ``found`` those that begin at the ascending places ``at``.
    """
    order = np.argsort(windows, kind="stable")
    names, padded = windows[order], np.append(windows, np.full(STEP, -1))
    breaks = np.append(np.flatnonzero(np.diff(at) != 1) + 1, len(at))
    start = 0
    while start < len(at):
        end = breaks[np.searchsorted(breaks, start, "right")]
        begins = order[np.searchsorted(names, found[start]) : np.searchsorted(names, found[start], "right")]
        size, width = 1, min(STEP, end - start - 1)
        while width:
            ahead = size + np.arange(width)
            differs = padded[begins[:, None] + ahead] != found[start + ahead]
            longer = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
            begins, size = begins[longer == longer.max()], size + int(longer.max())
            width = min(STEP, end - start - size) if longer.max() == width else 0
        yield start, int(begins[0]), size
        start += size


def find_in_shard(texts: list[bytes], items: Benchmark) -> Iterator[tuple[int, np.ndarray, list[dict]]]:
    """Per text: its number of words, which of them an item's window covers, and the longest
    verbatim matches with their places."""
    words = Words([text.lower() for text in texts], BETWEEN)
    numbers = items.number(words.hashes)
    unknown = np.concatenate([np.flatnonzero(numbers == 0), [len(numbers)]])
    known = unknown[np.searchsorted(unknown, np.arange(len(numbers)))] - np.arange(len(numbers)) if len(numbers) else numbers
    depth = np.minimum(known, words.left)
    suffixes = np.flatnonzero(depth >= items.shortest)
    keys = suffix_keys(numbers, suffixes, np.minimum(depth[suffixes], WINDOW))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low, high = np.searchsorted(keys, items.low), np.searchsorted(keys, items.high, "right")
    count = high - low
    query = np.repeat(np.arange(len(count)), count)
    at = suffixes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    # Windows that follow each other in both the item and the text are one longer match.
    order = np.lexsort((at, items.item[query]))
    query, at = query[order], at[order]
    item, word, doc = items.item[query], items.word[query], words.doc[at]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] - at[:-1] != 1) | (word[1:] - word[:-1] != 1)
    for i in np.unique(item[items.repeating[item]]):
        low, high = np.searchsorted(item, [i, i + 1])
        new[low:high] = False
        for k, begin, _ in longest_matches(items.windows[i], at[low:high], items.window[query[low:high]]):
            new[low + k], word[low + k] = True, begin
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    size = at[last] - at[first] + items.length[query[last]]
    edges = np.bincount(at[first], minlength=len(numbers) + 1) - np.bincount(at[first] + size, minlength=len(numbers) + 1)
    hit = np.cumsum(edges)[:-1] > 0
    matches: dict[int, list[dict]] = {}
    for d, i, w, a, n in zip(doc[first].tolist(), item[first].tolist(), word[first].tolist(), at[first].tolist(), size.tolist()):
        matches.setdefault(d, []).append({"item_id": items.names[i], "item_word": w, "doc_word": a - int(words.first[d]), "n_words": n})
    for d in range(len(texts)):
        yield int(words.counts[d]), hit[words.first[d] : words.first[d + 1]], matches.get(d, [])


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _look_up(docs: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """One pass: adds what ``items`` match to what earlier passes found."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    at, before = docs.columns.index("text"), docs.columns.index(FOUND)

    def look_up(batches):
        benchmark = Benchmark(shared.value)
        for batch in batches:
            for shard in slices(batch, at, SHARD_BYTES):
                texts = [text.as_py().encode() if text.is_valid else b"" for text in shard.column(at)]
                found = []
                for old, (n_words, hit, matches) in zip(shard.column(before).to_pylist(), find_in_shard(texts, benchmark)):
                    for span in old["hits"] if old else []:
                        hit[span["start"] : span["end"]] = True
                    spans = [{"start": a, "end": b} for a, b in _spans(hit)]
                    found.append({"n_words": n_words, "hits": spans, "matches": matches + (old["matches"] if old else [])})
                columns = shard.columns
                columns[before] = pa.array(found, FOUND_ARROW)
                yield pa.RecordBatch.from_arrays(columns, shard.schema.names)

    return docs.mapInArrow(look_up, docs.schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``contamination``: the number of words, the spans of words that a
    benchmark window covers, and the longest matches (item, its word, the document's word,
    length). A window is ten words of an item, or all of a shorter one, in lower case.

    Null texts have no words, null or empty items no window; of repeated items each counts; an
    empty benchmark finds nothing. A column of that name is replaced, others stay.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // BROADCAST_BYTES))
    found = docs.withColumn(FOUND, F.lit(None).cast(FOUND_TYPE))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        found = _look_up(found, [(row.item_id or "", row.text) for row in part.toLocalIterator()])
        if k + 1 < passes:
            path = new_run_dir(docs.sparkSession, "contamination")
            found.write.parquet(path)
            found = docs.sparkSession.read.parquet(path)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a whole window of a benchmark item; same columns."""
    numbered = docs.toDF(*(c if c == "text" else f"column{k}" for k, c in enumerate(docs.columns)))
    found = find_contamination(numbered, benchmark)
    return found.where(F.size(f"{FOUND}.hits") == 0).drop(FOUND).toDF(*docs.columns)
