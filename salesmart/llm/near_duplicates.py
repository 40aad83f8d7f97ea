"""Documents that share most of their five-word shingles, joined by MinHash bands.

Texts with the same set of shingles count as one. The others meet in buckets: two sets fall
into the same bucket of a band if all minima of the band agree. Sets that buckets connect form
a candidate group, in which every pair is compared in full. Groups are compared in parts, two
parts to a task, so that no group has to fit into one; tasks return sums, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import slices
from salesmart.llm.contamination import BETWEEN
from salesmart.llm.hashing import Words, mix, span_hashes, window_hashes
from salesmart.operators.identity import connected_labels
from salesmart.session import new_run_dir

#: Words of a shingle, and the share of common shingles from which two texts are near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Minima of a band, and how surely a pair at the least similarity shares a bucket.
BAND_ROWS, RECALL = 6, 0.999
#: Sets and shingles of the parts that groups are compared in.
PART_SETS, PART_SHINGLES = 1024, 4_000_000
#: Text that is hashed at once, and the rows up to which a side of a join is broadcast.
SLICE_BYTES, BROADCAST_ROWS = 4 << 20, 1_000_000


def bands_for(similarity: float, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """The fewest bands with which a pair of that similarity shares a bucket with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as hashes of 48 bits, text by text, and where each text's
    begin. Words are compared in lower case; a text of fewer than five has one shingle."""
    words = Words([text.lower() for text in texts], BETWEEN)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    at = np.flatnonzero(words.left >= SHINGLE)
    hashes = np.concatenate([window_hashes(words.hashes, SHINGLE)[at], span_hashes(words.hashes, words.first[short], words.first[short + 1])])
    text = np.concatenate([words.doc[at], short]).astype(np.uint64)
    both = np.sort(text << np.uint64(48) | hashes >> np.uint64(16))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & np.uint64((1 << 48) - 1), np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))


def packed(found: np.ndarray) -> np.ndarray:
    """Shingles as rows of the six bytes that their 48 bits take."""
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def unpacked(stored: pa.Buffer) -> np.ndarray:
    found = np.zeros((stored.size // 6, 8), np.uint8)
    found[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return found.view("<u8").ravel()


def bucket_keys(found: np.ndarray, first: np.ndarray, bands: int) -> np.ndarray:
    """One key per text and band, from the texts' shingles; each text must have some."""
    random = np.random.default_rng(5)
    factors, shifts = (random.integers(0, 1 << 32, bands * BAND_ROWS, np.uint32) for _ in range(2))
    low = mix(found).astype(np.uint32)
    keys = np.zeros((bands, len(first)), np.uint64)
    for k, (factor, shift) in enumerate(zip(factors | np.uint32(1), shifts)):
        band = k // BAND_ROWS
        keys[band] = mix(keys[band] + np.minimum.reduceat(low * factor + shift, first) + np.uint64(band + 1))
    return keys.T


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _small_side(stored: DataFrame) -> DataFrame:
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def _hash_sets(docs: DataFrame, bands: int) -> DataFrame:
    """Per document a row number, the hash of its set, the set's size, its bucket keys and the set."""

    def hashed(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch.select(["doc_id", "text"]), 1, SLICE_BYTES):
                found, first = shingles([text.as_py().encode() if text.is_valid else b"" for text in part["text"]])
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                sets, keys = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), bands), np.uint64)
                if len(full):
                    sets[full] = mix(np.add.reduceat(mix(found), first[full])).view(np.int64)
                    keys[full] = bucket_keys(found, first[full], bands)
                stored = packed(found)
                columns = {
                    "doc_id": part["doc_id"],
                    "row": pa.array(np.arange(row, row + len(sizes))),
                    "set": pa.array(sets, mask=sizes == 0),
                    "size": pa.array(sizes),
                    "keys": pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * bands, keys.view(np.int64).ravel()),
                    "shingles": pa.array([stored[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                }
                row += len(sizes)
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, row long, set long, size long, keys array<long>, shingles binary")
    return _stored(rows, "shingles")


def _compare(similarity: float):
    """Compares the sets of one part with each other, or those of two parts: per set how many
    documents are similar, and one set of those that similar pairs connect it with."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part").combine_chunks()
        ids, copies, part = (rows[c].to_numpy() for c in ("set", "copies", "part"))
        sets = [unpacked(s.as_buffer()) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        first = np.cumsum([0, *sizes])
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        second = int(np.searchsorted(part, part[0], "right"))
        two = rows["low"][0] != rows["high"][0]
        own = np.zeros(number.max() + 1, np.int32)
        links, heads = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a in range(second if two else len(ids) - 1):
            start = second if two else a + 1
            if start == len(ids):
                break
            own[number[first[a] : first[a + 1]]] = 1
            common = np.add.reduceat(own[number[first[start] :]], first[start:-1] - first[start])
            own[number[first[a] : first[a + 1]]] = 0
            similar = start + np.flatnonzero(common * (1 + similarity) >= similarity * (sizes[a] + sizes[start:]) - 1e-9)
            if len(similar):
                links[a] += copies[similar].sum()
                links[similar] += copies[a]
                joined = np.unique(heads[[a, *similar]])
                heads[np.isin(heads, joined)] = joined[0]
        return pa.table({"set": ids, "links": links, "head": ids[heads]})

    return compare


def _candidate_groups(rows: DataFrame) -> DataFrame:
    """``set, group`` of the sets that share a bucket with another set."""
    keys = rows.select("set", F.explode("keys").alias("key")).where("set is not null")
    shared = _stored(keys.groupBy("key").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("head < last").select("key", "head"), "buckets")
    edges = _stored(keys.join(_small_side(shared), "key").where("set != head").select(F.col("set").alias("src"), F.col("head").alias("dst")).distinct(), "candidates")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_labels(ids, edges).select(F.col("id").alias("set"), F.col("label").alias("group"))


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, n_links``: for every row its class and the number of other rows that are
    near duplicates of it, exact copies included.

    Near duplicates share at least ``similarity`` of all shingles that either has. Classes are
    what chains of near duplicates connect, named by their smallest doc_id. Texts without a word
    (null, empty or signs only) are alone. Repeated rows are copies of each other; rows with the
    same doc_id and other texts are told apart. Other columns are ignored.
    """
    rows = _hash_sets(docs, bands_for(similarity))
    sets = rows.where("set is not null").groupBy("set").agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.min("doc_id").alias("least"), F.max("size").alias("size"))
    groups = _candidate_groups(rows)
    members = _stored(sets.join(groups, "set"), "members")
    totals = members.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("size") / PART_SHINGLES)).alias("parts"))
    members = members.join(totals, "group").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")))
    placed = rows.select("row", "shingles").join(_small_side(_stored(members.drop("least", "size"), "parts")), "row")
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = pairs.select("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set", "copies", "shingles")
    compared = _stored(pairs.groupBy("group", "low", "high").applyInArrow(_compare(similarity), "set long, links long, head long"), "links")

    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    heads = connected_labels(links.select(F.col("set").alias("id")), compared.select(F.col("set").alias("src"), F.col("head").alias("dst")))
    together = sets.join(links, "set", "left").join(heads.withColumnRenamed("id", "set"), "set", "left")
    together = _stored(together.where("copies > 1 or links > 0").withColumn("label", F.coalesce("label", "set")), "classes")
    names = together.groupBy("label").agg(F.min("least").alias("class_id"))
    found = _stored(together.join(names, "label").select("set", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "found")
    return rows.select("doc_id", "set").join(_small_side(found), "set", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of every class of near duplicates, the first stored; same columns."""
    row = next(name for name in ("row", *(f"row_{k}" for k in range(len(docs.columns)))) if name.lower() not in {c.lower() for c in docs.columns})
    numbered = _stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = group_near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), similarity)
    later = _stored(classes.where("doc_id != class_id").select(F.col("doc_id").alias(row)), "later")
    return numbered.join(_small_side(later), row, "left_anti").drop(row)
