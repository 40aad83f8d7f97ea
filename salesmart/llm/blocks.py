"""Documents in compressed blocks, and keys that blocks share.

Finding repeats takes several looks at every text. Texts are packed once into blocks of a few
MB; each look sends short keys from the blocks through a shuffle, which returns to every block
those of its keys that matter. A block sends a key once however often it holds it, so a very
frequent key has at most one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

BLOCK_BYTES = 4 << 20
#: Blocks are written once and moved twice, so they are packed tightly.
COMPRESSION = 9
KEYS = "key long, block long, low long, high long"
#: Stands for a null doc_id: such a document comes after all others.
LAST_ID = np.iinfo(np.int64).max


def slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut after every row that completes ``size`` bytes of text in a column."""
    start = done = 0
    for row, text in enumerate(batch.column(column)):
        done += len(text.as_buffer() or b"") if text.is_valid else 0
        if done >= size or row == batch.num_rows - 1:
            yield batch.slice(start, row + 1 - start)
            start, done = row + 1, 0


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", COMPRESSION))) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> tuple[pa.Array, np.ndarray, list[bytes]]:
    """The doc_id column of a block, the same as numbers without nulls, and the texts in UTF-8."""
    rows = pa.ipc.open_stream(packed).read_all()
    ids = rows["doc_id"].combine_chunks()
    return ids, ids.fill_null(LAST_ID).to_numpy(zero_copy_only=False), [t or b"" for t in rows["text"].to_pylist()]


def pack_documents(docs: DataFrame) -> DataFrame:
    """A stored table ``block, docs`` of all rows' ``doc_id`` and ``text``; null texts are empty."""

    def pack(batches):
        task, count, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def block():
            return pa.RecordBatch.from_pydict({"block": [task << 32 | count], "docs": [_packed(pa.Table.from_batches(waiting))]})

        for batch in batches:
            batch = pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"].cast(pa.binary())], ["doc_id", "text"])
            start = 0
            for row, text in enumerate(batch["text"]):
                size += len(text.as_buffer()) if text.is_valid else 0
                if size >= BLOCK_BYTES or row == batch.num_rows - 1:
                    waiting.append(batch.slice(start, row + 1 - start))
                    start = row + 1
                if size >= BLOCK_BYTES:
                    yield block()
                    count, waiting, size = count + 1, [], 0
        if waiting:
            yield block()

    path = new_run_dir(docs.sparkSession, "blocks")
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "block long, docs binary")
    packed.write.option("compression", "uncompressed").parquet(path)
    return docs.sparkSession.read.parquet(path)


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key, with the least and the greatest of its values."""
    if not len(keys):
        return keys, values, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)


def key_rows(block: int, keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.uint64).view(np.int64)), pa.array(np.full(len(keys), block)), pa.array(low), pa.array(high)], ["key", "block", "low", "high"])


def _by_key(rows: DataFrame, look: Callable[..., np.ndarray]) -> DataFrame:
    """Rows that ``look(key, low, high, carried)`` marks, with all rows of a key side by side."""

    def kept(batches: Iterator[pa.RecordBatch]):
        carried: dict = {}
        for batch in batches:
            key, low, high = (batch[c].to_numpy() for c in ("key", "low", "high"))
            if len(key):
                marked, low = look(key, low, high, carried)
                found = pa.RecordBatch.from_arrays([batch["key"], batch["block"], pa.array(low), batch["high"]], batch.schema.names)
                yield found.filter(pa.array(marked))

    return rows.repartition("key").sortWithinPartitions("key", "low").mapInArrow(kept, KEYS)


def first_elsewhere(rows: DataFrame) -> DataFrame:
    """Rows whose key also has a value below their greatest one, which is ``low + high``; ``low``
    becomes the key's least value."""

    def look(key, low, high, carried):
        new = np.concatenate([[key[0] != carried.get("key")], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        least = np.where(first < 0, carried.get("least", 0), low[np.maximum(first, 0)])
        carried.update(key=key[-1], least=least[-1])
        return low + high > least, least

    return _by_key(rows, look)


def shared(rows: DataFrame) -> DataFrame:
    """Rows whose key has different values: in their own block, or in another row. Further
    columns stay.

    Only neighbours are compared, so a key's rows are never held together."""

    def kept(batches: Iterator[pa.RecordBatch]):
        last, last_marked = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            both = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks()
            key, low, high = (both[c].to_numpy() for c in ("key", "low", "high"))
            same = key[1:] == key[:-1]
            marked = (low != high) | np.append(same, False) | np.insert(same, 0, last_marked)
            last, last_marked = both.slice(len(key) - 1).to_batches()[0], bool(marked[-1])
            yield from both.slice(0, len(key) - 1).filter(pa.array(marked[:-1])).to_batches()
        if last is not None and last_marked:
            yield last

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(kept, rows.schema)


def return_to_blocks(blocks: DataFrame, rows: DataFrame, **columns: str) -> DataFrame:
    """``blocks`` with lists of what ``rows`` has for each block: ``name=column`` of ``rows``."""
    lists = rows.groupBy("block").agg(*(F.collect_list(column).alias(name) for name, column in columns.items()))
    return blocks.join(lists, "block", "left")


def numbers(values: pa.Scalar) -> np.ndarray:
    """A list column's entry as numbers; null is empty."""
    return values.values.to_numpy(zero_copy_only=False) if values.is_valid else np.zeros(0, np.int64)
