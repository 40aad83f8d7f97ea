"""Removing passages that an earlier document already has, word by word.

A passage counts from 13 words on. Documents hash seven-word anchors only at places 0, 1 and 3
of every seven: whatever the distance between two copies of a passage, some anchor of one
stands at the same words as an anchor of the other. Only windows around anchors that several
documents share are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm import blocks as B
from salesmart.llm.hashing import WHITE, Words, contains, covered, window_hashes

#: Words of a passage.
WINDOW = 13
#: Every difference modulo 7 is a difference of two of these places.
PERIOD, COVER = 7, (0, 1, 3)
#: Within any window, an anchor of this length fits behind each of the first seven words.
ANCHOR = WINDOW - PERIOD + 1
RESULT = "doc_id long, text string, n_words long, n_removed long"


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start, and their hashes."""
    place = np.arange(len(words.doc)) - words.first[words.doc]
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (words.left >= ANCHOR) & (words.counts[words.doc] >= WINDOW))
    return at, window_hashes(words.hashes, ANCHOR)[at] >> np.uint64(16)  # short keys suffice to pick out windows


def _windows(words: Words, shared_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows that hold a shared anchor start, and their hashes."""
    at, keys = _anchors(words)
    near = np.zeros(len(words.doc) + PERIOD, np.int64)
    near[at[contains(np.sort(shared_anchors), keys)] + PERIOD - 1] = 1
    # Marks reach back from an anchor to the first window that holds it.
    reach = covered(near[::-1], PERIOD)[::-1][PERIOD - 1 : len(words.doc) + PERIOD - 1] if len(words.doc) else near[:0] > 0
    at = np.flatnonzero(reach & (words.left >= WINDOW))
    return at, window_hashes(words.hashes, WINDOW)[at]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each document's words, joined by one space, without
    those in a run of 13 words that also stands in a document with a smaller doc_id.

    Words are runs of anything but ASCII white space, compared as they are. Judged on the input:
    removing a passage from one document never saves it in another. Null texts have no words;
    a null doc_id comes after all others; rows with the same doc_id don't affect each other.
    """
    packed = B.pack_documents(docs)

    def send_anchors(batches):
        for batch in batches:
            for block, packed_docs in zip(batch["block"].to_pylist(), batch["docs"].to_pylist()):
                _, ids, texts = B.unpack(packed_docs)
                words = Words(texts, WHITE)
                at, keys = _anchors(words)
                keys, low, high = B.grouped(keys, ids[words.doc[at]])
                yield B.key_rows(block, keys, np.zeros_like(low), np.minimum(high - low, 1))  # all that matters is whether they differ

    def send_windows(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                anchors = B.numbers(batch["anchors"][row])
                if len(anchors):
                    _, ids, texts = B.unpack(batch["docs"][row].as_py())
                    words = Words(texts, WHITE)
                    at, keys = _windows(words, anchors.view(np.uint64))
                    keys, low, high = B.grouped(keys, ids[words.doc[at]])
                    yield B.key_rows(batch["block"][row].as_py(), keys, low, high - low)  # mostly 0, which packs well

    def remove(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, ids, texts = B.unpack(batch["docs"][row].as_py())
                words = Words(texts, WHITE)
                windows, least = B.numbers(batch["windows"][row]).view(np.uint64), B.numbers(batch["least"][row])
                gone = np.zeros(len(words.doc), bool)
                if len(windows):
                    order = np.argsort(windows)
                    windows, least = windows[order], least[order]
                    keys = window_hashes(words.hashes, WINDOW)
                    whole = np.flatnonzero(words.left >= WINDOW)
                    whole = whole[contains(windows, keys[whole])]
                    starts = np.zeros(len(words.doc), np.int64)
                    starts[whole] = least[np.searchsorted(windows, keys[whole])] < ids[words.doc[whole]]
                    gone = covered(starts, WINDOW)
                kept, removed = [], []
                for d, text in enumerate(texts):
                    out = gone[words.first[d] : words.first[d + 1]]
                    parts = text.split()
                    removed.append(int(out.sum()))
                    kept.append(b" ".join([w for w, o in zip(parts, out.tolist()) if not o] if removed[-1] else parts))
                columns = [doc_ids, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    anchors = B.shared(packed.mapInArrow(send_anchors, B.KEYS))
    windows = B.first_elsewhere(B.return_to_blocks(packed, anchors, anchors="key").select("block", "docs", "anchors").mapInArrow(send_windows, B.KEYS))
    return B.return_to_blocks(packed, windows, windows="key", least="low").mapInArrow(remove, RESULT)
