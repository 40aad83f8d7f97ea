"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row bind to one vector:
the first letter's permuted twice, the second's once, the third's as it is, multiplied.
A text bundles (adds up) the vectors of all its letter triples, a language those of all its
texts, and a text belongs to the language with the largest cosine.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import slices

DIMENSIONS = 512
SEED = 7
#: Letters are told apart by this many slots; slot 0 stands for all between words.
SLOTS = 256
#: Letter triples whose vectors are held at once, and characters of a text that are read at once.
TRIPLES, SLICE = 4096, 1 << 20
UNKNOWN = "und"


@functools.cache
def _slot_table() -> np.ndarray:
    """Per code point its slot: 0 for what isn't a letter, one for both cases of a letter."""
    points = range(0x110000)
    return np.fromiter((1 + ord(chr(p).lower()[0]) % (SLOTS - 1) if chr(p).isalpha() else 0 for p in points), np.uint8, len(points))


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    plain = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SLOTS, DIMENSIONS))
    return np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain


def triple_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letter triples of a text, as numbers, and how often each occurs. All between two
    words, and around the text, is one space; a triple around a lone space isn't counted twice."""
    total = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(text), SLICE):
        # Slices overlap, so that triples across their border are kept.
        points = np.frombuffer(text[max(0, at - 2) : at + SLICE].encode("utf-32-le", "replace"), np.uint32)
        slots = np.concatenate([[0], _slot_table()[points], [0]]).astype(np.int64)
        slots = slots[np.concatenate([[True], (slots[1:] > 0) | (slots[:-1] > 0)])]
        triples = (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]
        found = np.unique(triples, return_counts=True)
        total = found if not at else _add(*map(np.concatenate, zip(total, found)))
    return total


def _add(triples: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal triples counted together."""
    distinct, where = np.unique(triples, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)


def bundle(triples: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the triples' vectors."""
    first, second, third = _letters()
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(triples), TRIPLES):
        t = triples[at : at + TRIPLES]
        bound = first[t // SLOTS**2] * second[t // SLOTS % SLOTS] * third[t % SLOTS]
        total += counts[at : at + TRIPLES].astype(np.float32) @ bound if counts.max() < 4096 else counts[at : at + TRIPLES] @ bound.astype(np.float64)
    return total


def triples_by_language(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The letter triples of all texts of each ``lang``, counted. A text's triples take more room
    than the text, so those of few texts are held at once."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for rows in slices(batch, batch.schema.names.index("text"), SLICE):
        found: dict[str, list] = {}
        for text, lang in zip(rows["text"], rows["lang"].to_pylist()):
            found.setdefault(lang, [counts[lang]] if lang in counts else []).append(triple_counts(text.as_py()))
        counts |= {lang: _add(*map(np.concatenate, zip(*counted))) for lang, counted in found.items()}
    return counts


def learn_languages(docs: DataFrame) -> pd.DataFrame:
    """A prototype vector per language from ``text`` and ``lang`` of all rows where neither is
    null: one row of 512 numbers per distinct ``lang``. Tasks send sums per language, never texts.
    Empty if no row qualifies."""

    def sums(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counted in triples_by_language(batch).items():
                found[lang] = found.get(lang, 0) + bundle(*counted)
        for lang, total in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "at": np.arange(DIMENSIONS), "total": np.rint(total).astype(np.int64)})

    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    parts = labelled.mapInArrow(sums, "lang string, at long, total long")
    rows = parts.groupBy("lang", "at").agg(F.sum("total").alias("total")).toPandas()
    return rows.pivot(index="lang", columns="at", values="total").sort_index().astype(float)


def identify_languages(docs: DataFrame, languages: pd.DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the language whose prototype has the largest
    cosine with the whole text, and that cosine from 0 to 1. Texts that are null or have no
    letter get ``und`` and 0, and so do all texts if no language was learned; of equal
    languages the first by name wins. Columns of those names are replaced."""
    names = list(languages.index)
    vectors = languages.to_numpy(float).reshape(len(names), DIMENSIONS)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def judge(text: str | None) -> tuple[str, float]:
        triples, counts = triple_counts(text or "")
        if not names or not triples.any():
            return UNKNOWN, 0.0
        own = bundle(triples, counts)
        cosines = vectors @ own / max(np.linalg.norm(own), 1e-9)
        best = int(cosines.argmax())
        return names[best], float(min(1.0, max(0.0, cosines[best])))

    def identify(batches):
        for batch in batches:
            for rows in slices(batch, at, SLICE):
                found = [judge(text.as_py()) for text in rows.column(at)]
                more = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(identify, ", ".join([*fields, "lang_pred string", "score double"]))
