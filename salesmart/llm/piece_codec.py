"""Exact encoding and decoding of texts with a SentencePiece merge model.

A text is cut before each run of spaces, across which no piece reaches; the parts
repeat a lot, so each worker encodes a part once and keeps the result for later texts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from salesmart.llm.blocks import slices
from salesmart.llm.bpe import Vocabulary
from salesmart.llm.memo import Memo

#: How pieces write a space.
MARK = "▁"
PART = re.compile(" *[^ ]+| +")
CUT = re.compile("(?<=[^ ]) ")
#: Parts kept per worker, and the longest part that is kept.
CACHE_PARTS, CACHE_CHARS = 200_000, 60
#: Characters of a text that are taken apart at once.
SLICE = 1 << 20


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with the same model.

    For models of merge type with the identity normalizer, a leading space added, spaces
    kept as they are, byte fallback, and no piece with a space after another character;
    others are refused.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i).replace(MARK, " "): i for i in plain}
        self.scores = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        probe = " ﬁ  a\n"
        if len(self.bytes) != 256 or any(re.search("[^ ] |  [^ ]", p) for p in self.ids) or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{model_file} is not a merge model with byte fallback and plain spaces")
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == " "}
        self.controls = {i for i in size if model.is_control(i)}
        self.surfaces = {i: piece.encode() for piece, i in self.ids.items()}
        self.surfaces |= {i: bytes([value]) for value, i in self.bytes.items()}
        self.surfaces |= dict.fromkeys(self.controls, b"") | {i: " ⁇ ".encode() for i in size if model.is_unknown(i)}
        self.surface_of = {str(i): surface for i, surface in self.surfaces.items()}
        self.vocabulary = Vocabulary([p for p in self.ids if "  " not in p], lambda a, b: self.scores.get(a + b))
        self.unknown = re.compile("([^" + re.escape("".join(p for p in self.ids if len(p) == 1)) + "])")
        self.cached = Memo(self._ids_text, CACHE_PARTS)

    def _encode_part(self, part: str) -> list[int]:
        """Ids of one run of spaces and the word after it."""
        word = part.lstrip(" ")
        spaces = len(part) - len(word)
        ids: list[int] = []
        for k, known in enumerate(self.unknown.split(" " * (spaces > 0) + word)):
            if k % 2:
                ids += [self.bytes[value] for value in known.encode()]
            elif known:
                ids += [self.ids[token] for token in self.vocabulary.encode(known)]
        if spaces > 1:
            # Spaces merge with each other only after every other merge: all that no word has taken.
            alone = ids[:1] == [self.ids[" "]]
            ids = [self.ids[p] for p in self._merge_spaces(spaces - 1 + alone)] + ids[alone:]
        return ids

    def _merge_spaces(self, count: int) -> list[str]:
        """Pieces of a run of spaces. Long runs merge from the left into pieces of the largest
        power of two, so only what is left over needs merging."""
        largest = max(n for n in (1 << k for k in range(12)) if " " * n in self.ids)
        whole = max(0, count // largest - 2)
        return [" " * largest] * whole + self.vocabulary.merge(" " * (count - whole * largest))

    def _ids_text(self, part: str) -> str:
        return ",".join(map(str, self._encode_part(part)))

    def _text_of(self, part: str) -> str:
        return self.cached[part] if len(part) <= CACHE_CHARS else self._ids_text(part)

    def _parts(self, text: str) -> Iterator[list[str]]:
        text = " " + text.replace(MARK, " ") if text else ""
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + SLICE)
            end = cut.start() if cut else len(text)
            yield PART.findall(text, at, end)
            at = end

    def encode_slices(self, text: str) -> Iterator[np.ndarray]:
        """All ids of ``text``, without begin or end ids, some at a time."""
        for parts in self._parts(text):
            yield np.fromstring(",".join(map(self._text_of, parts)), np.int32, sep=",")

    def encode(self, text: str) -> list[int]:
        """All ids of ``text``, without begin or end ids."""
        return [i for ids in self.encode_slices(text) for i in ids.tolist()]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front. Each byte that
        is not part of valid UTF-8 becomes U+FFFD."""
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if i not in self.controls), None)
        if first in self.spaced:
            raw = raw[1:]
        return "".join("\ufffd" if "\udc80" <= c <= "\udcff" else c for c in raw.decode("utf-8", "surrogateescape"))

    def digest(self, text: str) -> tuple[int, str, str]:
        """Token count, SHA-256 of the comma-joined ids, SHA-256 of the text decoded from them."""
        count, ids_hash, text_hash, first = 0, hashlib.sha256(), hashlib.sha256(), True
        for parts in self._parts(text):
            ids = ",".join(map(self._text_of, parts))
            ids_hash.update(("" if first else ",").encode() + ids.encode())
            tokens = ids.split(",")
            count += len(tokens)
            text_hash.update(b"".join(map(self.surface_of.__getitem__, tokens))[first:])
            first = False
        return count, ids_hash.hexdigest(), text_hash.hexdigest()


@functools.lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids`` (array of int): the token ids of every whole text; null and empty
    texts have an empty array. Repeated rows stay; other columns are ignored."""
    model_file = model_file or default_model()

    def encode(batches):
        for batch in batches:
            for rows in slices(batch, 1, SLICE):
                ids = [np.concatenate([np.zeros(0, np.int32), *codec(model_file).encode_slices(text.as_py() or "")]) for text in rows["text"]]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def digest_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text, encoded and
    decoded again; null counts as empty. Repeated rows stay; other columns are ignored."""
    model_file = model_file or default_model()

    def digest(batches):
        for batch in batches:
            found = [codec(model_file).digest(text.as_py() or "") for text in batch["text"]]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))] if found else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
