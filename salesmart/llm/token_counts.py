"""Token counts of texts and of all their prefixes for a byte-level BPE tokenizer.

Each prefix keeps its last token and its count, so one pass tells the count of a text
at every place it could be cut, and a budget is met without encoding again.
"""

from __future__ import annotations

import functools
import json
import os
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salesmart.llm.bpe import Vocabulary
from salesmart.llm.memo import Memo

#: Unicode white space, as the tokenizer's split pattern means it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word after it: what comes before never changes how it is split.
PART = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
LEADING_WHITE = re.compile(f"[{WHITE}]*")
CUT = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")
#: The tokenizer's published split pattern.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CONTRACTION = re.compile("'(?:re|ve|ll)")
#: Parts kept per worker, and the longest part that is kept.
CACHE_PARTS, CACHE_CHARS = 400_000, 60
#: Characters of a text that are taken apart at once.
SLICE = 1 << 20


def byte_letters() -> dict[str, str]:
    """How vocabulary files of this kind write bytes: printable ones as themselves, the others
    as the letters from U+0100 on, in order. Maps each letter to the character of its byte."""
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + k): chr(b) for k, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizers library does with the same file, special strings in a
    text counting as one token each, nothing added, cut or padded."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True) or spec["normalizer"]:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        letters = str.maketrans(byte_letters())
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"])
        ranks = {(a.translate(letters), b.translate(letters)): rank for rank, (a, b) in enumerate(pairs)}
        self.vocabulary = Vocabulary([*map(chr, range(256)), *(a + b for a, b in ranks)], lambda a, b: ranks.get((a, b)))
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.counts = Memo(self._count_part, CACHE_PARTS)

    def _count_part(self, part: str) -> int:
        return sum(self._prefixes(piece)[-1] for piece in SPLIT.findall(part))

    def _prefixes(self, piece: str) -> list[int]:
        return self.vocabulary.prefix_counts(piece.encode().decode("latin-1"))

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        total, at = 0, 0
        for found in [*self.special.finditer(text), None]:
            end = found.start() if found else len(text)
            while at < end:
                cut = CUT.search(text, at + SLICE, end)
                to = cut.start() if cut else end
                total += sum([self.counts[p] if len(p) <= CACHE_CHARS else self._count_part(p) for p in PART.findall(text, at, to)])
                at = to
            if found:
                total, at = total + 1, found.end()
        return total

    def _count_part_prefixes(self, part: str) -> list[int]:
        """Tokens of every prefix of a part, by characters, from the first one on."""
        white = LEADING_WHITE.match(part).end()
        counts = self._by_character(part[:white])
        before, at = 0, 0
        for piece in SPLIT.findall(part):
            own = [1, 2, self._prefixes(piece)[-1]] if CONTRACTION.fullmatch(piece) else self._by_character(piece)
            at += len(piece)
            # Cut inside its white space, a part is one piece; that part is counted above.
            counts += [before + n for n in own[len(own) - max(0, at - max(white, at - len(piece))) :]]
            before += own[-1]
        return counts

    def _by_character(self, piece: str) -> list[int]:
        counts, at, found = self._prefixes(piece), 0, []
        for character in piece:
            at += len(character.encode())
            found.append(counts[at])
        return found

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:k]`` for every k from 0 to its length."""
        counts, before, at = [0], 0, 0
        for found in [*self.special.finditer(text), None]:
            # A special string that is cut short is ordinary text.
            end = found.end() - 1 if found else len(text)
            total = before
            for part in PART.findall(text, at, end):
                own = self._count_part_prefixes(part)
                counts += [total + n for n in own]
                total += own[-1]
            if found:
                before = counts[found.start()] + 1
                counts.append(before)
                at = found.end()
        return counts


@functools.lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(tokenizer_file)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, limit: int = 1024, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text; null counts as empty.
    Repeated rows stay; other columns are ignored."""
    tokenizer_file = tokenizer_file or default_tokenizer()

    def count(batches):
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            tokens = [counter(tokenizer_file).count(text) for text in texts]
            columns = [batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def truncate_to_budget(docs: DataFrame, budget: int, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, text, n_tokens``: the longest prefix of each text with at most ``budget`` tokens,
    and its count. Null stays null, with no tokens."""
    tokenizer_file = tokenizer_file or default_tokenizer()

    def cut(batches):
        for batch in batches:
            texts, tokens = [], []
            for text in batch["text"].to_pylist():
                # One more character can lower the count, so the last prefix that fits counts.
                counts = counter(tokenizer_file).prefix_counts(text or "")
                end = max(k for k, n in enumerate(counts) if n <= budget)
                texts.append(None if text is None else text[:end])
                tokens.append(counts[end])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(tokens, pa.int64())], ["doc_id", "text", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, text string, n_tokens long")
