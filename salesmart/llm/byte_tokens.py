"""Token ids of texts for a byte-level BPE tokenizer file, as a packed array.

The tokenizers library defines the ids. tiktoken gives the same ones from the same merges
several times faster, so it encodes all texts but those it can't take: its split pattern gives up
on white space of hundreds of thousands of characters.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from salesmart.llm.token_counts import SPLIT, byte_letters


class ByteTokens:
    """Encodes as the tokenizers library does with the same file: special strings in a text
    count as one token each, and nothing is added, cut or padded."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        before, ids = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"])
        merged = [ids[a + b] for a, b in pairs]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = not (spec["normalizer"] or before.get("add_prefix_space") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
        # tiktoken merges the pair with the lowest id first, so ids must follow the order of merges.
        if before.get("type") != "ByteLevel" or not before.get("use_regex", True) or not plain or merged != sorted(merged):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer with ids in the order of merges")
        letters = str.maketrans(byte_letters())
        ranks = {token.translate(letters).encode("latin-1"): i for token, i in ids.items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.whole.no_truncation()
        self.whole.no_padding()

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text`` as little-endian unsigned 32-bit numbers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")


@functools.lru_cache(maxsize=2)
def byte_tokens(tokenizer_file: str) -> ByteTokens:
    """One encoder per worker process and file."""
    return ByteTokens(tokenizer_file)
