"""Sequences hold every token once, without gaps, and there are few of them."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import packing
from salesmart.llm.byte_tokens import ByteTokens
from salesmart.llm.token_counts import default_tokenizer
from tests.llm.rows import documents, mixed_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_tokenizer_library(tokenizer):
    rng = random.Random(2)
    letters = [*" \t\n 　\x1c\x85abé日😀'1.", "<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [" " * 2_000_000 + "x", "ab" * 500_000]
    own = ByteTokens(default_tokenizer())
    for text in texts:
        assert own.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_sequences(spark, tokenizer):
    texts = [*mixed_texts(5), "word " * 3000]
    docs = documents(spark, texts).repartition(3)
    packed = packing.pack_pieces(packing.token_pieces(docs, capacity=50), 50).collect()
    by_sequence, by_document = {}, {}
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 50
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
        by_document.setdefault(row.doc_id, []).append((row.piece, row.start, ids))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 50
    expected = {}
    for row in docs.collect():
        expected.setdefault(row.doc_id, []).append(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2])
    for doc_id, pieces in by_document.items():
        copies = len(expected[doc_id])  # a repeated row is packed again
        pieces = sorted(pieces)[::copies]
        assert [start for _, start, _ in pieces] == np.cumsum([0, *(len(ids) for _, _, ids in pieces)])[:-1].tolist()
        assert all(len(ids) == 50 for _, _, ids in pieces[1:])
        assert sum((ids for _, _, ids in pieces), []) == expected[doc_id][0]
    assert by_document.keys() == expected.keys()
    tokens = sum(row.length for row in packed)
    assert len(by_sequence) <= 1.1 * tokens / 50 + 1


def test_empty_table(spark):
    assert packing.pack_pieces(packing.token_pieces(documents(spark, [])), 1024).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_piece_and_are_near_the_bound(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(101, np.int64)
    np.add.at(counts, rng.integers(1, 101 if seed % 2 else 40, 10 ** (1 + seed // 2) * 3), rng.integers(1, 50))
    plan = packing.plan_sequences(counts)
    held = np.zeros_like(counts)
    for pieces, times in plan.items():
        assert times > 0 and sum(n * k for n, k in pieces) <= 100
        for n, k in pieces:
            held[n] += k * times
    assert (held == counts).all()
    assert sum(plan.values()) <= sum(packing.best_fit(counts).values()) * 1.02 + 1


def test_knapsack_is_worth_most():
    prices = np.array([-np.inf, -np.inf, 3.0, 5.0, -np.inf, 9.0])
    best, _ = packing.knapsack(prices, 5)
    assert best.tolist() == [0, 0, 3, 5, 6, 9]
