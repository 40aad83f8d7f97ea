"""Token ids and counts, against the libraries that own the vocabulary files."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm import piece_codec, token_counts
from tests.llm.rows import documents, mixed_texts

ODD = ["", " ", "  a", "a  ", "\n\t x", "▁a", "日本語 テスト", "🙂🙂", "\x00\x01", "a" * 3000, " " * 3001, "don't we'll 'S", "é" * 50, "<s></s><unk>", "<|endoftext|>a <|endoftext|>", "1234567 89", " x　"]


def random_texts(count=300):
    rng = random.Random(1)
    letters = "abcdetn  \n'.,15éß日🙂▁<>|"
    return ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(count)]


def test_pieces_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=piece_codec.default_model())
    own = piece_codec.codec(piece_codec.default_model())
    for text in [*ODD, *random_texts()]:
        ids = library.encode(text)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_counts_equal_the_library():
    path = token_counts.default_tokenizer()
    library, own = Tokenizer.from_file(path), token_counts.counter(path)
    for text in [*ODD, *random_texts()]:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    for text in [*(t for t in ODD if len(t) < 100), *random_texts(40)]:
        assert own.prefix_counts(text) == [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]


def test_tables_of_tokens(spark):
    docs = documents(spark, [*mixed_texts(6), *ODD])
    library = sentencepiece.SentencePieceProcessor(model_file=piece_codec.default_model())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = piece_codec.encode_documents(docs).collect()
    assert len(found) == docs.count() and all(r.ids == library.encode(texts[r.doc_id]) for r in found)
    cut = {r.doc_id: r for r in token_counts.truncate_to_budget(docs, 7).collect()}
    assert all(r.n_tokens <= 7 and texts[i].startswith(r.text or "") for i, r in cut.items())
    assert all(r.n_bytes == len(texts[r.doc_id].encode()) for r in token_counts.count_tokens(docs).collect())
    none = documents(spark, [])
    assert piece_codec.digest_documents(none).count() == token_counts.count_tokens(none).count() == 0


def test_models_of_other_kinds_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
