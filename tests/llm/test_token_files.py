from __future__ import annotations

import random

import numpy as np
import pytest
from texts import documents

from verdant.llm import tokenizing
from verdant.llm.token_files import document_starts, pack_integers, read_token_files, unpack_integers, write_token_files
from verdant.llm.tokenizing import TextEncoder, read_tokenizer, tokenizer_file
from verdant.session import fresh_dir


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(tokenizer_file("byte_bpe_50k.json"))


def plain_ids(tokenizer, text):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    return plain.encode(text or "", add_special_tokens=False).ids


def test_integers_of_all_widths_survive():
    rng = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype("<u4")
        control, data = pack_integers(values)
        assert len(control) == -(-n // 4)
        assert len(data) == sum(max(1, -(-int(v).bit_length() // 8)) for v in values)
        assert (unpack_integers(control, data, n) == values).all()


def test_remembered_words_give_the_same_ids(tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    parts = [" ", "  ", "\n", "\t", "a", "the", "don't", "é", "12", ".", ",", " ", "<|endoftext|>", "日本", "\x1c", "\xa0"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    for text, ids in zip(texts, TextEncoder(tokenizer).encode(texts)):
        assert list(ids) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_slices_of_plain_and_loose_texts_keep_their_order(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "SLICE_CHARS", 60)
    texts = ["one two, three\nfour", "", "two  three", "\n\nfour five.", "one", "é two é\né", " six", "two three four "] * 5
    assert [list(ids) for ids in TextEncoder(tokenizer).encode(texts)] == [plain_ids(tokenizer, x) for x in texts]


def test_words_that_start_a_line_are_merged_once_without_the_full_tokenizer(tokenizer):
    encoder, merged, merge = TextEncoder(tokenizer), [], TextEncoder(tokenizer)._merge
    encoder._merge = lambda letters: merged.append(letters) or merge(letters)
    text = "one two\ntwo, two.\ntwo"
    for ids in encoder.encode([text, text]):
        assert list(ids) == plain_ids(tokenizer, text)
    assert sorted(merged) == ["two", "\u0120two"]


def test_files_return_the_ids_in_order(spark, tokenizer):
    texts = [(5, "a b c"), (None, "no id"), (2, None), (3, ""), (9, "word " * 30_000), (5, "a b c"), (4, " \n é")]
    path = fresh_dir(spark, "test")
    write_token_files(documents(spark, texts), path, tokenizer, end_id=0)
    rows = read_token_files(spark, path).join(document_starts(spark, path), "position").orderBy("position").collect()
    assert [r.doc_id for r in rows] == [None, 2, 3, 4, 5, 5, 9]
    start = 0
    for row in rows:
        ids = list(np.frombuffer(row.ids, dtype="<u4"))
        assert ids == [*plain_ids(tokenizer, next(t for i, t in texts if i == row.doc_id)), 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark, tokenizer):
    path = fresh_dir(spark, "test")
    write_token_files(documents(spark, {}), path, tokenizer, end_id=0)
    assert read_token_files(spark, path).count() == document_starts(spark, path).count() == 0
