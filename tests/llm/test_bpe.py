import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm.bpe import TrieEncoder, encode_documents, token_digests
from tests.llm.rows import documents, odd_documents, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return TrieEncoder(file.read())


def ids(encoder, text):
    (doc,) = encoder.encode([text])
    return np.frombuffer(b"".join(p[0] for p in doc), "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("abcdeSTn' <|>endoftext\n.é1", max_size=80))
def test_ids_equal_the_library(encoder, library, text):
    assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_special_tokens_and_long_words(encoder, library):
    for text in ("<|endoftext|>Hello<|startoftext|> it's", "a" * 3000, "unbelievably " * 50, prose(1, 3000)):
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_encoded_in_pieces(encoder, library, monkeypatch):
    monkeypatch.setattr("adlens.llm.bpe.GROUP_CHARS", 100)
    text = prose(2, 500)
    assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_documents(spark, library, path):
    docs = odd_documents(spark).selectExpr("*", "'x' as n_tokens")
    for row in encode_documents(docs, path).collect():
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.token_ids)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_digests(spark, library, path):
    texts = [prose(i, 40 * i) for i in range(5)] + [None, "", "Ça va? <|endoftext|>"]
    for row in token_digests(documents(spark, texts), path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(want)
        assert row.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()
