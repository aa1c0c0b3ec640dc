import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnlens.llm import packed_ids as p


@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 49_407), st.integers(0, 2**64 - 1)), max_size=3000))
@settings(max_examples=60, deadline=None)
def test_round_trip(ids):
    ids = np.array(ids, np.uint64)
    assert (p.decode(*p.encode(ids)) == ids).all()


def test_small_ids_share_words():
    words, _ = p.encode(np.ones(1024, np.uint64))
    assert len(words) == 18  # sixty in each


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(p.token_file())


def test_words_encode_as_in_the_whole_text(tokenizer):
    texts = ["<|endoftext|> x<|ENDOFTEXT|>y", "it's THEN, don't\tA b.. end.", "İİ ΑΣ ΑΣ, é ́x", "a,,b .. a. .,",
             "\x1c x\x85y 12a3 ,", "  \n ", "ﬁ½ 日本語、テスト 한 국", "\r\n\x0b", "",
             "Übermäßig, naïve. ÀÉÎ ŒUVRE éa\u0301 ĳ ŉ ǆ K Å STRASSE ẞ. ª º µ, ı."]
    got = p.WordTokenizer(tokenizer.to_str()).ids([x.encode() for x in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == \
        [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_odd_documents(spark, odd_docs, no_docs, tokenizer):
    got = sorted(p.packed_corpus(odd_docs, p.token_file()).collect())
    start, want = 0, []
    for r in sorted(odd_docs.select("doc_id", "text").collect()):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert p.packed_corpus(no_docs, p.token_file()).count() == 0


def test_counts_are_those_of_the_packed_files(spark, odd_docs, no_docs):
    packed = {r.doc_id: r.n_tokens for r in p.packed_corpus(odd_docs, p.token_file()).collect()}
    counted = p.with_token_counts(odd_docs, p.token_file())
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == packed
    assert counted.columns == [*odd_docs.columns, "n_tokens"]
    assert p.with_token_counts(no_docs, p.token_file()).count() == 0
