"""Byte-level tokens against the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from govlens.llm import byte_bpe


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe._encoder(byte_bpe.read_ranks(byte_bpe.default_ranks()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_random_texts_and_short_rows(encoder, library):
    pick = random.Random(3)
    alphabets = ["abcdefghij étñßÉ'’.,!?-#12Σσςİ́\x1c\n\t 한漢😀", "thereisanotinghe", "aeiou' .", "!'s\".", " \n\t", "=-_*"]
    for row_bytes in (3, 16, 64):
        small = byte_bpe.ByteEncoder(encoder.ranks, row_bytes=row_bytes)
        texts = ["".join(pick.choice(a) for _ in range(pick.randint(0, row_bytes * 12))) for a in alphabets for _ in range(60)]
        texts += ["", "a" * 3000, " " * 5000, "=-" * 2000, "漢" * 900, "<|endoftext|>"]
        coded = small.encode(texts)
        assert coded == [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts]
        assert [small.decode(np.frombuffer(c, "<u4")).decode() for c in coded] == texts


def test_very_long_text_without_a_break(encoder, library):
    pick = random.Random(4)
    text = "".join(pick.choice("etaoinshrdlu") for _ in range(300_000))
    assert encoder.encode([text]) == [np.array(library.encode_ordinary(text), "<u4").tobytes()]
    spaces = encoder.encode([" " * 2_000_000])[0]
    assert encoder.decode(np.frombuffer(spaces, "<u4")) == b" " * 2_000_000


def test_pairs_that_are_not_in_the_vocabulary(encoder):
    ranks = encoder.ranks
    left, right = np.array([[ranks[b"t"], ranks[b"h"], -1]]), np.array([[ranks[b"h"], -1, ranks[b"e"]]])
    assert encoder.pairs.ranks(left, right).tolist() == [[ranks[b"th"], 0x7FFFFFFF, 0x7FFFFFFF]]


def test_documents(docs, texts, no_docs, library):
    clashing = docs.withColumn("N_Tokens", docs.doc_id)
    for row in byte_bpe.encode_and_decode(clashing, byte_bpe.default_ranks()).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert (row.n_tokens, row.ids, bytes(row.decoded).decode()) == (len(ids), ids, texts[row.doc_id] or "")
    assert byte_bpe.encode_and_decode(no_docs, byte_bpe.default_ranks()).count() == 0
