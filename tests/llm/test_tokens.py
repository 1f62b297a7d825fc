"""Encoding, decoding and counting against the tokenizers library."""

import random

import numpy as np
from tokenizers import Tokenizer

from cinefold.llm import bpe, token_counts

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\x1c", "\xa0", "é", "中", "😀", "1", "'s", "'re", "!", "<|endoftext|>", "\x00"]


def test_ids_equal_the_library(vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(2000)] + [None, "a" * 5000, " " * 999]
    library = Tokenizer.from_file(bpe.default_vocabulary())
    wanted = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = [np.frombuffer(b"".join(ids), "<u4").tolist() for ids in bpe.over_pieces(vocabulary, texts, {}, bytes)]
    assert found == wanted


def test_round_trip_and_counts(documents, vocabulary):
    encoded = bpe.encode(documents, vocabulary)
    assert encoded.columns == ["doc_id", "lang", "source", "kept", "ids"]
    texts = sorted((r.doc_id or 0, r.text or "") for r in documents.collect())
    assert sorted((r.doc_id or 0, r.text) for r in bpe.decode(encoded, vocabulary).collect()) == texts
    clashing = documents.selectExpr("*", "1 as ids", "2 as n_tokens", "3 as exact", "4 as text_digest")
    rows = bpe.tokenised(clashing).collect()
    assert all(r.exact and r.text_digest == 4 and r.n_tokens * 4 == len(r.ids) for r in rows) and len(rows) == documents.count()
    lengths = sorted((r.doc_id or 0, len(r.ids) // 4) for r in encoded.collect())
    counts = token_counts.count_tokens(documents, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in counts) == lengths
    assert sorted((r.doc_id or 0, r.n_bytes) for r in counts) == [(i, len(t.encode())) for i, t in texts]


def test_round_trip_takes_one_python_step(documents, vocabulary):
    both = bpe.encode_and_decode(documents, vocabulary)
    apart = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    assert both.columns == apart.columns and sorted(both.collect(), key=str) == sorted(apart.collect(), key=str)
    assert bpe.tokenised(documents)._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
