"""SentencePiece ids, texts and spans against the library."""

import random

import pytest
import sentencepiece

from cinefold.llm import pieces

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "é", "中", "😀", "1", "'s", "<s>", "</s>", "<0x41>", "▁", "\x00",
         "==", "ﬁ", "　", "Ⅷ", "ｶﾞ"]


def made_up_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)] + ["", " ", "a" * 5000, " " * 999]


def field(number, data):
    """A protocol buffer field that holds bytes."""
    size, length = len(data), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + data


@pytest.fixture(scope="module")
def plain():
    with open(pieces.default_model(), "rb") as file:
        return file.read()


@pytest.mark.parametrize("rule, trim", [(None, False), ("nmt_nfkc", False), ("nmt_nfkc_cf", True)])
def test_ids_texts_and_spans_equal_the_library(plain, rule, trim):
    data = plain
    if rule:
        compiled = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        map_data = next(dict(pieces.message(value))[2] for number, value in pieces.message(compiled) if number == 3)
        data += field(3, field(2, map_data) + bytes([4 << 3, trim]))
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    model, known = pieces.PieceModel(data), {}
    for text in made_up_texts(1500):
        ids, bounds = model.encode(text, known)
        wanted = library.encode(text, return_type="proto")
        assert ids.tolist() == [piece.id for piece in wanted.pieces] + [2], text
        assert model.decode(ids.tolist()) == library.decode(ids.tolist())
        for i, piece in enumerate(wanted.pieces):
            if piece.piece[:3] != "<0x":  # the library gives the bytes of one character a single span
                assert (bounds[i], bounds[i + 1]) == (piece.begin, piece.end), text


def test_odd_rows(spark, documents):
    model = pieces.load(pieces.default_model())
    encoded = pieces.encode(documents, model)
    assert encoded.columns == ["doc_id", "lang", "source", "kept", "ids", "bounds"]
    texts = sorted((r.doc_id or 0, r.text or "") for r in documents.collect())
    assert sorted((r.doc_id or 0, r.text) for r in pieces.decode(encoded, model).collect()) == texts
    assert sorted((r.doc_id or 0, r.bounds[-1] - r.bounds[0]) for r in encoded.collect()) == [(i, len(t.encode())) for i, t in texts]
    assert pieces.encode(documents.limit(0), model).count() == 0
    assert pieces.encode(documents, model, ids="kept").columns == ["doc_id", "lang", "source", "kept", "bounds"]


def test_digests_of_a_table(spark, documents, tmp_path):
    from hashlib import sha256

    documents.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    wanted = []
    for row in documents.collect():
        ids = library.encode(row.text or "", add_eos=True)
        digests = (sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids)))
        wanted.append((row.doc_id or 0, len(ids), *digests))
    found = [(r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.piece_round_trip(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(wanted)
