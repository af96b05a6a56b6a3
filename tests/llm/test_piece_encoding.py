"""Segmentations against the library's own n-best search, and exact round trips."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from thresher.llm import piece_encoding as p
from thresher.llm.shared import read_table


@pytest.fixture(scope="module")
def model():
    return p.read_model()


def as_unigram(model: bytes, pieces: p.Pieces) -> sentencepiece.SentencePieceProcessor:
    """The same pieces with the same probabilities, as a model whose n-best search the library offers."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = 1
    usable = set(pieces.ids.tolist())
    for i, piece in enumerate(proto.pieces):
        piece.score = float(pieces.score[i]) if i in usable else piece.score
        if piece.type == 1 and i not in usable:
            piece.type = 5  # unused
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


def texts():
    rng = random.Random(9)
    parts = ["the", " ", "  ", "Device", "\n", "ciónes", "é", "日本", "🙂", "xq", " of", "-", "12", "aaaa", "thonerst", "\t"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]


def edited(ids, edits):
    out, at = [], 0
    for e in edits:
        out += [*ids[at : e["at"]], *e["ids"]]
        at = e["at"] + e["drop"]
    return out + ids[at:]


def test_same_as_library(model):
    pieces = p.Pieces(model)
    library, cases = as_unigram(model, pieces), texts()
    ids, scores, edits = p.encode_texts(pa.array(cases), pieces)
    for text, own, score, other in zip(cases, ids.to_pylist(), scores, edits):
        want = library.nbest_encode(text, nbest_size=3)
        paths = [own, *(edited(own, e) for e in other)]
        assert len({*map(tuple, paths)}) == len(paths) == len(want)

        def value(path):  # a rare character counts once, however many bytes it has
            plain = [i for i in path if i in usable]
            rare = b"".join(pieces.text[i] for i in path if i not in usable).decode()
            return sum(pieces.score[i] for i in plain) + len(rare) * pieces.unknown_score

        usable = set(pieces.ids.tolist())
        np.testing.assert_allclose(score, [value(x) for x in want], rtol=1e-5)
        np.testing.assert_allclose(score, [value(x) for x in paths], rtol=1e-5)
        assert all(b"".join(pieces.text[i] for i in x) == b" " + text.encode() for x in paths)


def test_ids_are_those_of_the_model(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    cases = ["", " ", "a ", "  a", "a  b   c ", "", "▁x ▁", "▁ ▁", "<s> </s>", "\x00\n", "日本語" * 300, " " * 40 + "x", *texts()]
    assert p.model_ids(pa.array([None, *cases]), p.Pieces(model)).to_pylist() == [[], *library.encode(cases)]
    assert p.model_ids(pa.array([], pa.string()), p.Pieces(model)).to_pylist() == []


def test_ids_of_documents(spark, sf_dir, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = p.encode(read_table(spark, sf_dir, "documents"), ["text"], model).select("doc.text", "ids").collect()
    assert len(rows) > 200
    assert [r.ids for r in rows] == library.encode([r.text or "" for r in rows])


def test_round_trip_of_odd_rows(spark, model):
    odd = [None, "", " ", "  a ", "▁x ▁", "a" * 20000, "日本語" * 3000, "<s> </s>", "\x00\n", *texts()[:60]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)] + [(2, " ", 1)], "doc_id long, text string, ids int")
    found = p.encode(docs, ["doc_id", "ids"], model)
    want = sorted([(i, t or "") for i, t in enumerate(odd)] + [(2, " ")])
    assert sorted((r.doc.doc_id, r.text) for r in p.decode(found, model, "likeliest").collect()) == want
    # The model itself writes a space as ▁ and can't tell the two apart.
    assert sorted((r.doc.doc_id, r.text) for r in p.decode(found, model).collect()) == [(i, t.replace("▁", " ")) for i, t in want]
    assert p.encode(docs.limit(0), [], model).count() == 0


def test_decoding(spark, model):
    """Also of ids that end inside a character, of null ids, and of parts of an array."""
    pieces = p.Pieces(model)
    half = [pieces.space_id, int(pieces.byte_ids["é".encode()[0]])]
    rows = spark.createDataFrame([(1, half), (2, []), (3, None)], "n int, ids array<int>")
    assert {r.n: r.text for r in p.decode(rows, model).collect()} == {1: "\ufffd", 2: "", 3: None}
    cases = texts() * 2
    assert p.said(p.model_ids(pa.array(cases), pieces)[3:], pieces).to_pylist() == cases[3:]


def test_decoding_holds_little_memory(model):
    """A batch of made-up words, of which few are alike, beside the arrays that go in and out."""
    rng = np.random.default_rng(8)
    letters = rng.choice(np.frombuffer(b"etaoinshrdlu", np.uint8), (250_000, 8))
    letters[:, 0] = 32
    pieces, whole = p.Pieces(model), letters.tobytes().decode()
    ids = pa.concat_arrays([p.model_ids(pa.array([whole[a : a + 2000] for a in range(b, b + 400_000, 2000)]), pieces) for b in range(0, 2_000_000, 400_000)])
    tracemalloc.start()
    texts = p.said(ids, pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4e6 and "".join(texts.to_pylist()) == whole


def test_a_slice_of_text_takes_little_memory():
    """One slice of made-up words, nearly all of them different."""
    rng = np.random.default_rng(6)
    letters = rng.choice(np.frombuffer(b"etaoinshrdlu", np.uint8), (p.SLICE_BYTES // 8, 8))
    letters[:, 0] = 32
    texts, pieces = pa.array([letters.tobytes().decode()]), p.Pieces(p.read_model())
    assert pieces.by_size
    tracemalloc.start()
    p.encode_texts(texts, pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * p.SLICE_BYTES
