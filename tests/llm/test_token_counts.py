"""Token counts against the tokenizer file's own library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from thresher.llm import token_counts as t

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def odd_texts():
    rng = random.Random(6)
    parts = ["word", " the", "  ", "\n", "\n\n ", "don't", "'s", " 123", "4", "é", "日本語", " ", "　", "!?", "<|endoftext|>", "<|endof", "\t", "x" * 30, "🙂", "\r\n", "ß "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(800)] + ["", " ", "a" * 3000, "ab " * 900, "日" * 700 + " a b", "日本語。、" * 90, "ひら　かな。 x，'s漢字！" * 60, "\n" * 500 + "x y"]


def test_same_counts_as_library(definition):
    own, encoding = Tokenizer.from_file(PATH), t.byte_level_encoding(definition)
    texts = odd_texts()
    want = [len(e) for e in own.encode_batch(texts, add_special_tokens=False)]
    assert [t.count_tokens(encoding, x) for x in texts] == want
    for chunk, overlap in ((40, 8), (100, 3), (300, 30)):
        assert [t.count_tokens(encoding, x, chunk, overlap) for x in texts] == want


def test_long_texts_without_ascii_are_encoded_in_chunks(definition):
    """Made-up Chinese texts, one with line ends and one with nothing but punctuation between its words."""
    encoding, rng = t.byte_level_encoding(definition), random.Random(3)
    line = lambda: "".join(rng.choices("的一是不了人我在有他这中大来上国", k=40))
    for end in ("。\n", "。", "，"):
        text = end.join(line() for _ in range(3000))

        class Counted:
            bytes = 0
            decode_tokens_bytes = staticmethod(encoding.decode_tokens_bytes)

            def encode(self, part, **kwargs):
                self.bytes += len(part.encode())
                return encoding.encode(part, **kwargs)

        counted = Counted()
        assert t.count_tokens(counted, text) == len(encoding.encode(text))
        assert counted.bytes < 1.1 * len(text.encode())


def test_odd_rows(spark, definition):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "two words", 5), (2, "é", 5), (2, "é", 5)], "doc_id long, text string, n_tokens int")
    got = t.token_counts(docs, ["doc_id", "n_tokens"], definition).collect()
    assert sorted(((r.doc.doc_id, r.n_bytes, r.n_tokens) for r in got), key=repr) == sorted([(1, 0, 0), (1, 0, 0), (None, 9, 2), (2, 2, 1), (2, 2, 1)], key=repr)
    assert t.token_counts(docs.limit(0), [], definition).count() == 0
