"""Exact token counts of whole texts, huge ones encoded in overlapping chunks.

Neighbouring chunks are encoded apart and spliced in their overlap, at a place that is a token
boundary in both and that no context can move (see ``always_parted``). If an overlap holds no such
place, it is widened until it does or reaches the end of the text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.shared import read_table
from thresher.llm.text_bytes import beside_texts

#: Bytes of a chunk and of the first overlap.
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: Documents with more tokens do not fit into one training sequence.
TOKEN_LIMIT = 512
#: How byte-level tokenizer files of this kind split text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Punctuation of Chinese and Japanese texts, which may go on for long without white space.
WIDE_MARKS = tuple("。、，！？：；")
#: Bytes with which the characters begin that may follow a splice.
FIRST_BYTES = sorted({c.encode()[0] for c in (" ", "\n", *WIDE_MARKS)})


@lru_cache(maxsize=4)
def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder for the JSON definition of a byte-level BPE whose ids follow its merge order.

    Such files write each byte as a character: printable Latin-1 as itself, the others in order from
    U+0100 on. Special tokens found in a text count as one token, as in the file's own library.
    """
    spec = json.loads(definition)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


def always_parted(behind: str, ahead: str) -> bool:
    """Whether a pre-token ends between two characters, whatever stands around them.

    Pre-tokens take white space only before their other characters, and letters only at their end.
    """
    if ahead in (" ", "\n"):
        return not behind.isspace()
    return ahead in WIDE_MARKS and "\u3041" <= behind <= "\u9fa5" and behind.isalpha()


def count_tokens(encoding: tiktoken.Encoding, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of the whole text."""
    encode = lambda part: encoding.encode(part, allowed_special="all", disallowed_special=())
    if len(text) <= chunk:
        return len(encode(text))
    raw = np.frombuffer(text.encode(), np.uint8)
    whole = raw.tobytes()

    def fitting(at: int) -> int:
        """The next place between two characters."""
        while at < len(raw) and raw[at] & 0xC0 == 0x80:
            at += 1
        return min(at, len(raw))

    def bounds(start: int, end: int) -> np.ndarray:
        sizes = [len(t) for t in encoding.decode_tokens_bytes(encode(whole[start:end].decode()))]
        return start + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def safe(at: int) -> bool:
        behind, ahead = (whole[a:b].decode("utf-8", "ignore") for a, b in ((max(0, at - 4), at), (at, at + 4)))
        return always_parted(behind[-1], ahead[0])

    total, begin, start = 0, 0, 0  # tokens before ``begin`` are counted
    left = bounds(0, fitting(chunk + overlap))
    while left[-1] < len(raw):
        start = fitting(start + chunk)
        right, wide = bounds(start, fitting(start + chunk + overlap)), overlap
        while True:
            common = np.intersect1d(left, right)
            common = common[(common > max(start, begin)) & (common < left[-1])]
            splice = next((at for at in common[np.isin(raw[common], FIRST_BYTES)].tolist() if safe(at)), None)
            if splice is not None or left[-1] == len(raw):
                break
            wide *= 8
            left = bounds(begin, fitting(start + wide))
            if right[-1] < left[-1]:
                right = bounds(start, left[-1])
        if splice is None:  # the widened chunk holds the rest of the text
            break
        total += int(((left >= begin) & (left < splice)).sum())
        begin, left = splice, right[right >= splice]
        start = max(start, int(left[-1]) - chunk - overlap)
    return total + int((left >= begin).sum()) - 1


def token_counts(docs: DataFrame, keep: list[str], definition: str) -> DataFrame:
    """Bytes and tokens of every row of ``docs(text)``, beside the columns in ``keep`` as a struct ``doc``.

    ``definition`` is the text of a byte-level BPE's JSON file. Begin and end tokens are not added.
    Null and empty texts have no tokens; repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(texts: pa.Array, _) -> list:
        encoding = byte_level_encoding(shared.value)
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), [count_tokens(encoding, t or "") for t in texts.to_pylist()]]

    return beside_texts(docs, keep, "n_bytes long, n_tokens long", count)


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The JSON file in ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    found = token_counts(read_table(spark, data_dir, "documents"), ["doc_id"], read_definition(tokenizer_dir))
    return found.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
