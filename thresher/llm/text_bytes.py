"""Vectorised work on the UTF-8 bytes of whole text columns inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Texts are worked on in pieces of about this many bytes; one longer text is one piece.
SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def beside_texts(docs: DataFrame, keep: list[str], results: str, work: Callable[[pa.Array, pa.StructArray], list],
                 slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Work on whole texts in Arrow batches, about SLICE_BYTES at a time.

    The columns in ``keep`` become a struct column ``doc``, so no names can clash with ``results``.
    ``work`` takes an array of texts and its part of ``doc``, and returns one array for each result.
    """
    inside = "text" in keep
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), *[] if inside else ["text"])
    schema = StructType([source.schema["doc"], *StructType.fromDDL(results)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in schema[1:]]
        for batch in batches:
            doc = batch.column("doc")
            texts = pc.struct_field(doc, "text") if inside else batch.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes, dtype=np.int64) // slice_bytes
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(texts[a:b], doc[a:b]), types)]
                    yield pa.RecordBatch.from_arrays([doc[a:b], *made], schema.names)

    return source.mapInArrow(run, schema)


def joined(texts: pa.Array, before: str = "", after: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each between the given strings, and the n + 1 places where they begin.

    A null text counts as empty.
    """
    large = pa.large_string()
    whole = pc.binary_join_element_wise(pa.scalar(before, large), pc.fill_null(texts.cast(large), ""),
                                        pa.scalar(after, large), pa.scalar("", large))
    offsets = np.frombuffer(whole.buffers()[1], np.int64, len(texts) + 1)
    data = whole.buffers()[2]
    return np.frombuffer(data, np.uint8, offsets[-1]) if data else np.zeros(0, np.uint8), offsets


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where a boolean array is true."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hash`` reads the hash of any span."""
    global _powers
    n = len(data) + 1
    if _powers.shape[1] < n:
        _powers = np.ones((2, n), np.uint64)
        np.cumprod(np.full(n - 1, _ODD), out=_powers[0, 1:])
        np.cumprod(np.full(n - 1, _ODD_INVERSE), out=_powers[1, 1:])
    sums = np.zeros(n, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers[0, : n - 1], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _powers[1, starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))
