"""SentencePiece encoding with the n best segmentations, and decoding.

A text's ids are those that the model itself gives, so they fit whatever was trained with it. Beside
them stand the n most probable segmentations, for training on more than one way to split a text.

Pieces hold a space only at their start, so a text's lattice falls into stretches that begin at
spaces, and equal stretches have equal lattices. A forward Viterbi pass runs over the lattices of all
distinct stretches of a batch at once, and finds the best and the second best score of each. The n best segmentations of a whole text can differ
from the best only in the n - 1 stretches where this costs least; there an A* search runs backwards
over the lattice, with the forward scores as its exact estimate of the way still to go.
"""

from __future__ import annotations

import heapq
import os
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.shared import read_table
from thresher.llm.text_bytes import beside_texts, joined, prefix_sums, span_hash

#: Bytes of text whose lattices are held at once; one longer text is taken alone.
SLICE_BYTES = 1 << 20
#: Bytes of stretches whose ids a task remembers from one slice to the next.
KNOWN_BYTES = 1 << 20
#: Lists of ids that are decoded at once.
DECODED_ROWS = 500
#: Segmentations that are returned for each text.
BEST = 3
EDITS = "array<array<struct<at:int,drop:int,ids:array<int>>>>"


#: Bytes of a character by its first byte.
WIDTH = np.repeat(np.array([1, 2, 3, 4], np.int8), [0xC0, 0x20, 0x10, 0x10])


class Pieces:
    """The pieces of a model with their log-probabilities.

    A BPE model stores the order of its merges, not probabilities. As merges are ordered by
    frequency, Zipf's law gives a piece of rank r a probability in proportion to 1 / r.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.processor, self.space_id = processor, processor.piece_to_id("▁")
        self.encoded: dict[bytes, list[int]] = {}  # what the processor gave for stretches seen lately
        self.text = [processor.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        score = np.array([processor.get_score(i) for i in ids])
        self.byte_ids = np.zeros(256, np.int64)
        usable = []
        for i in ids:
            if processor.is_byte(i):
                value = int(processor.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.text[i] = i, bytes([value])
            elif processor.is_control(i) or processor.is_unknown(i):
                self.text[i] = b""
            elif len(processor.id_to_piece(i)) == 1 or score[i] > -1e8 and b" " not in self.text[i][1:]:  # others are never merged
                usable.append(i)
        self.ids = np.array(usable)
        if (score[self.ids] % 1 == 0).all():
            rank = 1 + np.argsort(np.argsort(-score[self.ids], kind="stable"))
            score[self.ids] = -np.log(rank * (1 / rank).sum())
        self.score = score
        self.unknown_score = score[self.ids].min() - 10

    @cached_property
    def by_size(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each size in bytes: a bit table of what longer pieces may begin with, and the pieces' sorted hashes and ids."""
        text, out = [self.text[i] for i in self.ids], []
        size = np.array([len(t) for t in text])
        padded = np.frombuffer(b"".join(t.ljust(size.max(), b"\0") for t in text), np.uint8).reshape(len(text), -1)
        h = np.zeros(len(text), np.uint64)
        for n in range(1, size.max() + 1):
            h = longer(h, padded[:, n - 1])
            table = np.zeros(1 << 18, bool)
            table[bits_of(h[size >= n])] = True
            own = np.flatnonzero(size == n)
            own = own[np.argsort(h[own])]
            out.append((table, h[own], self.ids[own].astype(np.int32)))
        return out


def longer(h: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hashes of byte strings to which one more byte was added."""
    return h * np.uint64(0x9E3779B97F4A7C15) + byte + np.uint64(1)


def bits_of(h: np.ndarray) -> np.ndarray:
    return (h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)


class Lattice:
    """The lattices of several stretches of a buffer, with their best paths.

    The stretches are ordered by size, longest first, and places are numbered by their offset in a
    stretch and then by stretch, so that one step of the Viterbi pass is one range of places.
    ``start``, ``end``, ``ids`` and ``score`` describe the edges, ordered by end. The id -1 stands for
    a character that is written as bytes.
    """

    def __init__(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray, pieces: Pieces):
        order = np.argsort(-size, kind="stable")
        self.row = np.empty(len(size), np.int64)  # of each stretch
        self.row[order] = np.arange(len(size))
        begin, size = begin[order], size[order]
        steps = np.arange(int(size[0]) + 1 if len(size) else 1)
        at_step = len(size) - np.searchsorted(size[::-1], steps)
        number = np.int32 if len(data) < 1 << 30 else np.int64  # of places, which are as many as bytes and ends of stretches
        base = np.concatenate([[0], np.cumsum(at_step)]).astype(number)
        offset = np.repeat(steps, at_step).astype(np.int32)
        row = np.arange(base[-1], dtype=number) - np.repeat(base[:-1], at_step)
        self.last = base[size] + np.arange(len(size))
        self.source = begin.astype(number)[row] + offset
        left = size.astype(number)[row] - offset

        lead = data[np.minimum(self.source, len(data) - 1)]
        width = WIDTH[lead]
        single = (left == 0) | (lead & 0xC0 == 0x80)  # no character begins here, or a piece holds it alone
        edges, place, h = [], np.arange(len(row), dtype=number), np.zeros(len(row), np.uint64)
        for n, (table, keys, ids) in enumerate(pieces.by_size, 1):
            inside = left[place] >= n
            place = place[inside]
            h = longer(h[inside], data[self.source[place] + (n - 1)])
            on = table[bits_of(h)]
            place, h = place[on], h[on]
            if not len(keys):
                continue
            near = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            same = keys[near] == h
            start = place[same]
            edges.append((start, base[offset[start] + n] + row[start], ids[near[same]]))
            single[start[width[start] == n]] = True
        rare = np.flatnonzero(~single).astype(number)
        edges.append((rare, base[offset[rare] + width[rare]] + row[rare], np.full(len(rare), -1, np.int32)))
        del place, h, left, lead, width, single
        start, end, ids = (np.concatenate(x) for x in zip(*edges))
        del edges
        order = np.argsort(end, kind="stable").astype(np.int32 if len(end) < 1 << 31 else np.int64)
        self.start, self.end, self.ids = start[order], end[order], ids[order]
        del start, end, ids, order
        self.score = np.where(self.ids < 0, pieces.unknown_score, pieces.score[self.ids])

        self.forward, second = np.zeros(len(row)), np.full(len(row), -np.inf)
        chosen = np.zeros(len(row), np.int64)  # the last edge of the best path to each place
        self.into = np.concatenate([[0], np.cumsum(np.bincount(self.end, minlength=len(row)))])  # where the edges to each place begin
        cuts = self.into[base]
        for a, b in zip(cuts[1:-1], cuts[2:]):
            come, to = self.start[a:b], self.end[a:b]
            value = self.forward[come] + self.score[a:b]
            group = np.flatnonzero(np.diff(to, prepend=-1))
            best = np.maximum.reduceat(value, group)
            win = np.flatnonzero(value == np.repeat(best, np.diff(group, append=len(to))))
            win = win[np.diff(to[win], prepend=-1) > 0]  # the first of equal ones
            self.forward[to[group]], chosen[to[group]] = best, a + win
            value[win] = second[come[win]] + self.score[a + win]
            second[to[group]] = np.maximum.reduceat(value, group)
        self.best = self.forward[self.last]
        self.gap = self.best - second[self.last]

        self.on_path = np.zeros(len(self.end), bool)
        at = self.last
        while len(at := at[offset[at] > 0]):
            self.on_path[chosen[at]] = True
            at = self.start[chosen[at]]

    def n_best(self, stretch: int, n: int) -> list[tuple[float, list[int]]]:
        """The best paths of a stretch as (score, edges), by backward A* search."""
        goal, tie = int(self.row[stretch]), count()
        queue = [(-float(self.best[goal]), next(tie), int(self.last[goal]), 0.0, None)]
        found = []
        while queue and len(found) < n:
            _, _, at, behind, path = heapq.heappop(queue)
            if at == goal:
                edges = []
                while path:
                    edges.append(path[0])
                    path = path[1]
                found.append((behind, edges))
                continue
            for e in range(self.into[at], self.into[at + 1]):
                score = behind + float(self.score[e])
                heapq.heappush(queue, (-(score + float(self.forward[self.start[e]])), next(tie), int(self.start[e]), score, (e, path)))
        return found

    def path_ids(self, path: list[int], data: np.ndarray, pieces: Pieces) -> list[int]:
        """Piece ids of one short path."""
        out: list[int] = []
        for e in path:
            if (i := int(self.ids[e])) < 0:
                out += pieces.byte_ids[data[self.source[self.start[e]] : self.source[self.end[e]]]].tolist()
            else:
                out.append(i)
        return out

    def piece_ids(self, edges: np.ndarray, data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of edges, and how many each edge has: one, or one for each byte of a rare character."""
        many = np.where(self.ids[edges] < 0, self.source[self.end[edges]] - self.source[self.start[edges]], 1)
        edge = np.repeat(edges, many)
        byte = np.arange(len(edge)) - np.repeat(np.cumsum(many) - many, many)
        return np.where(self.ids[edge] < 0, pieces.byte_ids[data[self.source[self.start[edge]] + byte]], self.ids[edge]), many


def model_ids(texts: pa.Array, pieces: Pieces) -> pa.ListArray:
    """The ids that the model's own encoding gives each text.

    No piece holds a space after another character, so nothing is merged across such a place, and
    each distinct stretch between them is encoded once. The model reads the mark ▁ as a space.
    """
    data, offsets = joined(pc.replace_substring(texts, "▁", " "), before=" ", after="")
    space = data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[offsets[:-1]] = np.diff(offsets) > 1  # empty texts have no pieces
    begin = np.flatnonzero(first)
    ends = np.concatenate([begin[1:], [len(data)]])[: len(begin)]
    inner = np.searchsorted(offsets, begin, side="right")
    ends = np.minimum(ends, offsets[inner])
    _, example, kind = np.unique(span_hash(prefix_sums(data), begin, ends), return_index=True, return_inverse=True)
    # The model puts a space before what it encodes, and gives nothing for an empty string.
    whole = data.tobytes()
    strings = [whole[a:b] for a, b in zip((begin[example] + 1).tolist(), ends[example].tolist())]
    if sum(map(len, pieces.encoded)) > KNOWN_BYTES:
        pieces.encoded.clear()
    pieces.encoded[b""] = [pieces.space_id]
    new = [x for x in strings if x not in pieces.encoded]
    pieces.encoded.update(zip(new, pieces.processor.encode(new, num_threads=1)))
    own = [pieces.encoded[x] for x in strings]
    sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))])
    values = np.fromiter(chain.from_iterable(own), np.int32, sizes[-1])
    found = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values)).take(pa.array(kind))
    at = found.offsets.to_numpy()[np.searchsorted(begin, offsets)]
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), found.values)


def encode_texts(texts: pa.Array, pieces: Pieces, best: int = BEST) -> list[list]:
    """For each text: ids of the best segmentation, scores of the best ones, and the other ones as edits of the first."""
    data, offsets = joined(texts, before=" ", after="")
    begin = np.flatnonzero(data == 32)
    size = np.diff(begin, append=len(data))
    full = np.ones(len(begin), bool)
    full[np.searchsorted(begin, offsets[:-1][np.diff(offsets) == 1])] = False  # empty texts have no pieces
    begin, size = begin[full], size[full]
    _, example, kind = np.unique(span_hash(prefix_sums(data), begin, begin + size), return_index=True, return_inverse=True)
    lattice = Lattice(data, begin[example], size[example], pieces)

    edges = np.flatnonzero(lattice.on_path)
    origin = lattice.source[lattice.start[edges]]
    edges = edges[np.argsort(origin)]  # stretch by stretch
    ids, many = lattice.piece_ids(edges, data, pieces)
    done = np.concatenate([[0], np.cumsum(many)])
    before = np.concatenate([[0], np.cumsum(np.bincount(origin, minlength=len(data)))])  # edges that begin before a byte
    from_, until = (done[before[begin[example] + n]] for n in (0, size[example]))
    length = (until - from_)[kind]
    at = np.concatenate([[0], np.cumsum(length)])
    all_ids = ids[np.arange(at[-1]) + np.repeat(from_[kind] - at[:-1], length)].astype(np.int32)
    of_text = np.searchsorted(begin, offsets)
    best_score = lattice.best[lattice.row]
    totals = np.concatenate([[0], np.cumsum(best_score[kind])])
    gaps, known = lattice.gap[lattice.row][kind], {}

    scores, edits = [], []
    for a, b in zip(of_text.tolist(), of_text[1:].tolist()):
        ranked = [(0.0, ())]  # cost over the best, and the changed stretches
        near = np.argsort(gaps[a:b], kind="stable")[: best - 1] if b - a < 64 else np.argpartition(gaps[a:b], best - 1)[: best - 1]
        for s in (near + a).tolist():
            k = int(kind[s])
            if k not in known:
                known[k] = [(max(0.0, best_score[k] - score), lattice.path_ids(path, data, pieces))
                            for score, path in lattice.n_best(k, best) if not lattice.on_path[path].all()][: best - 1]
            more = [(cost + own, (*changes, (int(at[s] - at[a]), int(length[s]), new))) for cost, changes in ranked for own, new in known[k]]
            ranked = sorted(ranked + more, key=lambda x: x[0])[:best]
        first = float(totals[b] - totals[a])
        scores.append([first - cost for cost, _ in ranked])
        edits.append([[{"at": i, "drop": n, "ids": new} for i, n, new in sorted(changes)] for _, changes in ranked[1:]])
    return [pa.ListArray.from_arrays(pa.array(at[of_text], pa.int32()), pa.array(all_ids)), scores, edits]


def encode(docs: DataFrame, keep: list[str], model: bytes, best: int = BEST) -> DataFrame:
    """Segment every row of ``docs(text)``, beside the columns in ``keep`` as a struct ``doc``.

    ``model`` is the content of a SentencePiece model file, and ``ids`` is what it makes of the text.
    ``likeliest`` is the most probable segmentation, ``scores`` the log-probabilities of the best ones,
    and ``others`` gives the second and later ones as edits of ``likeliest``: from ``at``, ``drop`` ids
    give way to new ones. A text with fewer segmentations lists those that it has; equally good ones
    come in any order. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return beside_texts(docs, keep, f"ids array<int>, likeliest array<int>, scores array<double>, others {EDITS}",
                        lambda texts, _: [model_ids(texts, _pieces(shared.value)), *encode_texts(texts, _pieces(shared.value), best)], slice_bytes=SLICE_BYTES)


_loaded: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    if model not in _loaded:
        _loaded[model] = Pieces(model)
    return _loaded[model]


def said(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts of lists of piece ids, a few hundred at a time."""
    known, out = pa.array(pieces.text, pa.large_binary()), [pa.array([], pa.string())]
    for part in (ids[a : a + DECODED_ROWS] for a in range(0, len(ids), DECODED_ROWS)):
        at = part.offsets.to_numpy()
        found = known.take(part.values[at[0] : at[-1]])
        ends, data = np.frombuffer(found.buffers()[1], np.int64)[at - at[0]].tolist(), found.buffers()[2]
        texts = [data[a + 1 : b].to_pybytes().decode("utf-8", "replace") if a < b else "" for a, b in zip(ends, ends[1:])]
        out.append(pa.array(texts, pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False)))
    return pa.concat_arrays(out)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``text``, what the piece ids in column ``ids`` say; null ids give null.

    The mark ▁ comes back as a space from the model's own ids, and as itself from ``likeliest``.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return said(ids, _pieces(shared.value))

    return encoded.withColumn("text", text(ids))


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file in ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids and the most probable segmentations of every document, and the digest of the text decoded from them."""
    model = read_model(tokenizer_dir)
    found = decode(encode(read_table(spark, data_dir, "documents"), ["doc_id"], model), model)
    return found.select("doc.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "likeliest", "scores", "others",
                        F.sha2("text", 256).alias("decoded_sha256"))
