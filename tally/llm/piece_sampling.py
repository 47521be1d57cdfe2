"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. A forward pass sums the
probability of everything that leads up to each position; walking back from
the end and choosing each piece by its share of that sum then draws a whole
segmentation from the exact distribution. No piece joins text across the start
of a word, so words are drawn one by one and a word's lattice is built once.
The random numbers are hashes of the row's key, the word's place and the step:
a row gets the same segmentation on every run, whatever is processed with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
_BYTE = re.compile("<0x([0-9A-F]{2})>")
_WORD = re.compile(rb" *[^ \n]+| +|\n")
_LATTICES_KEPT = 300_000
_WORDS_AT_ONCE = 200_000
_samplers: dict = {}
# A piece is looked up by a 64-bit hash that grows by one byte at a time.
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash(text: bytes) -> int:
    value = 0
    for byte in text:
        value = (value * int(_BASE) + int(_VALUES[byte])) % 2 ** 64
    return value


class PieceSampler:
    """Draws segmentations and joins them again.

    The vocabulary's pieces are ranked by how early they were merged, not by
    probability; a piece of rank r gets a probability in proportion to 1 / r."""

    def __init__(self, path: str, temperature: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self._bytes: list[bytes] = []
        self._single = np.zeros(256, np.int32)
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self._single[value] = i
                self._bytes.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self._bytes.append(b"")
            else:
                text = piece.replace(SPACE, " ").encode()
                self._bytes.append(text)
                by_length.setdefault(len(text), []).append((_hash(text), i, -log(2 - model.get_score(i)) / temperature))
        self._by_length = {n: [np.array(x, t) for x, t in zip(zip(*sorted(rows)), (np.uint64, np.int32, np.float64))]
                           for n, rows in by_length.items()}
        self._longest = max(by_length)
        self._rare = -log(model.get_piece_size()) / temperature
        self._clear()

    def _clear(self) -> None:
        self._ends: dict[bytes, int] = {}
        self._nodes = 0
        # Ways to reach each position: where they start, their piece, and their summed shares above the position's number.
        self._ways = [np.zeros(0, t) for t in (np.int64, np.int32, np.float64)]

    def _add(self, words: list[bytes]) -> None:
        """Builds the lattices of new words, all at once for each position in a word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words])
        stop = np.repeat(np.cumsum(sizes), sizes)
        node = np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes)
        starts, lengths, pieces, scores = self._matches(data, stop)

        # The word's bytes up to the end of each way, and ways by that: each needs only shorter ones.
        ends = node[starts] + lengths
        depth = starts + lengths - (stop - np.repeat(sizes, sizes))[starts]
        order = np.argsort(depth * (len(data) + len(words)) + ends, kind="stable")
        source, ends, depth, scores = node[starts[order]], ends[order], depth[order], scores[order]
        first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        counts = np.diff(np.append(first, len(ends)))
        reach, shares = np.zeros(len(data) + len(words)), np.empty(len(ends))
        edges = np.flatnonzero(np.append(depth[first][1:] != depth[first][:-1], True)) + 1
        done = 0
        for edge in edges:
            group, n = first[done:edge], counts[done:edge]
            ways = slice(group[0], group[-1] + n[-1])
            total = reach[source[ways]] + scores[ways]
            at = group - group[0]
            top = np.maximum.reduceat(total, at)
            weights = np.exp(total - np.repeat(top, n))
            sums = np.add.reduceat(weights, at)
            reach[ends[group]] = top + np.log(sums)
            running = np.cumsum(weights)
            before = running[at] - weights[at]
            shares[ways] = np.minimum((running - np.repeat(before, n)) / np.repeat(sums, n), 1.0)
            done = edge
        shares[first + counts - 1] = 1.0

        by_node = np.argsort(ends, kind="stable")
        new = source + self._nodes, pieces[order], ends + self._nodes + shares
        self._ways = [np.append(old, more[by_node]) for old, more in zip(self._ways, new)]
        self._ends.update(zip(words, (np.cumsum(sizes + 1) - 1 + self._nodes).tolist()))
        self._nodes += len(data) + len(words)

    def _matches(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece found in ``data``: its start, length, id and score, longest first.

        ``stop`` is where the word of each byte ends. Characters that are no
        pieces are spelled in bytes."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(lead, len(data)))
        known = np.zeros(len(lead), bool)
        at, of, hashes, found = lead, np.arange(len(lead)), np.zeros(len(lead), np.uint64), []
        for length in range(1, self._longest + 1):
            inside = at + length <= stop[at]
            at, of = at[inside], of[inside]
            hashes = hashes[inside] * _BASE + _VALUES[data[at + length - 1]]
            if length in self._by_length:
                table, pieces, scores = self._by_length[length]
                row = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
                hit = table[row] == hashes
                row = row[hit]
                known[of[hit]] |= width[of[hit]] == length
                found.append((at[hit], np.full(len(row), length), pieces[row], scores[row]))
        spelled = np.flatnonzero(np.repeat(~known, width))
        found.insert(0, (spelled, np.ones(len(spelled), np.int64), self._single[data[spelled]],
                         np.full(len(spelled), self._rare)))
        return tuple(np.concatenate(x) for x in zip(*reversed(found)))

    def encode(self, texts: list[bytes], seeds: list[int]) -> list[np.ndarray]:
        """A sampled segmentation of each UTF-8 text, as piece ids."""
        if len(self._ends) > _LATTICES_KEPT:
            self._clear()
        words = [_WORD.findall(b" " + t) for t in texts]
        known = self._ends
        if new := list(dict.fromkeys(w for ws in words for w in ws if w not in known)):
            self._add(new)
        at = np.array([known[w] for ws in words for w in ws], np.int64)
        source, piece, shares = self._ways
        counts = np.array([len(ws) for ws in words])
        first = np.concatenate([[0], np.cumsum(counts)])[:-1]
        place = np.arange(len(at)) - np.repeat(first, counts)
        key = np.repeat(np.array(seeds, np.uint64), counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        start = at - np.array([len(w) for ws in words for w in ws], np.int64)

        owners, pieces, active, step = [], [], np.arange(len(at)), 0
        while len(active):
            draw = _uniform(key[active] + np.uint64(step * 0xD1B54A32D192ED03 % 2 ** 64))
            way = np.searchsorted(shares, at[active] + draw, "right")
            owners.append(active)
            pieces.append(piece[way])
            at[active] = source[way]
            active, step = active[at[active] > start[active]], step + 1
        owner, drawn = np.concatenate(owners), np.concatenate(pieces)
        backwards = np.concatenate([np.full(len(o), -i) for i, o in enumerate(owners)])
        ids = drawn[np.lexsort((backwards, owner))]
        per_word = np.bincount(owner, minlength=len(at))
        return np.split(ids, np.cumsum(np.add.reduceat(per_word, first))[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ``ids`` spell, without the space put in front of it."""
        return b"".join([self._bytes[i] for i in ids.tolist()])[1:]


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers from 0 up to but not including 1, fixed by ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(32)).astype(np.float64) / 2.0 ** 32


def _sampler(path: str, temperature: float) -> PieceSampler:
    if (path, temperature) not in _samplers:
        _samplers[path, temperature] = PieceSampler(path, temperature)
    return _samplers[path, temperature]


def sample_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                  seed: int = 0, temperature: float = 1.0) -> DataFrame:
    """``id_col, piece_ids, lossless`` of every row.

    ``vocabulary`` is the path of a SentencePiece model with byte pieces.
    ``piece_ids`` is drawn from all segmentations of the text; higher
    ``temperature`` makes unlikely ones more frequent. ``lossless`` says that
    the ids decode to the text again. Rows with equal keys and texts get equal
    pieces; null and empty texts get the single space that every text starts
    with. Other columns are not read.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(vocabulary, temperature)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1).cast(pa.binary())]
            seeds = [xxhash.xxh64_intdigest(str(k), seed) for k in batch.column(0).to_pylist()]
            start = 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= 6 * _WORDS_AT_ONCE:
                    size, stop = size + len(texts[stop]), stop + 1
                ids = sampler.encode(texts[start:stop], seeds[start:stop])
                same = [sampler.decode(i) == t for i, t in zip(ids, texts[start:stop])]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                     pa.array(same)], [id_col, "piece_ids", "lossless"])
                start = stop

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(per_batch, f"`{id_col}` {dict(rows.dtypes)[id_col]}, piece_ids array<int>, lossless boolean")
