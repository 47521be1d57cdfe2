"""Best-fit decreasing packing of tokenised documents into training sequences.

Which sequence a piece goes to depends only on lengths, and there are no more
lengths than tokens in a sequence. So the driver packs a histogram: the pieces
of one length that fit equally full sequences are placed in one step, and a
segment tree over the remaining capacities finds the tightest open ones.
The outcome is that of placing each piece by itself, longest first, and the
histogram does not grow with the corpus. Pieces then look up their place by
their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 2048
END_OF_TEXT = 0
RANK_PARTS = 64
_CACHED_BYTES = 64 << 20
_ENTRY_BYTES = 200  # what a cached word takes besides its text and ids
# A word of its own that stands between others, so that ids can be told apart.
_MARK = b"\x01"
_tokenizers: dict = {}


class WordTokenizer:
    """Token ids of texts under a vocabulary that ignores case and never joins
    text across white space, so a word that recurs is tokenised only once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[bytes, bytes] = {}
        self._room = _CACHED_BYTES
        self._mark = self._plain(_MARK)[0]

    def _plain(self, text: bytes) -> list[int]:
        return self._encode(text.decode(), add_special_tokens=False).ids

    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        found, others = {}, []
        for word in words:
            if word.isalpha():  # ASCII letters only: nothing to normalise or to split
                found[word] = np.array([t.id for t in self._merge(word.decode())], "<u4").tobytes()
            elif _MARK in word:
                found[word] = np.array(self._plain(word), "<u4").tobytes()
            else:
                others.append(word)
        ids = np.array(self._plain((b" " + _MARK + b" ").join(others)), "<u4")
        parts = np.split(ids, np.flatnonzero(ids == self._mark))
        found.update(zip(others, (p[i > 0:].tobytes() for i, p in enumerate(parts))))
        return found

    def ids(self, text: bytes) -> bytes:
        """Ids of the UTF-8 ``text`` as little-endian unsigned 32-bit numbers."""
        lower, known = text.lower(), self._known
        words = lower.split()
        if any(s in lower for s in self._special):
            # The vocabulary knows its special tokens by their case, so words that look like one keep theirs.
            words = [as_is if any(s in w for s in self._special) else w for w, as_is in zip(words, text.split())]
        new = self._tokenize([w for w in dict.fromkeys(words) if w not in known])
        size = sum(len(w) + len(ids) + _ENTRY_BYTES for w, ids in new.items())
        if size <= self._room:  # frequent words come early and stay
            known.update(new)
            self._room -= size
            return b"".join([known[w] for w in words])
        return b"".join([new[w] if w in new else known[w] for w in words])


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenized_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Each text's tokens and an end mark, cut where they exceed ``capacity``.

    Returns ``id_col, piece, start, length, ids_crc32`` and, unless
    ``with_ids`` is off, ``ids`` (little-endian unsigned 32-bit numbers).
    ``vocabulary`` is the path of a tokenizer file with word ends. A null or
    empty text gives one piece that holds only the end mark.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.binary())] if with_ids else []

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, step, end = _tokenizer(vocabulary), 4 * capacity, np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            row_of = []
            for at, text in enumerate(batch.column(1).cast(pa.binary())):
                ids = tokenizer.ids(text.as_py() or b"") + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    row_of.append(at)
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part), part)[:len(fields)])
            columns = [pa.array(c, f[1]) for c, f in zip(zip(*rows), fields)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row_of)), *columns],
                                                 [id_col, *(f[0] for f in fields)])

    rows = docs.select(id_col, text_col)
    schema = f"`{id_col}` {dict(rows.dtypes)[id_col]}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(per_batch, schema + (", ids binary" if with_ids else ""))


class TightestFit:
    """Segment tree over the capacities 0 to ``top`` that finds the smallest
    one in use that is large enough."""

    def __init__(self, top: int):
        self._leaves = 1 << top.bit_length()
        self._used = [False] * (2 * self._leaves)

    def mark(self, capacity: int, used: bool) -> None:
        node = self._leaves + capacity
        self._used[node] = used
        while node > 1:
            node //= 2
            self._used[node] = self._used[2 * node] or self._used[2 * node + 1]

    def find(self, least: int) -> int | None:
        node = self._leaves + least
        while not self._used[node]:
            while node & 1:  # a right child: what is larger lies right of its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._used[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length, longest first.

    Each step ``(length, rank, pieces, sequence, per_sequence, offset)`` puts
    the pieces from ``rank`` on into sequences from ``sequence`` on, so many in
    each, behind its first ``offset`` tokens.
    """
    steps, opened, tree = [], 0, TightestFit(capacity)
    open_ranges: dict[int, list[tuple[int, int]]] = {}

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            open_ranges.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, per = capacity, capacity // length
                first, n = opened, -(-left // per)
                opened += n
            else:
                per = room // length
                first, n = open_ranges[room].pop()
                if not open_ranges[room]:
                    tree.mark(room, False)
            full = min(n, left // per)
            if full:
                used, pieces = per, full * per
            else:
                full, used, pieces = 1, left, left
            steps.append((length, rank, pieces, first, used, capacity - room))
            put(room - used * length, first, full)
            put(room, first + full, n - full)
            rank, left = rank + pieces, left - pieces
    return steps


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in it.

    Needs a column ``length`` from 1 to ``capacity`` on every row; the other
    columns only break ties between pieces of one length, so repeated rows are
    places of their own. Sequences are filled from offset 0 without gaps. An
    empty table gives an empty result. Columns of ``pieces`` named
    ``sequence_id`` or ``offset`` are replaced. ``pieces`` is read twice: pass a
    stored or checkpointed table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # A full piece has a sequence of its own, numbered below zero; most pieces of long texts are full.
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < capacity)
    whole = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
    rows = (pieces.select(whole, F.col("length").cast("long").alias("length"))
            .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(RANK_PARTS))))
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    steps = pieces.sparkSession.createDataFrame(
        best_fit_decreasing(counts, capacity),
        "length long, rank long, pieces long, first long, per_sequence long, base long")

    # Both tables have at most capacity x RANK_PARTS and capacity x capacity rows.
    before = sizes.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64("row", F.lit(1))))
    ranked = (rows.withColumn("within", within).join(F.broadcast(before), ["length", "part"])
              .select("row", "length", (F.col("before") + F.col("within") - 1).alias("at")))
    placed = ranked.join(F.broadcast(steps), (ranked["length"] == steps["length"]) & (F.col("at") >= F.col("rank"))
                         & (F.col("at") < F.col("rank") + F.col("pieces")))
    nth = F.col("at") - F.col("rank")
    return full.unionByName(placed.select(
        "row.*", (F.col("first") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("per_sequence") * steps["length"]).alias("offset")))
