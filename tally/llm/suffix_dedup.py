"""Removal of passages that another document already holds.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
id is removed. Sorting all suffixes would bring equal strings together, but
costs many times the corpus. Here only some suffixes are sorted. Each string of
``LENGTH`` bytes names one anchor inside it: the position where its lowest
hashed gram starts. Equal strings name the same anchor, so it is enough to sort
the suffixes at anchors, each with the few bytes before it that its strings
reach back to.

Documents are dealt into runs of bounded size. A first exchange of gram hashes
tells which anchors have a partner at all. Each run sorts its suffixes at those,
and sends them front-coded: a suffix says how many bytes it shares with the one
before and spells out the rest. Where they arrive, a loser tree merges the runs.
It knows how much each suffix shares with the last one it put out, so it decides
most matches without looking at text, and never reads a shared prefix again. The
same lengths then tell which strings repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
BEFORE = LENGTH - GRAM  # how far in front of its anchor a string can start
ROW = LENGTH + BEFORE
RUN_BYTES = 8 << 20
GAP = 0xFF  # a byte that UTF-8 never uses: stands between documents and around short suffixes
_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 20_000

_U64 = np.uint64
_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=_U64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, i, 1 << 64) for i in range(ROW)], _U64)
_CODEC = "zstd"


class Run:
    """The documents of one run in id order, as one array of bytes with gaps between them."""

    def __init__(self, table: pa.Table):
        ids = table.column("id").to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        texts = table.column("text").cast(pa.binary()).combine_chunks()
        self.texts = [texts[int(i)].as_py() or b"" for i in self.order]
        gap = bytes([GAP]) * LENGTH
        self.data = np.frombuffer(gap + b"".join(t + gap for t in self.texts), np.uint8)
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.starts = LENGTH + np.cumsum(sizes + LENGTH) - sizes - LENGTH
        self.ends = self.starts + sizes

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchors with the first and last string that name each, and their grams' hashes."""
        found = []
        inside = np.zeros(len(self.data) + 1, np.int8)
        long = self.ends - self.starts >= LENGTH
        np.add.at(inside, self.starts[long], 1)
        np.add.at(inside, self.ends[long] - LENGTH + 1, -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        for start in range(0, len(self.data) - LENGTH + 1, _AT_ONCE):
            part = self.data[start:start + _AT_ONCE + LENGTH - 1]
            gram, n = _VALUES[part], 1
            while n < GRAM:
                gram = gram[:-n] * _U64(_BASE + 2 * n) + gram[n:]
                n *= 2
            gram = (gram ^ (gram >> _U64(29))) * _U64(0xBF58476D1CE4E5B9)
            gram ^= gram >> _U64(32)
            # The position in the low half makes the leftmost of equal grams the lowest.
            lowest, n = (gram << _U64(32)) | np.arange(len(gram), dtype=_U64), 1
            while 2 * n <= BEFORE + 1:
                lowest, n = np.minimum(lowest[:-n], lowest[n:]), 2 * n
            rest = BEFORE + 1 - n
            lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
            strings = np.flatnonzero(inside[start:start + len(lowest)])
            at = (lowest[strings] & _U64(0xFFFFFFFF)).astype(np.int64)
            if len(at):
                first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
                last = np.append(first[1:], len(at)) - 1
                found.append((at[first] + start, strings[first] + start, strings[last] + start, gram[at[first]]))
        if not found:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, _U64))
        return tuple(np.concatenate(x) for x in zip(*found))

    def rows(self, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """For each anchor the bytes from it on, then those before it, as far as its strings reach."""
        offsets = np.append(np.arange(LENGTH), np.arange(-BEFORE, 0))
        rows = np.empty((len(at), ROW), np.uint8)
        for i in range(0, len(at), _ROWS_AT_ONCE):  # the places of all bytes take eight times as much as the bytes
            s = slice(i, i + _ROWS_AT_ONCE)
            part = self.data[at[s, None] + offsets]
            part[(offsets < (first[s] - at[s])[:, None]) | (offsets >= (last[s] + LENGTH - at[s])[:, None])] = GAP
            rows[s] = part
        return rows

    def owners(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.starts, at, "right") - 1]


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([(_VALUES[rows[i:i + 50_000]] * _POWERS).sum(1, dtype=_U64)
                           for i in range(0, len(rows), 50_000)] or [np.zeros(0, _U64)])


def _keys(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part a gram is sent to, above 32 bits that tell it from the others there."""
    return ((grams >> _U64(32)) % _U64(parts) << _U64(32)) | (grams & _U64(0xFFFFFFFF))


def _slices(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
    for a, b in zip(edges, [*edges[1:], len(parts)]):
        yield int(parts[a]), slice(a, b)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted runs of equally long strings with a loser tree.

    Each run has its strings and how much each shares with the one before. Yields
    the run, the position in it and the length shared with the string before.
    The string that shares more with the last one put out comes first; only if
    two share equally much are they compared, from there on.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    done = (-1, b"")
    heads = [(0, r[0][0]) if r[0] else done for r in runs] + [done] * (size - len(runs))
    shared, strings = [h[0] for h in heads], [h[1] for h in heads]
    position, losers = [0] * len(runs), [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, which learns what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        known = shared[a]
        if known < 0:
            return a, b
        x, y = strings[a][known:], strings[b][known:]
        if x > y:
            a, b = b, a
        differ = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
        shared[b] = known + len(x) - (differ.bit_length() + 7) // 8
        return a, b

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while shared[winner] >= 0:
        yield winner, position[winner], shared[winner]
        position[winner] += 1
        texts, prefixes = runs[winner]
        at = position[winner]
        shared[winner], strings[winner] = (prefixes[at], texts[at]) if at < len(texts) else done
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _gram_lists(parts: int):
    """Per run: the hashes of its anchors' grams, by part, and which it holds twice."""

    def per_run(key: tuple, table: pa.Table) -> pa.Table:
        keys, n = np.unique(_keys(Run(table).anchors()[3], parts), return_counts=True)
        rows = [(key[0].as_py(), part, keys[s].astype("<u4").tobytes(), np.packbits(n[s] > 1).tobytes())
                for part, s in _slices((keys >> _U64(32)).astype(np.int64))]
        return _table(rows, ("run", pa.int64()), ("part", pa.int64()), ("grams", pa.binary()), ("twice", pa.binary()))

    return per_run


def _shared_grams(table: pa.Table) -> pa.Table:
    """Per part: which of each run's grams occur elsewhere as well."""
    runs = table.to_pylist()
    lists = [np.frombuffer(r["grams"], "<u4") for r in runs]
    twice = [np.unpackbits(np.frombuffer(r["twice"], np.uint8))[:len(g)] for r, g in zip(runs, lists)]
    _, where = np.unique(np.concatenate(lists), return_inverse=True)
    shared = np.bincount(where, 1 + np.concatenate(twice))[where] > 1
    ends = np.cumsum([len(g) for g in lists])
    rows = [(r["run"], r["part"], np.packbits(shared[e - len(g):e]).tobytes()) for r, g, e in zip(runs, lists, ends)]
    return _table(rows, ("run", pa.int64()), ("part", pa.int64()), ("shared", pa.binary()))


def _sorted_suffixes(parts: int):
    """Per run: its suffixes at shared anchors, sorted, without repeats and front-coded."""

    def per_run(key: tuple, docs: pa.Table, marks: pa.Table) -> pa.Table:
        rows = []
        if docs.num_rows:
            run = Run(docs)
            at, first, last, grams = run.anchors()
            keys, where = np.unique(_keys(grams, parts), return_inverse=True)
            marked = {m["part"]: m["shared"] for m in marks.to_pylist()}
            shared = np.zeros(len(keys), bool)
            for part, s in _slices((keys >> _U64(32)).astype(np.int64)):
                shared[s] = np.unpackbits(np.frombuffer(marked[part], np.uint8))[:s.stop - s.start]
            use = shared[where]
            part_of = (keys[where[use]] >> _U64(32)).astype(np.int64)
            suffixes, owners = run.rows(at[use], first[use], last[use]), run.owners(at[use])
            order = np.argsort(suffixes.view(f"S{ROW}").ravel(), kind="stable")
            order = order[np.argsort(part_of[order], kind="stable")]
            suffixes, owners, part_of = suffixes[order], owners[order], part_of[order]
            new = np.append(True, (suffixes[1:] != suffixes[:-1]).any(1) | (part_of[1:] != part_of[:-1]))[:len(order)]
            suffixes, owners, part_of = suffixes[new], owners[new], part_of[new]
            for part, s in _slices(part_of):
                block = suffixes[s]
                common = np.append(0, (block[1:] != block[:-1]).argmax(1)).astype(np.uint8)
                rest = block[np.arange(ROW) >= common[:, None]].tobytes()
                rows.append((key[0].as_py(), part, common.tobytes(), pa.compress(rest, _CODEC, asbytes=True),
                             owners[s].astype("<i8").tobytes()))
        return _table(rows, ("run", pa.int64()), ("part", pa.int64()), ("common", pa.binary()), ("rest", pa.binary()),
                      ("owners", pa.binary()))

    return per_run


def _decoded(common: bytes, rest: bytes) -> tuple[list[bytes], list[int]]:
    rest = pa.decompress(rest, ROW * len(common) - sum(common), _CODEC, asbytes=True)
    strings, at, before = [], 0, b""
    for n in common:
        before = before[:n] + rest[at:at + ROW - n]
        at += ROW - n
        strings.append(before)
    return strings, list(common)


def _reach(known: np.ndarray) -> np.ndarray:
    """How many bytes of each row come before its first gap."""
    gaps = known == GAP
    return np.where(gaps.any(1), gaps.argmax(1), known.shape[1])


def _earliest(rows: np.ndarray, common: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each sorted suffix and each string that starts at or before its anchor,
    the least id that has the string; the highest number where there is no string.

    A string is some bytes before the anchor and the rest from it on. Suffixes
    share the rest if ``common``, what each shares with the one before, nowhere
    falls below its length between them. The bytes before the anchor, sorted from
    its side, tell in the same way which suffixes share those."""
    before = np.ascontiguousarray(rows[:, :LENGTH - 1:-1])
    order = np.argsort(before.view(f"S{BEFORE}").ravel(), kind="stable")
    sorted_ = before[order]
    differ = sorted_[1:] != sorted_[:-1]
    common_before = np.append(0, np.where(differ.any(1), differ.argmax(1), BEFORE))[:len(rows)]
    reach, reach_before = _reach(rows[:, :LENGTH]), _reach(before)

    earliest = np.full((len(rows), BEFORE + 1), np.iinfo(np.int64).max)
    group_before = np.empty(len(rows), np.int64)
    for offset in range(BEFORE + 1):
        ahead, behind = GRAM + offset, BEFORE - offset
        real = np.flatnonzero((reach >= ahead) & (reach_before >= behind))
        if len(real):
            group_before[order] = np.cumsum(common_before < behind)
            group = (np.cumsum(common < ahead) * (len(rows) + 1) + group_before)[real]
            by_group = np.argsort(group, kind="stable")
            group, real = group[by_group], real[by_group]
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            earliest[real, offset] = np.repeat(np.minimum.reduceat(least[real], starts),
                                               np.diff(np.append(starts, len(real))))
    return earliest


def _repeats(table: pa.Table) -> pa.Table:
    """Per part: for each run's suffixes, a bit for each of their strings that
    starts in a document with a smaller id than the suffix's own."""
    runs = table.to_pylist()
    decoded = [_decoded(r["common"], r["rest"]) for r in runs]
    group_of = [np.zeros(len(d[0]), np.int64) for d in decoded]
    distinct: list[bytes] = []
    common: list[int] = []
    for run, at, shared in merge_runs(decoded):
        if shared < ROW or not distinct:
            distinct.append(decoded[run][0][at])
            common.append(shared)
        group_of[run][at] = len(distinct) - 1
    owners, groups = np.concatenate([np.frombuffer(r["owners"], "<i8") for r in runs]), np.concatenate(group_of)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, groups, owners)

    rows = np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, ROW)
    hashes = _hash_rows(rows)
    earliest = _earliest(rows, np.array(common), least)

    bits = np.concatenate([((earliest[g] < o[:, None]) << np.arange(BEFORE + 1)).sum(1)
                           for g, o in zip(np.array_split(groups, len(groups) // 50_000 + 1),
                                           np.array_split(owners, len(groups) // 50_000 + 1))])
    out, start = [], 0
    for r, g in zip(runs, group_of):
        own = bits[start:start + len(g)]
        start += len(g)
        if own.any():
            out.append((r["run"], hashes[g[own > 0]].tobytes(), own[own > 0].astype("<i8").tobytes()))
    return _table(out, ("run", pa.int64()), ("suffixes", pa.binary()), ("strings", pa.binary()))


def _cut(with_text: bool):
    """Per run: what stays of each document."""

    def per_run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        out = []
        if docs.num_rows:
            run = Run(docs)
            at, first, last, _ = run.anchors()
            hashes = np.concatenate([_hash_rows(run.rows(at[i:i + 50_000], first[i:i + 50_000], last[i:i + 50_000]))
                                     for i in range(0, len(at), 50_000)] or [np.zeros(0, _U64)])
            known = np.frombuffer(b"".join(m.as_py() for m in marks.column("suffixes")), _U64)
            bits = np.frombuffer(b"".join(m.as_py() for m in marks.column("strings")), "<i8")
            order = np.argsort(known)
            known, bits = np.append(known[order], _U64(0)), np.append(bits[order], 0)
            found = np.searchsorted(known[:-1], hashes)
            repeated = np.where(known[found] == hashes, bits[found], 0)
            owners = run.owners(at)
            _, earliest, where = np.unique(hashes, return_index=True, return_inverse=True)
            repeated[owners > owners[earliest[where]]] = -1  # an earlier document of this run has them all

            covered = np.zeros(len(run.data) + 1, np.int32)
            for offset in range(BEFORE + 1):
                start = at - BEFORE + offset
                start = start[(repeated >> offset & 1 > 0) & (start >= first) & (start <= last)]
                covered[start] += 1
                covered[start + LENGTH] -= 1
            covered = np.cumsum(covered[:-1]) > 0
            for i, text, a, b in zip(run.ids, run.texts, run.starts, run.ends):
                gone = covered[a:b]
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                left = run.data[a:b][~gone].tobytes() if spans else text
                row = (int(i), len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
                out.append((*row, _whole_characters(text, gone) if spans else text.decode()) if with_text else row)
            docs = docs.take(run.order)
        kept = _table(out, ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                      ("n_spans", pa.int64()), ("kept_sha256", pa.string()), *[("kept_text", pa.string())] * with_text)
        return kept.append_column("row", docs.column("row")) if with_text else kept

    return per_run


def _whole_characters(text: bytes, gone: np.ndarray) -> str:
    """What stays if a character goes only when all its bytes do."""
    data = np.frombuffer(text, np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80)
    return data[(np.bincount(character, ~gone) > 0)[character]].tobytes().decode()


def _table(rows: list[tuple], *fields: tuple) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, f[1]) for c, f in zip(columns, fields)], names=[f[0] for f in fields])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 with_text: bool = False) -> DataFrame:
    """What is left of every text once repeated passages are gone.

    A byte goes if a string of 50 bytes that covers it also starts in a document
    with a smaller id. Strings are judged on the texts as given and never span
    two documents. Returns ``id, n_bytes, n_removed, n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the bytes that stay, joined. With ``with_text``
    there are also ``kept_text``, in which characters cut in half stay whole, and
    ``row``, all columns of ``docs``. Null counts as empty. Ids are whole numbers;
    rows that repeat an id never remove each other's text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")] * with_text
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), *whole)
    size = rows.agg(F.sum(F.octet_length("text") + LENGTH)).first()[0] or 0
    parts = size // RUN_BYTES + 1
    dealt = rows.withColumn("run", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(parts))).groupBy("run")

    grams = dealt.applyInArrow(_gram_lists(parts), "run long, part long, grams binary, twice binary")
    shared = grams.groupBy("part").applyInArrow(_shared_grams, "run long, part long, shared binary")
    suffixes = dealt.cogroup(shared.groupBy("run")).applyInArrow(
        _sorted_suffixes(parts), "run long, part long, common binary, rest binary, owners binary")
    repeats = suffixes.groupBy("part").applyInArrow(_repeats, "run long, suffixes binary, strings binary")
    columns = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if with_text:
        columns += f", kept_text string, row {rows.schema['row'].dataType.simpleString()}"
    return dealt.cogroup(repeats.groupBy("run")).applyInArrow(_cut(with_text), columns)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that :func:`find_repeats` finds; texts may end up empty."""
    left = find_repeats(docs, id_col, text_col, with_text=True)
    return left.select(*[F.col("kept_text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
