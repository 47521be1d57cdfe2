"""Frequent phrases by joining sorted relations of word occurrences.

The occurrences of all frequent words are stored once, piece by piece and in text
order. Each round joins occurrences at adjacent places of a piece into phrases
that are one word longer, counts them by phrase, and stores only the occurrences
of the frequent ones for the next round, since no part of a frequent phrase is
rare. A phrase is known by the hashes of its words, so counts group by numbers
and texts are looked up for frequent words alone.

In the stored relation a run of consecutive occurrences is written as the words
that it covers, and a 0 ends each run. The occurrences at adjacent places are
then simply the windows of a run that are one word longer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.store import new_work_dir

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
UNKNOWN = "und"
# Frequent groups are told to the next round as a bitmap of this fixed size
# (8 MB). A rare group on a bit of a frequent one is counted needlessly and then
# dropped, which changes no result.
MAP_BITS = 26
_AT_ONCE = 1 << 20
_ROW_WORDS = 1024
_PARTS = 64

_U64 = np.uint64
# Lower-cases A-Z, makes a line feed of all that ends a piece and a space of the other white space.
_PLAIN = bytes(ord("\n") if chr(b) in ".,;:!?\n\x0b\f\r" else ord(" ") if b == 9 else b + 32 if 65 <= b <= 90 else b
               for b in range(256))
_END = b"\xff"  # a byte that UTF-8 never uses
_MIX = [_U64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _words(text: str | None) -> list[bytes]:
    """The words of a text, with :data:`_END` after each piece."""
    return ((text or "").encode().translate(_PLAIN) + b"\n").replace(b"\n", b" " + _END + b" ").split()


def _hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode() + _END + word) >> 1 or 1


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of the texts of one language in a batch, so many at once that memory stays bounded."""
    for batch in batches:
        gathered, n = {}, 0
        for lang, text in zip(batch.column(0), batch.column(1)):
            words = _words(text.as_py())
            gathered.setdefault(lang.as_py(), []).extend(words)
            n += len(words)
            if n >= _AT_ONCE:
                yield from gathered.items()
                gathered, n = {}, 0
        yield from gathered.items()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _by_language(batches):
        counts = Counter(words)
        counts.pop(_END, None)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_hash(lang, w) for w in counts], pa.int64()), pa.array([lang] * len(counts), pa.string()),
             pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            ["w0", "lang", "word", "n"])


def _slots(groups: list[np.ndarray]) -> np.ndarray:
    mixed = reduce(np.bitwise_xor, [(g.view(_U64) ^ (g.view(_U64) >> _U64(31))) * m for g, m in zip(groups, _MIX)])
    mixed = (mixed ^ (mixed >> _U64(29))) * _MIX[0]
    return (mixed >> _U64(64 - MAP_BITS)).astype(np.int64)


def _are_frequent(bitmap: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    slots = _slots(groups)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _windows(words: np.ndarray, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each window of ``length`` words inside one run starts, and its words by place."""
    n = max(0, len(words) - length + 1)
    inside = reduce(np.logical_and, [words[i:i + n] != 0 for i in range(length)])
    at = np.flatnonzero(inside)
    return at, [words[at + i] for i in range(length)]


def _runs(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The relation of the occurrences of ``length`` words that start ``at`` these places."""
    if not len(at):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, np.diff(at) != 1))
    starts, counts = at[first], np.diff(np.append(first, len(at)))
    sizes = counts + length  # the words covered and the end mark
    ends = np.cumsum(sizes)
    out = words[np.minimum(np.arange(ends[-1]) - np.repeat(ends - sizes - starts, sizes), len(words) - 1)]
    out[ends - 1] = 0
    return out


def _rows(runs: np.ndarray) -> pa.RecordBatch:
    """Runs in rows of about :data:`_ROW_WORDS` words, so that no reader has to take in much at once."""
    ends = np.flatnonzero(runs == 0) + 1
    cuts = np.unique(ends[np.minimum(np.searchsorted(ends, np.arange(_ROW_WORDS, len(runs) + _ROW_WORDS, _ROW_WORDS)),
                                     len(ends) - 1)]) if len(ends) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(0, cuts), pa.int32())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(runs))], ["words"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Stored runs, so many at once that memory stays bounded; none is cut."""
    for batch in batches:
        words = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        while len(words):
            ends = np.flatnonzero(words[_AT_ONCE:] == 0)[:1] + _AT_ONCE + 1
            cut = int(ends[0]) if len(ends) else len(words)
            yield words[:cut]
            words = words[cut:]


def _occurrences(frequent):
    """The relation of the frequent words of texts."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent.value, np.uint8)
        for lang, words in _by_language(batches):
            hashes = {w: _hash(lang, w) for w in set(words)}
            hashes[_END] = 0
            found = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
            at, groups = _windows(found, 1)
            yield _rows(_runs(found, at[_are_frequent(bitmap, groups)], 1))

    return per_task


def _extended(frequent, length: int):
    """The part of a relation whose phrases of ``length`` words are frequent."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent.value, np.uint8)
        for words in _stretches(batches):
            at, groups = _windows(words, length)
            yield _rows(_runs(words, at[_are_frequent(bitmap, groups)], length))

    return per_task


def _count_phrases(length: int):
    """How often each phrase of ``length`` words occurs in a stretch of a relation."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _stretches(batches):
            _, groups = _windows(words, length)
            order = np.lexsort(groups)
            groups = [g[order] for g in groups]
            new = reduce(np.logical_or, [g[1:] != g[:-1] for g in groups])
            first = np.flatnonzero(np.append(True, new)[:len(order)])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(g[first]) for g in groups), pa.array(np.diff(np.append(first, len(order))), pa.int64())],
                [*_names(length), "n"])

    return per_task


def _mark_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(1 + _slots([c.to_numpy() for c in batch.columns]))], ["slot"])


def _names(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _told(groups: DataFrame, length: int):
    """A bitmap of ``groups`` for all tasks."""
    slots = groups.select(*_names(length)).mapInArrow(_mark_slots, "slot long")
    parts = (slots.groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bitmap = bytearray(1 << MAP_BITS >> 3)
    for part, bits in parts.collect():  # 8 MB at most
        start = (part - 1) * len(bits)
        bitmap[start:start + len(bits)] = bits
    return groups.sparkSession.sparkContext.broadcast(bytes(bitmap))


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    Returns two stored tables: ``words`` (``w0, lang, word, n``), all words with
    their hashes, and ``phrases`` (``phrase``, an array of hashes, and ``n``).
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "occurrences")
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN)).alias("lang"), F.col(f"`{text_col}`"))
    words = (texts.mapInArrow(_count_words, "w0 long, lang string, word string, n long")
             .groupBy("w0", "lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    frequent = [words.where(F.col("n") >= min_count).select("w0", "n")]
    step = texts.mapInArrow(_occurrences(_told(frequent[0], 1)), "words array<long>")
    for length in range(2, longest + 1):
        step.write.parquet(f"{folder}/{length - 1}")
        relation = spark.read.parquet(f"{folder}/{length - 1}")
        columns = _names(length)
        frequent.append(relation.mapInArrow(_count_phrases(length), ", ".join(f"{c} long" for c in [*columns, "n"]))
                        .groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint())
        if length < longest:
            step = relation.mapInArrow(_extended(_told(frequent[-1], length), length), "words array<long>")
    phrases = [g.select(F.array(*_names(i)).alias("phrase"), "n") for i, g in enumerate(frequent, 1)]
    return words, reduce(DataFrame.unionByName, phrases).checkpoint()


def _score(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with their lowest-scoring cut: ``phrase, a, l, r, score``."""
    k = F.col("cut")
    cuts = (phrases.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
            .withColumn("left", F.slice("phrase", F.lit(1), k))
            .withColumn("right", F.slice("phrase", k + 1, F.size("phrase") - k)))
    cuts = (cuts.join(phrases.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
            .join(phrases.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right"))
    score = F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)")
    least = F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r"))
    return (cuts.groupBy("phrase", "a").agg(least.alias("lowest"))
            .select("phrase", "a", "lowest.l", "lowest.r", "lowest.score"))


def _stands_alone(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more, most of whose occurrences are not part of one longer phrase."""
    sizes = F.sequence(F.lit(2), F.size("phrase") - 1)
    longer = phrases.where(F.size("phrase") > 2)
    parts = (longer.withColumn("size", F.explode(sizes))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("phrase") - F.col("size") + 1)))
             .select(F.slice("phrase", F.col("start"), F.col("size")).alias("phrase"), F.col("n").alias("within")))
    within = parts.groupBy("phrase").agg(F.max("within").alias("within"))
    absorbed = F.expr("100 * cast(within as decimal(20)) >= 80 * cast(n as decimal(20))")
    return (phrases.where(F.size("phrase") > 1).join(within, "phrase", "left")
            .where(F.col("within").isNull() | ~absorbed).select("phrase"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that belong together most.

    Texts are cut into pieces at line ends and at ``. , ; : ! ?``, and phrases
    never cross them; A-Z are lower-cased. A phrase that occurs ``a`` times, its
    first part ``l`` and its rest ``r`` times, scores the share ``2a / (l + r)`` in
    millionths at its worst cut. One that mostly occurs inside the same longer
    phrase is left out. Ties go to the more frequent phrase, then by its text.
    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the words of the
    language. Null texts have no words, null languages are ``und``, repeated rows
    count each time, and other columns are not read.
    """
    words, phrases = count_phrases(docs, text_col, lang_col, min_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    dictionary = words.where(F.col("n") >= min_count).select("w0", "lang", "word")
    found = _score(phrases).join(_stands_alone(phrases), "phrase").withColumn("w0", F.get("phrase", F.lit(0)))

    # Texts are needed only for phrases that scores and counts leave in the running. Parts of a
    # language are ranked first, so that no task sees all its phrases.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    running = found.join(dictionary.select("w0", "lang"), "w0").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"))
        running = running.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
    spelled = (running.drop("w0").select("*", F.posexplode("phrase").alias("place", "w0")).join(dictionary.drop("lang"), "w0")
               .groupBy("lang", "phrase", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    texts = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    ranked = texts.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
