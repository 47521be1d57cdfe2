"""Near copies by SimHash.

A text's fingerprint has 64 bits; each is the majority vote of the hashes of
its word shingles, so similar texts differ in few bits. Fingerprints are cut
into six blocks. Two of them that differ in three bits or fewer agree in at
least three whole blocks, so comparing only fingerprints that share three
blocks finds every such pair. Equal fingerprints count once. Within a bucket
the search grows outwards from one fingerprint at a time and returns the links
that hold each cluster together, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.components import connected_components

MAX_BITS = 3
# First bit and width of the blocks; MAX_BITS differing bits leave three alone.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
# Larger buckets are compared part against part.
BUCKET_ROWS = 100_000
HASH_SEED = 42
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the UTF-8 ``text`` as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    shingles = (map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) if len(words) >= shingle_words
                else iter([b" ".join(words)][:len(words)]))
    votes, n = np.zeros(64, np.int64), 0
    while hashes := b"".join(map(xxhash.xxh64_digest, islice(shingles, _VOTES_AT_ONCE), repeat(HASH_SEED))):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        votes, n = votes + bits.sum(0, dtype=np.int64), n + len(bits)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` of every row, over its whole text; null counts as empty."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(per_batch, f"id {dict(rows.dtypes)['id']}, fingerprint long")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints, just enough to connect each cluster."""
    links, waiting = [], np.arange(len(prints))
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
            found = waiting[near]
            links += [(int(at), int(x)) for x in found]
            frontier += list(found)
            waiting = waiting[~near]
    return links


def _block_keys(fingerprint: Column) -> Column:
    """A key for every choice of three blocks: the choice and their bits."""
    def key(number: int, chosen: tuple) -> Column:
        mask = sum(((1 << width) - 1) << first for first, width in chosen)
        mask -= (mask >> 63) << 64
        return F.struct(F.lit(number).alias("choice"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits"))

    return F.array(*[key(i, c) for i, c in enumerate(combinations(BLOCKS, len(BLOCKS) - MAX_BITS))])


def close_pairs(classes: DataFrame) -> DataFrame:
    """Links ``a, b`` between ids whose fingerprints differ in few bits.

    ``classes`` holds one ``id`` for each distinct ``fingerprint``. The links
    connect exactly what the links between all close pairs would connect."""

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(ids: pd.Series, prints: pd.Series) -> pd.Series:
        return pd.Series([[(int(i[a]), int(i[b])) for a, b in spanning_links(np.asarray(p).view(np.uint64), MAX_BITS)]
                          for i, p in zip(ids, prints)])

    keyed = classes.select("id", "fingerprint", F.explode(_block_keys(F.col("fingerprint"))).alias("key"))
    shared = (keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
              .withColumn("parts", F.ceil(F.col("n") / BUCKET_ROWS))
              .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    buckets = (shared.groupBy("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
               .agg(F.collect_list(F.struct("id", "fingerprint")).alias("rows")).where(F.size("rows") > 1))
    return buckets.select(F.explode(link("rows.id", "rows.fingerprint")).alias("l")).select("l.a", "l.b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id among the texts that a chain of close
    fingerprints connects.

    A-Z is lower-cased, words are runs of characters other than ASCII white
    space, and texts of fewer words than a shingle count as one shingle. Texts
    without words, null ones included, have fingerprint zero and are linked like
    any other. Ids are whole numbers. Other columns are not read.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    linked = connected_components(close_pairs(classes), "a", "b")
    joined = (classes.join(linked, F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(joined, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """``docs`` with the smallest id of each component of :func:`near_copies`."""
    dropped = near_copies(docs, id_col, text_col, shingle_words).where(F.col(id_col) != F.col("component_id"))
    return docs.join(dropped.select(id_col), id_col, "left_anti").select(*docs.columns)
