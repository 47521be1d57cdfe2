"""Exact copies by progressive refinement.

Texts can only be equal if their lengths are, then if hashes of their first
characters are, then if hashes of the whole are. Each step looks only at
what the one before could not tell apart, so long unique texts are never hashed
in full. Which rows need the full hash is passed on as a bitmap of fixed size,
so no text is shuffled and nothing that is broadcast grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.text import ascii_lower

HEAD_CHARS = 64
# Bits of the map of (length, head) pairs seen twice: 2 MB. Two pairs on one
# bit cost a needless hash and change no result.
MAP_BITS = 1 << 24
# So many of the largest groups are broadcast to their members; the others'
# members meet theirs by a shuffle, where no group can then fill a task.
LARGEST_GROUPS = 1000


def _slot() -> Column:
    return F.pmod(F.xxhash64("n_bytes", "head"), F.lit(MAP_BITS))


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts are equal when they match after lower-casing A-Z; null counts as the
    empty text. Of equal texts the row with the largest id is kept, and
    ``keep_id`` names it. ``text_sha256`` is the hex digest of the lower-cased
    UTF-8 text; it is null where the text could be told apart without it,
    unless ``hash_all`` asks for every row's. Rows that repeat an id count one
    by one and share their fate. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("n_bytes"),
                       F.xxhash64(ascii_lower(F.substring(text, 1, HEAD_CHARS))).alias("head"))

    heads = rows.groupBy("n_bytes", "head").agg(F.count("*").alias("n"))
    lengths = heads.groupBy("n_bytes").agg(F.sum("n").alias("n")).where("n > 1").select("n_bytes")
    slots = heads.where("n > 1").join(lengths, "n_bytes", "left_semi").select(_slot().alias("slot"))
    seen_twice = (slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))

    slot = _slot()
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    hashed = (rows.withColumn("bucket", F.bitmap_bucket_number(slot))
              .join(F.broadcast(seen_twice), "bucket", "left")
              .withColumn("suspect", _is_set(F.col("bitmap"), F.bitmap_bit_position(slot)))
              .select("id", "suspect", (digest if hash_all else F.when(F.col("suspect"), digest)).alias("text_sha256"))
              .checkpoint())

    suspects = hashed.where("suspect").select("id", "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
    largest = groups.orderBy(F.desc("group_size"), "text_sha256").limit(LARGEST_GROUPS)
    told = suspects.join(F.broadcast(largest), "text_sha256", "left")
    others = told.where("keep_id is null").select("id", "text_sha256").join(groups, "text_sha256")
    alone = hashed.where("not suspect").select("id", "text_sha256", F.lit(1).cast("long").alias("group_size"),
                                               F.col("id").alias("keep_id"))
    return (told.where("keep_id is not null").unionByName(others).unionByName(alone)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` does not keep."""
    dropped = find_copies(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
