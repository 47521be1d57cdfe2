"""Uniform shuffle of a table into shards of exact size.

Rows lie in blocks by a hash of their key. A communication matrix says how
many rows each block sends to each shard; its entries are drawn from the
hypergeometric law that a perfect shuffle of all rows would follow. Rows are
permuted inside their block, exchanged by the matrix, and permuted again where
they arrive. Every order of the rows is then equally likely, shard sizes are
exact, and no task ever sorts more than one block or one piece of a shard.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The matrix has at most BLOCKS x MAX_PIECES entries, whatever the row count.
BLOCKS = 512
MAX_PIECES = 1024
ROWS_PER_PIECE = 1_000_000
# So many whole rows of a shard arrive in one task.
ROWS_PER_TASK = 50_000


def draw_hypergeometric(rng: random.Random, good: int, bad: int, n: int) -> int:
    """How many of ``n`` draws without replacement are good.

    Rejection from a flat top with exponential tails around the mode, which
    holds for every log-concave law (Devroye, 1987) and needs no table, so it
    works for any number of rows.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low

    def log_p(k: int) -> float:
        return -(math.lgamma(k + 1) + math.lgamma(good - k + 1) + math.lgamma(n - k + 1)
                 + math.lgamma(bad - n + k + 1))

    mode = min(high, max(low, (n + 1) * (good + 1) // (good + bad + 2)))
    top = log_p(mode)
    everything = (math.lgamma(good + 1) + math.lgamma(bad + 1) + math.lgamma(n + 1)
                  + math.lgamma(good + bad - n + 1) - math.lgamma(good + bad + 1))
    p = math.exp(min(0.0, top + everything))
    w = 1 + p / 2
    while True:
        if rng.random() <= w / (1 + w):
            y = rng.random() * w / p
        else:
            y = (w + rng.expovariate(1)) / p
        k = mode + round(y) * (1 if rng.random() < 0.5 else -1)
        if low <= k <= high and rng.random() * min(1.0, math.exp(w - p * y)) <= math.exp(log_p(k) - top):
            return k


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> list[list[int]]:
    """Random counts with the row sums ``sources`` and the column sums ``targets``."""
    rng, free = random.Random(seed), list(targets)
    matrix = []
    for rows in sources:
        left, total, line = rows, sum(free), []
        for t, room in enumerate(free):
            n = draw_hypergeometric(rng, room, total - room, left)
            total, left, free[t] = total - room, left - n, room - n
            line.append(n)
        matrix.append(line)
    return matrix


def even_parts(total: int, parts: int) -> list[int]:
    """``total`` cut into ``parts`` whole numbers that differ by one at most."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with two more columns, ``shard`` (from 0) and ``slot`` (from 0,
    without gaps in each shard).

    Shard sizes differ by one row at most, and the order of all rows by shard
    and slot is a uniform random permutation fixed by ``seed``. ``key`` should
    tell rows apart; rows with equal keys, and rows whose key is null, lie in
    one block and are told apart by their other columns. An empty table gives
    an empty result. Columns of ``rows`` named ``shard`` or ``slot`` are
    replaced. Pass narrow rows; :func:`move_into_shards` brings wide ones along.
    """
    rows = rows.drop("shard", "slot")
    spark, names = rows.sparkSession, rows.columns
    whole = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")

    def order(salt: int) -> list:
        return [F.xxhash64(F.lit(seed), F.lit(salt), f"row.{key}"), F.xxhash64(F.lit(salt), "row")]

    blocks = rows.select(whole).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), f"row.{key}"), F.lit(BLOCKS)))
    sizes = sorted((r["block"], r["count"]) for r in blocks.groupBy("block").count().collect())
    total = sum(n for _, n in sizes)
    pieces = max(1, min(MAX_PIECES // shards, math.ceil(total / shards / ROWS_PER_PIECE)))
    targets, first_slots = [], []
    for n in even_parts(total, shards):
        parts = even_parts(n, pieces)
        targets += parts
        first_slots += [sum(parts[:i]) for i in range(pieces)]

    cells = []
    for (block, _), line in zip(sizes, communication_matrix([n for _, n in sizes], targets, seed)):
        start = 1
        for piece, n in enumerate(line):
            if n:
                cells.append((block, piece, first_slots[piece], start, start + n - 1))
            start += n
    places = (spark.createDataFrame(cells, "block long, piece int, first_slot long, start int, stop int")
              .select("block", "piece", "first_slot", F.explode(F.sequence("start", "stop")).alias("place")))

    permuted = blocks.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy(*order(1))))
    arrived = permuted.join(places, ["block", "place"])
    slot = F.col("first_slot") + F.row_number().over(Window.partitionBy("piece").orderBy(*order(2))) - 1
    return arrived.select("row.*", (F.col("piece") / pieces).cast("int").alias("shard"), slot.alias("slot"))


def move_into_shards(rows: DataFrame, key: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """:func:`shuffle_into_shards` for rows of any width, brought to their shards.

    Places are drawn for hashes of the rows, so whole rows travel only twice: to
    meet their place, and to the stretch of the shard that it lies in. Rows with
    the same hash share out their places, so repeated rows each keep
    one; rows equal in every column meet in one task.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    hashed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).withColumn("hash", F.xxhash64("row"))
    placed = shuffle_into_shards(hashed.select(F.col(f"row.`{key}`").alias("key"), "hash"), "key", shards, seed)
    places = placed.groupBy("hash").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places"))
    nth = F.row_number().over(Window.partitionBy("hash").orderBy(F.col(f"row.`{key}`"))) - 1
    met = hashed.join(places, "hash").withColumn("nth", nth).select("row", F.get("places", F.col("nth")).alias("place"))
    return (met.select("row.*", "place.*")
            .repartition("shard", F.floor(F.col("slot") / ROWS_PER_TASK)))
