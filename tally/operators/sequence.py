"""Ordered windows and global positions that no busy place can overload.

Increments and trailing means look back a fixed number of rows within a
place's readings. A plain ``Window.partitionBy(place)`` sends a whole place to
one task, and one place may hold a third of all rows. Places with more rows
than one task should hold are therefore cut into *chunks*:

1. Rows per place are counted (a partial aggregate, tiny shuffle). When no
   place is busy, the plan is a single window over the place key.
2. The rows of busy places are range-partitioned by place and the full row
   order. Spark draws the bounds from a sample of the rows themselves, so far-off
   dates, missing dates and bursts at one moment leave chunks equally full. The
   result is checkpointed: every later step sees the same cuts, also after a
   lost executor.
3. Each chunk receives copies of the few rows that precede it (its *halo*), so
   that window functions see exactly the rows they would see over the whole
   series. The copies are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_TASK = 1_000_000
# Session setting for the chunk size; 0 or less turns busy-place detection off
# (one window per place, no statistics pass) for data known to have no busy place.
CONF_MAX_ROWS = "tally.sequence.maxRowsPerTask"
# Up to this many busy places are broadcast to find their rows; more are joined by a shuffle.
BROADCAST_KEYS = 100_000

CHUNK = "_seq_chunk"
POSITION = "_seq_pos"
_START, _HALO, _RN = "_seq_start", "_seq_halo", "_seq_rn"


def max_rows_per_task(df: DataFrame, override: int | None = None) -> int:
    if override is not None:
        return int(override)
    value = df.sparkSession.conf.get(CONF_MAX_ROWS, None)
    return int(value) if value else DEFAULT_MAX_ROWS_PER_TASK


def _before(column: str, w: WindowSpec) -> Column:
    """The sum of ``column`` over the rows before this one."""
    return F.coalesce(F.sum(column).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def even_chunks(df: DataFrame, order: Sequence[str | Column], chunks: int | None = None) -> DataFrame:
    """``df`` cut into equally full, consecutive stretches of ``order``, whose
    numbers :data:`CHUNK` rise with it. Without ``chunks``, the session's shuffle
    settings decide how many there are."""
    cut = df.repartitionByRange(chunks, *order) if chunks else df.repartitionByRange(*order)
    return cut.withColumn(CHUNK, F.spark_partition_id()).checkpoint()


def bounded_chunks(df: DataFrame, order: Sequence[str | Column], max_rows: int | None = None) -> DataFrame:
    """:func:`even_chunks` of at most about ``max_rows`` rows, and at least one
    for each shuffle partition of the session."""
    limit = max_rows_per_task(df, max_rows)
    chunks = -(-df.count() // limit) if limit > 0 else 0
    return even_chunks(df, order, max(chunks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def sequence_windows(df: DataFrame, key: str, order: Sequence[str], halo: int,
                     compute: Callable[[DataFrame, WindowSpec], DataFrame],
                     max_rows: int | None = None) -> DataFrame:
    """Runs ``compute(frame, w)`` with ``w`` an ordered window over ``key``.

    ``df`` must have non-null ``key`` values, and ``order`` must be a total
    order within a key (end it with a unique id). ``compute`` may use window
    functions over ``w`` that look back at most ``halo`` rows, at least one (for
    example ``lag(c, k)`` with ``k <= halo`` or frames starting at ``-halo``).
    The result keeps one row per input row, with the columns ``compute`` added
    and :data:`POSITION`, the row's 0-based place in its key's order.
    """
    def whole(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(key).orderBy(*order)
        return compute(rows, w).withColumn(POSITION, F.row_number().over(w) - 1)

    limit = max_rows_per_task(df, max_rows)
    if limit <= 0:
        return whole(df)
    busy = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > limit)
    keys, n_rows = busy.agg(F.count("*"), F.sum("_n")).first()
    if not keys:
        return whole(df)
    busy = busy.select(key)
    if keys <= BROADCAST_KEYS:
        busy = F.broadcast(busy)
    rows = even_chunks(df.join(busy, key, "left_semi"), [key, *order], -(-n_rows // limit))
    return whole(df.join(busy, key, "left_anti")).unionByName(_chunk_windows(rows, key, order, halo, compute))


def _chunk_windows(rows: DataFrame, key: str, order: Sequence[str], halo: int,
                   compute: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
    """:func:`sequence_windows` of rows that :func:`even_chunks` has cut."""
    starts = (rows.groupBy(key, CHUNK).agg(F.count("*").alias("_c"))
              .withColumn(_START, _before("_c", Window.partitionBy(key).orderBy(CHUNK))).drop("_c"))

    # The last `halo` rows of every chunk, numbered within the place.
    newest_first = Window.partitionBy(key, CHUNK).orderBy(*[F.col(c).desc() for c in order])
    tails = rows.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") <= halo).drop("_r")
    tails = tails.withColumn("_tq", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    # Each chunk but a place's first needs those up to the end of the chunk before it.
    ends = tails.groupBy(key, CHUNK).agg(F.max("_tq").alias("_end"))
    ends = (ends.withColumn("_needed", F.lag("_end").over(Window.partitionBy(key).orderBy(CHUNK)))
            .where(F.col("_needed").isNotNull()).select(key, F.col(CHUNK).alias("_target"), "_needed"))
    copies = (tails.withColumn("_needed", F.explode(F.sequence(F.col("_tq"), F.col("_tq") + halo - 1)))
              .join(ends, [key, "_needed"])
              .withColumn(CHUNK, F.col("_target")).drop("_tq", "_needed", "_target"))

    frame = rows.withColumn(_HALO, F.lit(False)).unionByName(copies.withColumn(_HALO, F.lit(True)))
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    out = compute(frame.join(starts, [key, CHUNK]), w).withColumn(_RN, F.row_number().over(w))
    position = F.col(_START) + F.col(_RN) - 1 - F.least(F.lit(halo), F.col(_START))
    return out.where(~F.col(_HALO)).withColumn(POSITION, position).drop(CHUNK, _START, _HALO, _RN)


def with_row_position(df: DataFrame, *order: str | Column, name: str = "pos") -> DataFrame:
    """Adds the 1-based position of each row in ``order``, which should leave no
    ties between rows that differ.

    The rows are cut into equally full stretches of the order. A position is the
    number of rows in earlier stretches plus the place within its own, so no
    task sees more than one stretch, whatever the groups in the order. ``df``
    is evaluated twice, once for a sample: pass stored rows if it is costly."""
    rows = even_chunks(df, order)
    offsets = (rows.groupBy(CHUNK).agg(F.count("*").alias("_c"))  # one row per stretch
               .withColumn("_offset", _before("_c", Window.orderBy(CHUNK))).drop("_c"))
    within = F.row_number().over(Window.partitionBy(CHUNK).orderBy(*order))
    return (rows.withColumn(name, within).join(F.broadcast(offsets), CHUNK)
            .withColumn(name, (F.col("_offset") + F.col(name)).cast("bigint")).drop(CHUNK, "_offset"))
