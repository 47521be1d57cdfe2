"""Removal of lines that an earlier document already holds.

An index keeps the hashes of all lines seen so far in sorted runs. A new batch of
documents is merge-joined with the runs, which tells its known lines from new
ones, and becomes a run itself. When a level has :data:`MERGE_AT` runs, they are
merged into one of the next level, so a batch never meets more than a few runs
and each hash is rewritten only a few times. Runs are bucketed by hash: the index
is never shuffled, whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.text import ascii_lower, let
from tally.sources.store import new_work_dir

MIN_CHARS = 10
WHITE = " \t\n\x0b\f\r"
BATCHES = 4
MERGE_AT = 2
# So many of the most frequent lines are broadcast to their documents; the
# others meet theirs by a shuffle, where no line can then fill a task.
LARGEST_GROUPS = 1000
# Two independent 64-bit hashes stand for a line.
KEY = ["hash", "check"]
_LINES = "id long, doc long, pos int, hash long, check long, batch int"
_RUN = "hash long, check long, first_id long, last_id long, n long, known boolean"
LAST_ID = (1 << 63) - 1


class LineIndex:
    """Levelled sorted runs of line hashes, stored as tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None, merge_at: int = MERGE_AT):
        self._spark, self._folder, self._merge_at = spark, folder, merge_at
        self._name = "lines_" + folder.rsplit("-", 1)[-1]
        # As many buckets as shuffle partitions: a batch then meets the runs without moving again.
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, run: DataFrame) -> str:
        name = f"{self._name}_{self._written}"
        self._written += 1
        (run.write.format("parquet").bucketBy(self._buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self._folder}/{name}").saveAsTable(name))
        return name

    def _merge_levels(self) -> None:
        for level, runs in enumerate(self._levels):
            if len(runs) >= self._merge_at:
                merged = self._write(reduce(DataFrame.unionByName, [self._new_lines(r) for r in runs]))
                for run in runs:
                    self._spark.sql(f"DROP TABLE {run}")  # forgets the table; its files stay for who reads them
                if level + 1 == len(self._levels):
                    self._levels.append([])
                self._levels[level] = []
                self._levels[level + 1].append(merged)

    def _new_lines(self, run: str) -> DataFrame:
        return self._spark.table(run).where("not known")

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch of ``lines`` (``hash, check, id``) as a run.

        Returns the run, one row per line: the least and greatest ``id`` that
        hold it, how often it occurs (``n``), and whether an earlier batch has it
        (``known``)."""
        self._merge_levels()
        run = lines.groupBy(*KEY).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                      F.count("*").alias("n"))
        runs = [name for level in self._levels for name in level]
        for name in runs:
            seen = self._new_lines(name).select(*KEY, F.lit(True).alias(name))
            run = run.join(seen.hint("merge"), KEY, "left")
        known = F.coalesce(*[F.col(name) for name in runs], F.lit(False))
        name = self._write(run.select(*KEY, "first_id", "last_id", "n", known.alias("known")))
        self._levels[0].append(name)
        return self._spark.read.schema(_RUN).parquet(f"{self._folder}/{name}")

    def close(self) -> None:
        """Takes the runs out of the catalog."""
        for name in (name for level in self._levels for name in level):
            self._spark.sql(f"DROP TABLE {name}")
        self._levels = [[]]


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id, doc, pos, hash, check`` of every line that is long enough; rows of one ``id`` and ``doc`` are copies."""
    each = docs.select("id", "doc", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("pos", "line"))
    each = each.withColumn("line", F.btrim("line", F.lit(WHITE))).where(F.length("line") >= min_chars)
    return each.select("id", "doc", "pos", F.xxhash64("line").alias("hash"),
                       F.xxhash64(F.lit(1), "line").alias("check"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``, joined: what lies between them is copied."""
    def between(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), between)), "\n")


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """What is left of every text without lines that a document with a smaller id holds.

    Lines end at a line feed and are equal if they match after white space at both
    ends is stripped and A-Z are lower-cased. Those shorter than ``min_chars``
    always stay. The document with the smallest id keeps a line as often as it has
    it. Returns one row per row of ``docs``: ``row`` (all its columns),
    ``n_lines``, ``n_dropped`` and ``kept_text``. A null text counts as one empty
    line. Ids are whole numbers; rows that share one are one document, and rows
    without one form the last. Documents go to the index in ``batches`` of
    ascending ids, whose number changes no result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.xxhash64(text).alias("doc"), text.alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(rows.select("id").approxQuantile("id", shares, 0.01))) if shares else []
    batch = sum([(F.col("id").cast("double") > cut).cast("int") for cut in cuts], F.lit(0))

    folder = new_work_dir(spark, "lines")
    _lines(rows, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(_LINES).parquet(f"{folder}/lines")
    index = LineIndex(spark, folder)
    runs = [index.add(lines.where(F.col("batch") == number)).withColumn("batch", F.lit(number))
            for number in range(len(cuts) + 1)]
    index.close()

    repeated = reduce(DataFrame.unionByName, runs).where("known or last_id > first_id").select(
        "batch", *KEY, "n", F.when(F.col("known"), F.lit(None)).otherwise(F.col("first_id")).alias("keeper"))
    largest = repeated.orderBy(F.desc("n"), "batch", *KEY).limit(LARGEST_GROUPS).withColumn("told", F.lit(True))
    told = lines.join(F.broadcast(largest.drop("n")), ["batch", *KEY], "left")
    others = (told.where("told is null").select(*lines.columns).join(repeated.drop("n"), ["batch", *KEY]))
    places = ["id", "doc", "pos", "keeper"]
    dropped = (told.where("told").select(*places).unionByName(others.select(*places))
               .where("keeper is null or id > keeper")
               .groupBy("id", "doc").agg(F.array_sort(F.collect_set("pos")).alias("dropped")))

    marked = rows.join(dropped, ["id", "doc"], "left")
    gone = F.coalesce(F.col("dropped"), F.array().cast("array<int>"))
    kept = F.when(F.size(gone) == 0, F.col("text")).otherwise(
        let(F.split("text", "\n"), lambda lines: let(gone, lambda dropped: _without(lines, dropped))))
    n_lines = F.octet_length("text") - F.octet_length(F.translate("text", "\n", "")) + 1
    return marked.select("row", n_lines.cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"),
                         kept.alias("kept_text"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each text as :func:`find_repeated_lines` leaves it; a null text becomes an empty one."""
    left = find_repeated_lines(docs, id_col, text_col)
    return left.select(*[F.col("kept_text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
                         for c in docs.columns])
