"""Quality rules: simple counts, and a comparison with trusted text.

Words and word pairs are hashed into buckets. How often each bucket occurs in
trusted documents and in all documents gives two multinomials; a document's
score is the mean logarithm of their ratio over its own words and pairs. Text
that trusted sources would hardly write scores low whatever its length. How low
is too low is read off trusted documents that the first multinomial left out.
"""

from __future__ import annotations

import math
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.text import let, words

# Buckets for each byte of the square root of the text's size.
BUCKETS_PER_ROOT = 16
# Log ratios are kept in steps of 1/500, so that sums are exact and any ratio fits two bytes.
STEPS = 500
# Buckets whose ratios one task puts in order.
STRETCH = 8192
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# One trusted document in so many is left out of the counts and shows how unseen trusted text scores.
LEFT_OUT = 5
# Share of unseen trusted text that may score too low.
TRUSTED_LOSS = 0.01
# Up to this many ids of trusted documents are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _joined(left: Column, right: Column, n_left: int) -> Column:
    """A hash for each element of ``left``, which covers ``n_left`` words, with its partner in ``right``."""
    rows = F.arrays_zip(left.alias("a"), right.alias("b"))
    return F.transform(rows, lambda r: r["a"].bitwiseXOR(F.shiftleft(r["b"], n_left)))


def pair_hashes(hashes: Column) -> Column:
    """A hash for each two neighbouring words; ``hashes`` is not empty."""
    n = F.size(hashes) - 1
    return _joined(F.slice(hashes, 1, n), F.slice(hashes, 2, n), 1)


def repeated_words(hashes: Column, pairs: Column) -> Column:
    """Words that lie in a window of five that occurs more than once in the
    text, counted from the hashes of its words and pairs.

    Only texts that repeat four words in a row are looked at further; there
    equal windows meet by sorting."""
    n = F.size(hashes)
    fours = _joined(F.slice(pairs, 1, n - 3), F.slice(pairs, 3, n - 3), 2)

    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(
            F.filter(windows, lambda w, i: (F.get(windows, i - 1)["h"] == w["h"]) | (F.get(windows, i + 1)["h"] == w["h"])),
            lambda w: w["i"]))
        return let(at, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.get(p, i + 1) - x)), F.lit(0),
            lambda total, k: total + k))

    def count(four: Column) -> Column:
        fives = _joined(F.slice(four, 1, n - 4), F.slice(hashes, 5, n - 4), 4)
        numbered = F.sort_array(F.transform(fives, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(four)) < F.size(four), let(numbered, covered)).otherwise(0)

    return F.when(n > REPEAT_WINDOW, let(fours, count)).otherwise(0)


def base_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in ``row``, their ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, and the hashes of words and pairs in
    ``hashes, pairs``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(whole, text.alias("text"), words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S"))
    hashed = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    paired = hashed.withColumn("pairs", F.when(F.col("n_words") > 1, pair_hashes(F.col("hashes"))))
    return paired.withColumn("n_repeat_words", repeated_words(F.col("hashes"), F.col("pairs")).cast("long"))


def bucket_count(texts: DataFrame, text_col: str) -> int:
    """How many buckets the words and pairs of ``texts`` get.

    Vocabularies grow about with the square root of the text, and so do the
    buckets: 25,000 for 2.5 MB, 160 million for 100 TB."""
    size = texts.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0]
    return 1 + BUCKETS_PER_ROOT * math.isqrt(size or 0)


def grams(texts: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """The bucket of every word and of every two neighbouring words in ``texts``, with the text's ``good``."""
    hashed = texts.select("good", F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("h")).where(F.size("h") > 0)
    rows = hashed.select("good", F.inline(F.arrays_zip("h", F.slice("h", 2, F.size("h")))).alias("a", "b"))
    each = rows.select("good", F.explode(F.array("a", F.col("a").bitwiseXOR(F.shiftleft("b", 1)))).alias("gram"))
    return each.where("gram is not null").select(F.pmod("gram", F.lit(buckets)).alias("bucket"), "good")


def left_out(id_col: str) -> Column:
    """Whether a document, if trusted, stays out of the counts of trusted text."""
    return F.pmod(F.xxhash64(id_col), F.lit(LEFT_OUT)) == 0


def trusted_ids(trusted: DataFrame, id_col: str) -> DataFrame:
    """The ids that ``trusted`` lists, once each. Texts stay where they are read while the list is short enough."""
    ids = trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return F.broadcast(ids) if trusted.count() <= BROADCAST_IDS else ids


class Likeness(NamedTuple):
    """How much more often trusted text uses each bucket than all text does.

    A bucket's log ratio is its element of the session variable ``ratios`` over
    ``STEPS``, plus ``shift``."""

    buckets: int
    ratios: str
    shift: float


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Likeness | None:
    """For each bucket, the log of its share in the trusted documents that are
    not :func:`left_out` over its share in all documents; None if those trusted
    documents have no words.

    Every document is counted. Tasks get two bytes for each bucket, 320 MB for
    100 TB of text."""
    texts = docs.select(id_col, text_col)
    spark, buckets = docs.sparkSession, bucket_count(texts, text_col)
    ids = trusted_ids(trusted, id_col).withColumn("good", F.lit(1))
    good = F.when(F.col("good").isNull() | left_out(id_col), 0).otherwise(1)
    told = texts.join(ids, id_col, "left").select(text_col, good.alias("good"))
    once = spark.range(buckets).select(F.col("id").alias("bucket"), F.lit(1).alias("good"))
    counts = (grams(told, text_col, buckets).unionAll(once)
              .groupBy("bucket").agg(F.count("*").alias("all"), F.sum("good").alias("good")))
    ratio = F.round(STEPS * (F.log("good") - F.log("all"))).cast("short")
    stretches = (counts.groupBy(F.floor(F.col("bucket") / STRETCH).alias("stretch"))
                 .agg(F.sort_array(F.collect_list(F.struct("bucket", ratio.alias("ratio"))))["ratio"].alias("ratios"),
                      F.sum("all").alias("all"), F.sum("good").alias("good")).checkpoint())
    total = stretches.agg(F.sum("all").alias("all"), F.sum("good").alias("good")).first()
    if total["good"] == buckets:
        return None
    # A session variable reaches the tasks as it is, without a detour through Python.
    name = f"ratios_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} ARRAY<SMALLINT>")
    spark.sql(f"SET VARIABLE {name} = (SELECT flatten(sort_array(collect_list(struct(stretch, ratios))).ratios)"
              " FROM {stretches})", stretches=stretches)
    return Likeness(buckets, name, math.log(total["all"] / total["good"]))


def scored(docs: DataFrame, likeness: Likeness | None, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``row``, with its counts, ``base_failed`` and ``score``."""
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n)
    score = F.lit(0.0)
    if likeness is not None:
        ratios = F.expr(likeness.ratios)

        def total(hashes: Column) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda sum_, x: sum_ + F.get(
                ratios, F.pmod(x, F.lit(likeness.buckets)).cast("int")))

        pairs = F.when(n > 1, total(F.col("pairs"))).otherwise(0)
        score = F.when(n > 0, (total(F.col("hashes")) + pairs) / (STEPS * (2 * n - 1)) + likeness.shift).otherwise(0.0)
    return base_counts(docs, text_col).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), score.alias("score"))


def least_score(docs: DataFrame, trusted: DataFrame, likeness: Likeness | None, id_col: str = "doc_id",
                text_col: str = "text") -> float:
    """The score that all but ``TRUSTED_LOSS`` of the trusted documents reach
    that are :func:`left_out` and pass the base rules; minus infinity if there
    are none. Scores are rounded, so that few different ones are counted."""
    unseen = docs.select(id_col, text_col).where(left_out(id_col)).join(trusted_ids(trusted, id_col), id_col, "left_semi")
    # Failed ones count as null: a filter would be pushed below the counts and compute them again.
    passed = F.when(~F.col("base_failed"), F.round("score", 3))
    least = scored(unseen, likeness, text_col).agg(F.percentile(passed, TRUSTED_LOSS)).first()[0]
    return -math.inf if least is None else least


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``row``, with its counts, ``base_failed``,
    ``score`` and ``kept``.

    A text fails the base rules with fewer than ten words or with more than a
    fifth of its words in repeated windows. The others are kept if their mean
    log ratio is at least :func:`least_score`. Null and empty texts have no
    words, fail, and score 0. Without trusted documents, or with so few that none
    is left out of the counts, the base rules alone decide. ``trusted`` lists ids
    in a column ``id_col``.
    """
    likeness = log_ratios(docs, trusted, id_col, text_col)
    least = least_score(docs, trusted, likeness, id_col, text_col)
    rows = scored(docs, likeness, text_col).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))
    if likeness is not None:
        # The plan holds the value by now.
        docs.sparkSession.sql(f"DROP TEMPORARY VARIABLE {likeness.ratios}")
    return rows


def drop_poor(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps."""
    # A filter would be pushed below the counts and compute them again for each of its terms.
    kept = F.when(F.col("kept"), F.array("row"))
    return judge(docs, trusted, id_col, text_col).select(F.explode(kept).alias("row")).select("row.*")
