"""The corpus operators applied to the stored tables: functions of
``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (collocations, exact_dedup, hard_negatives, language_id, line_dedup, packing, piece_sampling,
                       quality, sharding, simhash, suffix_dedup, url_filter)
from tally.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in a uniform random order over 16 equally long shards,
    with the size and checksum of each text as it arrived there."""
    placed = sharding.move_into_shards(read(spark, tables_dir, "documents"), "doc_id", shards=16, seed=1)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_copies(read(spark, tables_dir, "documents"), shingle_words=3)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and which of them stays."""
    return exact_dedup.find_copies(read(spark, tables_dir, "documents"), hash_all=True)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality counts, score against the documents labelled as
    good, and verdict."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, good_documents(spark, tables_dir)).select("row.doc_id", "*").drop("row")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, placed in as few sequences of 2048 as possible."""
    pieces = packing.tokenized_pieces(read(spark, tables_dir, "documents"), tokenizer_file(WORD_VOCABULARY),
                                      with_ids=False)
    return packing.pack(pieces.checkpoint()).select("doc_id", "piece", "start", "length", "ids_crc32",
                                                    "sequence_id", "offset")


# Host, path and verdict of the address rules that the jobs apply.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule for its address or for its aliases."""
    pages = read(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.alias_links(pages))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled
    documents; ``held_out`` marks the third that shows how well it works."""
    docs = read(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    net = language_id.fit(docs.where("not held_out"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return language_id.identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages that earlier documents hold."""
    return suffix_dedup.find_repeats(read(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document into subword pieces."""
    return piece_sampling.sample_pieces(read(spark, tables_dir, "documents"), tokenizer_file(PIECE_VOCABULARY))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without lines that earlier documents hold."""
    left = line_dedup.find_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def confusable_neighbours(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding and each of its nearest rows of the same label.

    Components are compared in steps of 1/256. Rows with a component that is
    null or not finite take no part."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.where(value.isNotNull() & finite).select(
        F.col("vec_id").alias("id"), "label", F.transform(value, lambda x: F.floor(256 * x)).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, tables_dir, "documents"))
