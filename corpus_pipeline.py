"""Raw documents to packed training sequences, in stages that each store their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import exact_dedup, packing, quality, simhash, suffix_dedup
from tally.llm.queries import WORD_VOCABULARY, good_documents, read, tokenizer_file
from tally.sources.store import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the base rules or read unlike those labelled as good."""
    return quality.drop_poor(docs, good_documents(spark, sf_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds out of the texts."""
    return suffix_dedup.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in ``ids``, with their places in training sequences."""
    path = new_work_dir(spark, "tokens")
    pieces = packing.tokenized_pieces(docs, tokenizer_file(WORD_VOCABULARY))
    # Stored with a key of their own, since documents may share an id.
    pieces.withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    # Places depend on lengths only, so the tokens stay out of the sorting.
    places = packing.pack(pieces.select("key", "length")).select("key", "sequence_id", "offset")
    return pieces.join(places, "key").drop("key")


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each reads what the one before wrote
    to the shared work folder, so a lost executor costs one stage at most."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
