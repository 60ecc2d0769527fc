"""From raw documents to token ids, in five stages.

Low-quality documents go first, so the later stages have less to do. Then lines that an
earlier document holds, near copies of documents, and documents with benchmark text are
dropped, and what is left is encoded. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.llm import bpe, decontaminate, line_dedup, quality, simhash
from tackroom.llm.queries import MIN_SCORE, tokenizer_file
from tackroom.sources.lake import Scratch, table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels.parquet"))
    return quality.drop_low_quality(docs, quality.train(docs, labels), MIN_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one holds; n_chars follows the text."""
    kept = line_dedup.drop_repeated_lines(docs, counts=False)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids as little-endian unsigned 32-bit integers."""
    ids = bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))
    return ids.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`; the result of the last one."""
    scratch = Scratch(spark)
    docs, before = spark.read.parquet(table_path(tables_dir, "documents.parquet")), None
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if before:
            scratch.drop(before)
        before = name.replace(" ", "-")
    return docs
