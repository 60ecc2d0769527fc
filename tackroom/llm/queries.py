"""One function per job over a folder of tables: (spark, tables_dir) -> DataFrame.

Each applies an operator with its usual parameters to its whole table and returns a row
per document, page or vector, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.llm import (
    bpe, decontaminate, licenses, line_dedup, packing, page_text, private_data, quality, reshard, simhash, vectors, whitening,
)
from tackroom.llm.labelled_pages import labelled_pages
from tackroom.llm.license_templates import NAMES
from tackroom.llm.text import sha256
from tackroom.sources.lake import table_path

MIN_SCORE = 0.3
SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 token ids."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds emails, IP addresses, card and phone numbers."""
    found = private_data.find_private_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in private_data.PATTERNS],
        sha256(private_data.listed(F.col("seeds"))).alias("base_sha256"),
        private_data.listed(F.concat("seeds", "found")).alias("spans"),
        F.size("found").cast("long").alias("n_by_context"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt from their present files to 40 shards with equal row counts."""
    docs = _table(spark, tables_dir, "documents")
    located = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row per file; its number is the shard that its rows are in now.
    files = [r["file"] for r in located.select("file").distinct().orderBy("file").collect()]
    numbers = spark.createDataFrame([(f, k) for k, f in enumerate(files)], "file string, old_shard int")
    dealt, listed = reshard.rewrite_shards(located.join(F.broadcast(numbers), "file").drop("file"), SHARDS, row="row")
    described = dealt.select(
        "doc_id",
        reshard.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "old_shard", "row",
    )
    return described.join(listed.select("old_shard", "row", "slot"), ["old_shard", "row"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier one holds."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.extract_text(_table(spark, tables_dir, "pages"), page_text.train(labelled_pages()))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model trained outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    scores = quality.score_quality(docs, quality.train(docs, _table(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id", (quality.fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a word-level BPE vocabulary and decoded again."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    there_and_back = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return there_and_back.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"),
    )


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 3 bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and the share of its words that do so."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"))
    names = F.filter("licenses.places", lambda p: p["template"].isin(list(NAMES)))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, licenses.label))), ",")
    return found.select("doc_id", "licenses.*", names.alias("names")).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        labels("names").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.col("n_covered") / F.nullif("n_words", F.lit(0)), F.lit(0.0)).alias("score"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its first 16 principal components, each scaled to variance 1."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    white = whitening.whiten(vectors, model).select("vec_id", "white.deviation", F.posexplode("white.coordinates").alias("place", "whitened"))
    return white.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
