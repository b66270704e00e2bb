"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and covers every row and the whole text of its table.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import ensure_checkpoint_dir
from clinicflow.llm import (
    languages, line_runs, mixing, near_copies, neighbours, packing, passages, quality, ranks, sharding, spelling, suffix_arrays,
    token_files, vector_codes)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents on 24 equal shards, and show where a 25th shard would put them."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read_documents(spark, data_dir).select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(rows, sharding.regular_topology(24))
    placed = sharding.assign_shards(placed, sharding.regular_topology(25), column="grown_shard")
    return ranks.gapless_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix worth 150% of all words takes from each document, sources weighing 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it survives line-first cleaning."""
    return quality.judge_lines(read_documents(spark, data_dir), with_text=False)


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and describe each document as read back."""
    folder = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read_documents(spark, data_dir), folder, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(token_files.read_index(spark, folder), folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the 50-word passages that a document with a smaller id has."""
    cut = passages.remove_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"), width=50)
    kept = F.array_join(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))


def string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs twice in the corpus from all of its places."""
    return suffix_arrays.remove_repeated_strings(read_documents(spark, data_dir), width=400).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a similarity of 0.75 or more."""
    return near_copies.near_copy_groups(read_documents(spark, data_dir), percent=75)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vec_id among all other embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from the labels of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = languages.train(docs.where(~F.col("held_out")))
    return languages.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines of 20 or more characters that three documents share from all but the one with the largest id."""
    cut = line_runs.remove_frequent_lines(read_documents(spark, data_dir).select("doc_id", "text"), min_docs=3, min_length=20)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Frequent words of `docs`, each with the more frequent form that it is one edit away from."""
    return spelling.spelling_variants(docs, min_length=6, min_count=5, ratio=5)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, with the errors of each vector and each label, and a checksum of the codebooks."""
    codes = vector_codes.compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), parts=16, entries=64, rounds=2)
    numbers = ",".join(map(str, codes.codebooks.ravel().tolist()))
    of_label = codes.rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.rows.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
