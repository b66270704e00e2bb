"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on everything that the stage before it kept. All but
the last return the columns of the documents table. `run` writes each stage's result as Parquet into the
session's shared checkpoint folder and reads it back, so a lost executor costs one stage's tasks at most.

In all stages, a null text counts as empty, rows that are equal in all columns are handled one by one unless a stage says otherwise, an
empty table gives an empty table, and columns beyond those of the documents table may have any name and stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.config import ensure_checkpoint_dir
from clinicflow.llm import mixing, near_copies, packing, passages, quality
from clinicflow.llm.queries import read_documents, tokenizer
from clinicflow.operators.materialize import materialize


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Show `stage` all further columns under neutral names, as it may use their names for columns of its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        neutral = [c if c in DOCUMENT else f"further_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), data_dir).toDF(*docs.columns)

    return run


@keeps_columns
def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail as a whole."""
    return quality.clean_documents(docs)


def named(docs: DataFrame) -> DataFrame:
    """`docs` with `row`, a hash that names a row, as ids may be null or repeat; only rows equal in all columns share it."""
    return docs.withColumn("row", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; a null id counts as the largest."""
    rows = named(docs)
    groups = near_copies.near_copy_groups(rows.select(F.col("row").alias("doc_id"), "text"), percent=75)
    members = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count("*").alias("n")).join(
        rows.select("row", "doc_id").distinct(), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    marked = members.join(first.select("first.row", F.lit(True).alias("stays")), "row", "left")  # by row: a group may be large
    copies = materialize(marked.where("stays is null or n > 1").select("row", F.col("stays").isNotNull().alias("stays")))
    once = rows.join(copies.where("stays"), "row").dropDuplicates(["row"])  # first documents that equal rows repeat
    return rows.join(copies, "row", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


@keeps_columns
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 50-word passages that an earlier document has, and documents of which nothing is left."""
    cut = passages.remove_repeated_passages(docs, width=50)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the mix."""
    rows = named(docs)
    mixed = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "text", "source"), weights=(5, 2, 1), share=1.5, most=2.0)
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("row")).agg(F.sum("copies").alias("copies"))
    turn = F.row_number().over(Window.partitionBy("row").orderBy("row"))  # the first of equal rows stands for all of them
    return rows.join(copies, "row").withColumn("turn", turn).where("turn = 1").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `data_dir`; returns the packed pieces."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
