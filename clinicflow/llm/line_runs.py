"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents come in batches. A new batch is merge-anti-joined with the runs of the batches before it: lines that
are known from enough documents need no further record. What is left is added as a run of its own, sorted and
bucketed by hash. Whenever a level has `fan_in` runs, they are merged into one run of the next level, so a batch meets few
runs and no line is rewritten more than a few times. Only the lines of the new batch are shuffled to meet the runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_ID = -(1 << 63)  # stands for a null doc_id, which counts as the smallest


class LineRuns:
    """Runs of (line, docs, keeper): a line's hash, the documents known to hold it so far, and the one that keeps it.

    The first batch that has a line keeps it; of that batch's documents, the one with the largest id.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, fan_in: int = 3):
        self.spark, self.folder, self.min_docs, self.fan_in = spark, folder, min_docs, fan_in
        self.levels: list[list[str]] = [[]]  # table names
        self.batches = 0

    def add(self, lines: DataFrame) -> None:
        """Record the lines of a new batch, given as `line` and `doc`; repeats within a document change nothing."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        own = lines.groupBy("line").agg(  # first, so that a line of many documents is one row when it meets the runs
            F.count_distinct("doc").alias("new"), F.lit(0).cast("long").alias("old"),
            F.struct(F.lit(-self.batches).alias("turn"), F.max("doc").alias("doc")).alias("keeper"))
        for run in runs:
            own = own.join(run.where(F.col("docs") >= self.min_docs), "line", "left_anti")
        for run in runs:  # each row of a run counts all documents up to its batch
            own = own.join(run.withColumnRenamed("keeper", "first"), "line", "left").select(
                "line", "new", F.greatest("old", "docs").alias("old"), F.greatest("keeper", "first").alias("keeper"))
        self._write(0, own.select("line", (F.col("new") + F.col("old")).alias("docs"), "keeper"))
        self.batches += 1
        level = 0
        while len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            every = reduce(DataFrame.unionByName, map(self.spark.table, full)).repartition(self._buckets(), "line")
            self._write(level + 1, every.groupBy("line").agg(F.max("docs").alias("docs"), F.max("keeper").alias("keeper")))
            self._forget(full)
            level += 1

    def frequent(self) -> DataFrame:
        """Lines that at least `min_docs` documents hold; each has one such row, as it is not recorded again."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        return reduce(DataFrame.unionByName, runs).where(F.col("docs") >= self.min_docs)

    def close(self) -> None:
        """Take the runs out of the session's catalogue; their files stay in the folder."""
        for level in self.levels:
            self._forget(level)

    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, level: int, run: DataFrame) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self._buckets(), "line").write.format("parquet").bucketBy(self._buckets(), "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.levels += [[]] * (level == len(self.levels))
        self.levels[level].append(name)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """`line`, a 128-bit hash, for every line of `docs` (doc, row, text) with `min_length` code points or more.

    Blanks around a line and the case of A to Z don't count. `at` is the line's place in its text, from 0.
    """
    lines = docs.select("doc", "row", F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.length("line") >= min_length)
    plain = F.octet_length("line") == F.length("line")  # lower() would change É too, and translate() is slow
    lowered = F.when(plain, F.lower("line")).otherwise(F.translate("line", UPPER, LOWER))
    return lines.withColumn("line", F.unhex(F.md5(lowered)))


def without(lines: Column, places: Column) -> Column:
    """`lines` less those at the ascending `places`, put together from the stretches between them."""
    def stretches(x: Column) -> Column:
        ends = F.concat(x["places"], F.array(F.size(x["lines"])))
        return F.transform(F.array(F.struct(x["lines"].alias("lines"), ends.alias("ends"))), lambda y: F.flatten(F.transform(
            y["ends"], lambda end, i: F.slice(y["lines"], F.coalesce(F.get(y["ends"], i - 1) + 2, F.lit(1)),
                                              end - F.coalesce(F.get(y["ends"], i - 1) + 1, F.lit(0))))))[0]

    # A lambda's argument is computed once, however often it is used.
    return F.transform(F.array(F.struct(lines.alias("lines"), places.alias("places"))), stretches)[0]


def remove_frequent_lines(docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 4,
                          fan_in: int = 3) -> DataFrame:
    """`docs` (doc_id, text, ...) without lines that at least `min_docs` documents hold, save in the largest doc_id.

    Lines are compared without the blanks around them and without the case of A to Z; shorter ones than `min_length` code
    points always stay. Adds n_lines (before) and n_dropped; all other columns stay, and columns of these two
    names are replaced. A null or empty text is one empty line. Rows with the same doc_id count as one
    document, as do all rows without one, which come after all others. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}"
    named = docs.select(F.struct(*docs.columns).alias("given"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("row"))
    cuts = named.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    turn = sum(((F.col("doc") <= cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))  # largest ids first
    line_hashes(named, min_length).withColumn("batch", turn).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc long, row long, at int, line binary, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder, min_docs, fan_in)
    for batch in range(len(set(cuts)) + 1):
        runs.add(lines.where(F.col("batch") == batch))
    runs.frequent().select("line", "keeper.doc").write.parquet(f"{folder}/frequent")
    runs.close()
    frequent = spark.read.schema("line binary, doc long").parquet(f"{folder}/frequent").withColumnRenamed("doc", "keeper")
    dropped = lines.join(frequent, "line").where("doc != keeper").groupBy("doc", "row").agg(
        F.array_sort(F.collect_set("at")).alias("places"))  # a set, as equal rows have equal places

    places = F.coalesce("places", F.array().cast("array<int>"))
    split = split_lines(F.col("text"))
    out = named.join(dropped, ["doc", "row"], "left").select(
        "given", F.size(split).cast("long").alias("n_lines"), F.size(places).cast("long").alias("n_dropped"),
        F.when(F.size(places) == 0, F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(without(split, places), "\n")).alias("text"))
    keep = [F.col("text") if c == "text" else F.col("given")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*keep, "n_lines", "n_dropped")
