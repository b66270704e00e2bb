"""Token ids in compressed files from which single documents can be read.

A file is a row of independent zstandard frames, one per document, followed by the seek table
of the public seekable format: a skippable frame that lists each frame's compressed and
original size and the low 32 bits of its XXH64 checksum. Any zstandard tool can
unpack such a file from start to end; a reader that wants some documents looks them up in
the table and unpacks only their frames. Beside the files lies an index in Parquet with one
row per document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.tokens import WordEncoder

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")  # frames, descriptor (bit 7: checksums), magic number
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that a path or URI names, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return pa.fs.FileSystem.from_uri(path) if ":/" in path else (pa.fs.LocalFileSystem(), path)


class FrameWriter:
    """Writes one file; `add` appends a frame, `close` the seek table."""

    def __init__(self, sink):
        self.sink, self.entries = sink, []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        frame = self.packer.compress(data)
        self.sink.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.sink.close()


class FrameReader:
    """Reads single frames of one file and checks them."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        frames, _, magic = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("the file does not end in a seek table")
        length = frames * ENTRY.itemsize
        self.entries = np.frombuffer(source.read_at(length, size - FOOTER.size - length), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def frame(self, number: int) -> bytes:
        entry = self.entries[number]
        packed = self.source.read_at(int(entry["packed"]), int(self.starts[number]))
        data = self.unpacker.decompress(packed, max_output_size=max(1, int(entry["size"])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {number} does not match its checksum")
        return data


INDEX = pa.schema([("doc_id", pa.int64()), ("file", pa.int32()), ("frame", pa.int64()),
                   ("start_in_file", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) and write their ids to new files in `folder`, in ascending doc_id order.

    Every document ends in `end_id`; a null text has that id alone. Rows with the same doc_id
    follow one another by text, null ids come first, and other columns are ignored. Ids take two bytes where
    the vocabulary allows, else four; the width is part of the file names. A task writes
    under a name of its own and renames at the end, so a repeated task replaces its file whole.
    """
    from tokenizers import Tokenizer
    width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    filesystem(folder)[0].create_dir(filesystem(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        task = TaskContext.get()
        number, words = task.partitionId(), WordEncoder(tokenizer_file)
        fs, root = filesystem(folder)
        name = f"{root}/{file_name(number, width)}"
        own = f"{name}.{task.taskAttemptId()}"
        writer, start, frame = FrameWriter(fs.open_output_stream(own)), 0, 0
        for batch in chain([first], batches):
            counts = []
            for data in words.ids(x.as_py() for x in batch.column(1)):
                ids = np.append(np.frombuffer(data, "<u4"), end_id)
                writer.add(ids.astype(f"<u{width}").tobytes())
                counts.append(len(ids))
            starts = start + np.cumsum([0, *counts], dtype=np.int64)
            n = len(counts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([number] * n, pa.int32()), pa.array(range(frame, frame + n), pa.int64()),
                pa.array(starts[:-1]), pa.array(counts, pa.int64())], schema=INDEX)
            start, frame = int(starts[-1]), frame + n
        writer.close()
        fs.move(own, name)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "doc_id long, file int, frame long, start_in_file long, n_tokens long")
     .withColumn("width", F.lit(width)).write.parquet(f"{folder}/index"))


def file_name(number: int, width: int) -> str:
    return f"tokens-{number:05d}.u{8 * width}.zst"


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, file, frame, width."""
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per file
    return index.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "file", "frame", "width")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The documents of `index` (any rows of read_index) with `ids`: unsigned 32-bit ids, little-endian, as binary."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        name, reader = None, None
        for batch in batches:
            number, frame, width = (batch.column(c).to_pylist() for c in ("file", "frame", "width"))
            for at in range(0, batch.num_rows, 500):
                ids = []
                for f, k, w in zip(number[at:at + 500], frame[at:at + 500], width[at:at + 500]):
                    if name != file_name(f, w):
                        name = file_name(f, w)
                        reader = FrameReader(fs.open_input_file(f"{root}/{name}"))
                    ids.append(np.frombuffer(reader.frame(k), f"<u{w}").astype("<u4").tobytes())
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])

    return index.mapInArrow(read, ", ".join(f"{n} {t}" for n, t in index.dtypes) + ", ids binary")
