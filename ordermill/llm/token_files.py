"""Token ids in Arrow files of equal-length sequences, for training jobs that read at random.

Documents are laid end to end in id order.  Each task writes one contiguous
range of them as an Arrow IPC file whose batches hold fixed-size lists: ``ids``
and ``mask`` (false on the padding after the file's last document).  Lists of
one length lie back to back in a file, so any sequence, or any document's
slice, is a view into a memory-mapped file.  The returned index says where
each document lies.  It is written only when its file is complete, and names
that file, so a file left behind by a lost task is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.tokenizer import load_tokenizer
from ordermill.session import fresh_folder, materialize, shuffle_partitions

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256


def _uri(df: DataFrame, folder: str) -> str:
    """The folder with its file system's name, as every machine of the cluster sees it."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = files.makeQualified(path).toString()
    return "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri


class _SequenceFile:
    """Cuts a stream of ids into equal sequences and writes them batch by batch."""

    def __init__(self, uri: str, length: int, id_type: pa.DataType):
        self.files, path = fs.FileSystem.from_uri(uri)
        self.files.create_dir(path.rpartition("/")[0], recursive=True)
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.files.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.length * BATCH_SEQUENCES)

    def _write(self, step: int) -> None:
        """Write whole batches of ``step`` ids; the rest waits."""
        flat = np.concatenate(self.waiting)
        whole = len(flat) // step * step
        for i in range(0, whole, step):
            self._batch(flat[i : i + step], step)
        self.waiting, self.size = [flat[whole:]], len(flat) - whole

    def _batch(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.id_type.to_pandas_dtype())
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(padded), pa.array(np.arange(size) < len(ids)))]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            rest = np.concatenate(self.waiting)
            self._batch(rest, -(-len(rest) // self.length) * self.length)
        self.writer.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Write all texts and return the index: id, ``file``, ``position`` in it, ``start`` in the corpus, ``n_tokens``.

    Every document ends with ``end_id``; a null text is only that.  Documents
    with equal ids lie next to each other, null ids first.  Ids take two bytes
    when the vocabulary allows it.
    """
    spark = docs.sparkSession
    folder = _uri(docs, folder or fresh_folder(spark, "tokens"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_tokenizer(tokenizer)
        largest = max(end_id, (model.model.get_piece_size() if model.pieces else model.model.get_vocab_size()) - 1)
        small = largest < 1 << 16
        file, name, position = None, "", 0
        for batch in batches:
            if not len(batch):
                continue
            if file is None:
                name = f"{folder}/{uuid.uuid4().hex}.arrow"
                file = _SequenceFile(name, length, pa.uint16() if small else pa.uint32())
            counts = []
            for ids in model.encode(batch["text"].fillna("").tolist()):
                file.add(np.append(ids, end_id).astype(np.uint16 if small else np.uint32))
                counts.append(len(ids) + 1)
            sizes = np.array(counts, np.int64)
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "file": name, "position": position + np.cumsum(sizes) - sizes, "n_tokens": sizes})
            position += int(sizes.sum())
        if file is not None:
            file.close()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = (
        rows.repartitionByRange(shuffle_partitions(spark), "id")
        .sortWithinPartitions("id")
        .withColumn("part", F.spark_partition_id())
    )
    id_type = rows.schema["id"].dataType.simpleString()
    index = materialize(
        ordered.mapInPandas(write, f"id {id_type}, part int, file string, position long, n_tokens long"), "token-index"
    )
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    # One row per written partition.
    return index.join(F.broadcast(offsets), "part").select(
        F.col("id").alias(id_col), "file", "position", (F.col("offset") + F.col("position")).alias("start"), "n_tokens"
    )


def read_token_files(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each indexed document's ids, read back from the files as little-endian 32-bit integers in ``ids``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, reader, source = None, None, None
        at, values, span = -1, None, 0
        for batch in batches:
            out = []
            for file, position, size in zip(batch["file"], batch["position"], batch["n_tokens"]):
                if file != name:
                    files, path = fs.FileSystem.from_uri(file)
                    source = pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)
                    name, reader, at = file, pa.ipc.open_file(source), -1
                    length = reader.schema.field("ids").type.list_size
                    span = BATCH_SEQUENCES * length
                pieces = []
                while size > 0:
                    if at != position // span:
                        at = position // span
                        values = reader.get_batch(at).column("ids").values.to_numpy()
                    piece = values[position % span : position % span + size]
                    pieces.append(piece.astype("<u4"))
                    position, size = position + len(piece), size - len(piece)
                out.append(b"".join(p.tobytes() for p in pieces))
            yield pd.DataFrame({"id": batch["id"], "start": batch["start"], "n_tokens": batch["n_tokens"], "ids": out})

    id_type = index.schema[id_col].dataType.simpleString()
    return (
        index.withColumnRenamed(id_col, "id")
        .select("id", "file", "position", "start", "n_tokens")
        .repartitionByRange(shuffle_partitions(index.sparkSession), "start")
        .sortWithinPartitions("start")
        .mapInPandas(read, f"id {id_type}, start long, n_tokens long, ids binary")
        .withColumnRenamed("id", id_col)
    )
