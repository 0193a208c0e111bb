"""Token ids in files of length-delimited binary records, with an index of offsets.

A record is the length of its data (8 bytes), the masked checksum of those
8 bytes (4), the data, and the masked checksum of the data (4), all
little-endian.  The data are the ids of one document, 2 or 4 bytes each.
The index is a Parquet table with one row per record, so that a reader can
fetch records in any order.  Files are written in ascending order of doc_id,
and the number in a file's name tells its place.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slices, text_column
from ledgerloom.llm.tokens import word_encoder

INDEX = "doc_id long, file string, part int, position long, width int, n_tokens long, start_in_file long"


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that hold checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    """The record that holds these data."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframed(record: bytes) -> bytes:
    """The data of a record; an error if its length or a checksum is wrong."""
    length, of_length = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if (length != len(data) or of_length != masked_checksum(record[:8])
            or struct.unpack("<I", record[-4:])[0] != masked_checksum(data)):
        raise ValueError("damaged record")
    return data


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2) -> None:
    """Write the ids of every text, followed by ``end_id``, below ``folder``.

    ``tokenizer`` is a definition whose words don't hold white space;
    ``width`` is 2 if all ids are under 65,536, else 4.  A null or empty text
    gives a record with the end id alone.  Documents without a doc_id come
    first, equal ids in order of their texts.  A task that runs again writes a
    new file; the index names only files of tasks that succeeded.  ``folder``
    must be one that all executors reach.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), word_encoder(tokenizer, keeps_spaces=False)
        store, path = fs.FileSystem.from_uri(f"{folder}/records")
        store.create_dir(path, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.records"
        position = start = 0
        with store.open_output_stream(f"{path}/{name}") as file:
            for batch in slices(batches):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch).to_pylist()):
                    ids = np.frombuffer(encoder.ids(text) + struct.pack("<I", end_id), "<u4")
                    if width < 4 and ids.max() >> 8 * width:
                        raise ValueError(f"an id needs more than {width} bytes")
                    record = framed(ids.astype(f"<u{width}").tobytes())
                    file.write(record)
                    rows.append((doc_id, name, task.partitionId(), position, width, len(ids), start))
                    position, start = position + len(record), start + len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["doc_id", "file", "part", "position", "width", "n_tokens", "start_in_file"])

    texts = docs.select(docs["doc_id"].cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, with the ids of all documents before it (``start``)."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def read_token_records(records: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that rows of the index name: doc_id, start, n_tokens, ids (4 bytes each).

    Rows may be any selection, in any order; each task reads its own.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/records")
        name, file = None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows, found = batch.slice(begin, 500), []
                for row in rows.to_pylist():
                    if row["file"] != name:
                        name = row["file"]
                        file = store.open_input_file(f"{path}/{name}")
                    record = file.read_at(row["n_tokens"] * row["width"] + 16, row["position"])
                    found.append(np.frombuffer(unframed(record), f"<u{row['width']}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(kept) for kept in ("doc_id", "start", "n_tokens")), pa.array(found, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return records.select("doc_id", "start", "n_tokens", "file", "position", "width").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
