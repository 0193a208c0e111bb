"""Incremental inbox ingest with Structured Streaming.

New files in an inbox folder are picked up by the file stream source, each
file exactly once: the source records every file it has handed out in the
checkpoint, so after a stop the query resumes with the files it has not
processed yet, and a file name seen before is not loaded again.  Files are
taken oldest first (modification time).  A micro-batch takes as many as hold
``max_bytes`` together, so that a long row of small files needs few of them.

Every micro-batch is parsed with the same code as the batch import
(:mod:`ledgerloom.sources.inbox`) and written in ``foreachBatch``: accepted
rows to the staging table, bad fields to the quarantine table, both
partitioned by file name with dynamic overwrite, so a micro-batch replayed
after a crash rewrites the same partitions instead of duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.allocation_job import write_partitions
from ledgerloom.sources import inbox

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def file_lines(files: DataFrame) -> DataFrame:
    """(path, content) rows of whole files -> (file_name, line_number, line)."""
    text = F.regexp_replace(F.decode("content", "UTF-8"), r"\r?\n$", "")
    named = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                         F.posexplode(F.split(text, r"\r?\n")))
    return named.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_number"),
                        F.col("col").alias("line"))


def ingest_batch(batch: DataFrame, fmt: inbox.FileFormat, staging_path: str, quarantine_path: str) -> None:
    """Parse one micro-batch of files and write its accepted rows and rejects."""
    lines = inbox.files_of_format(file_lines(batch), fmt)
    parsed = inbox.parse_lines(lines, fmt).persist()
    try:
        write_partitions(inbox.accepted(parsed, fmt), staging_path, ["file_name"])
        write_partitions(inbox.rejects(parsed), quarantine_path, ["file_name"])
    finally:
        parsed.unpersist()


def start_inbox_ingest(spark: SparkSession, inbox_folder: str, staging_path: str, quarantine_path: str,
                       checkpoint_path: str, fmt: inbox.FileFormat = inbox.INST_FIXED,
                       max_bytes: int = 512 << 20, available_now: bool = True):
    """Start the streaming ingest of ``inbox_folder``; returns the StreamingQuery.

    With ``available_now`` the query processes every file present and stops
    (a scheduled incremental run); otherwise it keeps watching the folder.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("maxBytesPerTrigger", max_bytes)
             .option("recursiveFileLookup", "true")
             # Files may arrive weeks late, and a name once loaded stays loaded; by
             # default both are forgotten after seven days.
             .option("maxFileAge", "36500d")
             .load(inbox_folder)
             .select("path", "content"))
    writer = (files.writeStream
              .foreachBatch(lambda df, _epoch: ingest_batch(df, fmt, staging_path, quarantine_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
