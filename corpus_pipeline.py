"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables.  :func:`run` writes what a stage returns to the shared
folder and reads it again for the next, so that a lost executor costs at most
the stage that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import queries
from ledgerloom.session import workspace

STAGES = [
    ("quality rules", queries.keep_good_documents),
    ("toxicity", queries.drop_toxic_documents),
    ("near copies", queries.drop_near_copies),
    ("secrets", queries.hide_secrets),
    ("packing", queries.pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shared = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{number}")
        docs = spark.read.parquet(f"{shared}/{number}")
    return docs
