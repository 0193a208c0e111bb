"""Jobs over raw uploads of mapping data (organisation reclass and static mappings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.joins import lookup_join
from ledgerloom.plans.versions import add_rows, make_current, new_version, read_current, read_or_empty
from ledgerloom.session import cut_lineage, dataset_folder
from ledgerloom.sources.mapping_upload import check_uploads, mapping_rows, read_uploads, unreadable_values
from ledgerloom.sources.tables import read_table

#: What is stored of each upload's last check or load.
_OUTCOME = ("upload_batch_id string, run_id string, committed_at timestamp, status string, "
            "violations array<struct<rule:string,column_name:string,value:string,violation_count:bigint,severity:string>>")


def _outcomes(uploads: DataFrame, violations: DataFrame, run_id: str) -> DataFrame:
    """Status of each upload: DRAFT with an error, else PENDING; with all its violations."""
    listed = violations.groupBy("upload_batch_id").agg(
        F.collect_list(F.struct("rule", "column_name", "value", "violation_count", "severity")).alias("violations"))
    bad = F.coalesce(F.exists("violations", lambda one: one["severity"] == "error"), F.lit(False))
    return (uploads.select("upload_batch_id").distinct().join(listed, "upload_batch_id", "left")
            .select("upload_batch_id", F.lit(run_id).alias("run_id"), F.when(bad, "DRAFT").otherwise("PENDING").alias("status"), "violations"))


def upload_outcomes(spark: SparkSession, folder: str, area: str = "mapping_rows") -> DataFrame:
    """Status and violations of every upload, as its last load (or check, for the area mapping_checks) left them."""
    outcomes = read_or_empty(spark, f"{dataset_folder(spark, folder, area)}/current", _OUTCOME)
    last = F.max_by(F.struct("status", "violations"), F.struct("committed_at", "run_id")).alias("last")
    return outcomes.groupBy("upload_batch_id").agg(last).select("upload_batch_id", "last.*")


def validate_mapping_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Check every mapping upload with the rules of its type; returns all violations and stores them with the upload."""
    uploads, lines = read_uploads(read_table(spark, folder, "upload_file"))
    violations = cut_lineage(check_uploads(uploads, lines, read_table(spark, folder, "dim_org_unit")))
    make_current(_outcomes(uploads, violations, new_version()), dataset_folder(spark, folder, "mapping_checks"))
    return violations


def load_mapping_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load mapping uploads, each whole or not at all, as reference rows that wait for approval.

    An upload with an error, an unreadable date or ratio, or a ratio outside 0 to 1
    stays DRAFT, and what is wrong is stored with it (see :func:`upload_outcomes`).
    Loading again replaces an upload's rows.
    """
    uploads, lines = read_uploads(read_table(spark, folder, "upload_file"))
    lines = cut_lineage(lines)
    found = check_uploads(uploads, lines, read_table(spark, folder, "dim_org_unit")).withColumn("severity", F.lit("error"))
    violations = cut_lineage(found.unionByName(unreadable_values(lines)))
    rejected = violations.select(F.col("upload_batch_id").alias("_rejected")).distinct()
    rows = mapping_rows(lookup_join(lines, rejected, [("upload_batch_id", "_rejected")], how="left_anti"))
    path, run_id = dataset_folder(spark, folder, "mapping_rows"), new_version()
    add_rows(rows.withColumn("run_id", F.lit(run_id)), path, [])
    make_current(_outcomes(uploads, violations, run_id), path)
    return read_current(spark, path, T.StructType(rows.schema.fields), ["upload_batch_id"]).select(rows.columns)
