"""Upload life cycle: maker-checker transitions, approval, promotion, deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.joins import lookup_join

# Allowed status changes of an upload batch (from, to).
TRANSITIONS = (
    ("DRAFT", "PENDING"),
    ("PENDING", "APPROVED"),
    ("PENDING", "REJECTED"),
    ("REJECTED", "PENDING"),
    ("APPROVED", "PROCESSED"),
)


#: Statuses that a user may set who may submit uploads, and those for users who may review them.
SUBMITTED, REVIEWED = ("PENDING",), ("APPROVED", "REJECTED", "PROCESSED")


def user_rights(groups: DataFrame) -> DataFrame:
    """What each user may do by any of their active groups: user_id, may_submit, may_review.  Users without groups have no row."""
    return (groups.where("is_active").groupBy("user_id")
            .agg(F.coalesce(F.bool_or("can_make"), F.lit(False)).alias("may_submit"),
                 F.coalesce(F.bool_or("can_check"), F.lit(False)).alias("may_review")))


def _with_right(rows: DataFrame, user: str, rights: DataFrame, right: str) -> DataFrame:
    """``rows`` with the column ``right`` of the user in the column ``user``; false for unknown ones."""
    known = rights.select(F.col("user_id").alias("_user"), F.col(right).alias("_right"))
    return (lookup_join(rows, known, [(user, "_user")]).withColumn(right, F.coalesce("_right", F.lit(False)))
            .drop("_user", "_right"))


def four_eyes_breaches(batches: DataFrame, groups: DataFrame) -> DataFrame:
    """Uploads whose recorded review breaks the four-eyes rule: upload_batch_id, breach, user_id.

    MAKER_NOT_ALLOWED and CHECKER_NOT_ALLOWED: the user lacks the right;
    CHECKER_MISSING: reviewed by nobody; SELF_APPROVED: approved by its maker.
    An upload can have several breaches.
    """
    rights = user_rights(groups)
    known = _with_right(_with_right(batches, "maker_id", rights, "may_submit"), "checker_id", rights, "may_review")
    reviewed = F.col("status").isin(*REVIEWED)
    breaches = {
        "MAKER_NOT_ALLOWED": ((reviewed | F.col("status").isin(*SUBMITTED)) & ~F.col("may_submit"), F.col("maker_id")),
        "CHECKER_MISSING": (reviewed & F.col("checker_id").isNull(), F.lit(None).cast("string")),
        "CHECKER_NOT_ALLOWED": (reviewed & F.col("checker_id").isNotNull() & ~F.col("may_review"), F.col("checker_id")),
        "SELF_APPROVED": (F.col("status").isin("APPROVED", "PROCESSED") & (F.col("checker_id") == F.col("maker_id")), F.col("maker_id"))}
    found = F.array_compact(F.array(*(F.when(broken, F.struct(F.lit(name).alias("breach"), user.alias("user_id")))
                                      for name, (broken, user) in breaches.items())))
    return known.withColumn("found", found).select("upload_batch_id", F.explode("found").alias("one")).select("upload_batch_id", "one.*")


def apply_transitions(spark: SparkSession, batches: DataFrame, requests: DataFrame, groups: DataFrame | None = None,
                      makers: DataFrame | None = None, order_by: tuple[str, ...] = ("target_status", "actor")) -> DataFrame:
    """Apply requested status changes in order, each to the status that the one before it left.

    ``requests``: (upload_batch_id, target_status, actor) and the columns of
    ``order_by``.  Returns every request with from_status, accepted, the reason of a
    refusal, and step (its place among the requests for its upload).  So of an approval and a
    rejection of one upload, the first is accepted and the second refused.

    Nobody who made an upload may approve it: neither the maker in ``batches`` nor
    any in ``makers`` (upload_batch_id, maker_id), who made some of its rows.  With
    ``groups``, actors also need the right to submit or to review.
    """
    made = batches.select("upload_batch_id", "maker_id")
    made = (made if makers is None else made.unionByName(makers.select("upload_batch_id", "maker_id"))).where("maker_id is not null").distinct()
    own = made.select(F.col("upload_batch_id").alias("_made"), F.col("maker_id").alias("_by"))
    asked = lookup_join(requests, own, [("upload_batch_id", "_made"), ("actor", "_by")])
    if groups is None:
        asked = asked.withColumns({"may_submit": F.lit(True), "may_review": F.lit(True)})
    else:
        rights = user_rights(groups)
        asked = _with_right(_with_right(asked, "actor", rights, "may_submit"), "actor", rights, "may_review")
    allowed = F.when(F.col("target_status").isin(*SUBMITTED), F.col("may_submit")).otherwise(F.col("may_review"))
    one = F.struct(F.struct(*order_by).alias("at"), F.col("target_status").alias("to_status"), "actor", F.col("_by").isNotNull().alias("own"), allowed.alias("allowed"))
    listed = asked.groupBy("upload_batch_id").agg(F.sort_array(F.collect_list(one)).alias("requests"))  # an upload has a few requests
    current = batches.select(F.col("upload_batch_id").alias("_known"), F.col("status").alias("status"))
    listed = lookup_join(listed, current, [("upload_batch_id", "_known")])

    changes = F.array(*(F.lit(f"{before} -> {after}") for before, after in TRANSITIONS))
    nothing = F.array().cast("array<struct<from_status:string,to_status:string,actor:string,accepted:boolean,reason:string>>")

    def answer(state, request):
        change = F.concat(F.coalesce(state["status"], F.lit("none")), F.lit(" -> "), F.coalesce(request["to_status"], F.lit("none")))
        reason = (F.when(F.col("_known").isNull(), F.lit("unknown upload batch"))
                  .when(~F.array_contains(changes, change), F.concat(F.lit("invalid transition "), change))
                  .when((request["to_status"] == "APPROVED") & request["own"], F.lit("maker cannot approve their own upload"))
                  .when(~request["allowed"], F.lit("actor lacks the right to do this")))
        given = F.struct(state["status"].alias("from_status"), request["to_status"].alias("to_status"), request["actor"].alias("actor"),
                         reason.isNull().alias("accepted"), reason.alias("reason"))
        return F.struct(F.when(reason.isNull(), request["to_status"]).otherwise(state["status"]).alias("status"),
                        F.concat(state["answers"], F.array(given)).alias("answers"))

    answers = F.aggregate("requests", F.struct(F.col("status").alias("status"), nothing.alias("answers")), answer, lambda state: state["answers"])
    return (listed.withColumn("answers", answers).select("upload_batch_id", F.posexplode("answers").alias("place", "one"))
            .select("upload_batch_id", "one.*", (F.col("place") + 1).alias("step")))


def approve_rows(rows: DataFrame, approvals: DataFrame) -> DataFrame:
    """All rows; those of approved uploads become APPROVED, with their checker stamped.

    ``approvals`` has one row per approved upload: upload_batch_id, approved_by.
    """
    given = F.col("approved_by").isNotNull()
    return (rows.join(approvals, "upload_batch_id", "left")
            .withColumn("status", F.when(given, F.lit("APPROVED")).otherwise(F.col("status")))
            .withColumn("checker_id", F.coalesce("approved_by", "checker_id")).select(rows.columns))


def is_maker(user: str, batch_id: str, register: DataFrame, rows: DataFrame) -> bool:
    """Whether ``user`` made the upload or any of its rows, by the upload register or by the rows themselves."""
    made = (F.col("upload_batch_id") == batch_id) & (F.col("maker_id") == user)
    return not (register.where(made).isEmpty() and rows.where(made).isEmpty())


def deletable_batches(batches: DataFrame) -> DataFrame:
    """Upload batch ids in REJECTED or DRAFT status (may be removed)."""
    return batches.where(F.col("status").isin("REJECTED", "DRAFT")).select(
        F.col("upload_batch_id").alias("_del")).distinct()


def without_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows whose upload batch is not deletable (unknown batch ids stay)."""
    return lookup_join(rows, deletable_batches(batches), [("upload_batch_id", "_del")], how="left_anti")


def approved_batches(batches: DataFrame, data_type: str) -> DataFrame:
    """Approved upload batch ids of one data type."""
    return batches.where((F.col("data_type") == data_type) & (F.col("status") == "APPROVED")).select(
        F.col("upload_batch_id").alias("_ok")).distinct()


def rows_of_batches(rows: DataFrame, batch_ids: DataFrame, key: str = "_ok") -> DataFrame:
    """Rows whose upload batch is among ``batch_ids``."""
    return lookup_join(rows, batch_ids, [("upload_batch_id", key)], how="left_semi")


def processing_date(variables: DataFrame, as_of) -> DataFrame:
    """The date engines run on: the active, non-blank ``processing_date`` variable, else ``as_of``.

    ``variables``: (key, value, data_type, is_active).  One row, one column.
    """
    text = F.when(F.trim("value").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.trim("value"))
    chosen = (variables.where((F.col("key") == "processing_date") & F.coalesce(F.col("is_active"), F.lit(False))
                              & text.isNotNull())
              .agg(F.max(F.try_to_date(text, "yyyy-MM-dd")).alias("_d")))
    return chosen.select(F.coalesce(F.col("_d"), F.lit(as_of).cast("date")).alias("processing_date"))
