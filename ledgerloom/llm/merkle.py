"""A manifest that proves what every document of a data set said.

Each document's fields are hashed to a leaf.  The leaves of a language, by
doc_id, are hashed in runs of eight, level by level, to the language's root, and
the languages' roots likewise to the root of the data set.  Whoever knows that
one root can check a document with the hashes beside its way up.

Only every third level is stored.  To get the hashes beside a leaf, the levels
between are worked out again from the stored nodes below the same stored
ancestor, 512 at most, and dropped once the hashes beside each are taken.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

#: Nodes that are hashed to one of the next level; levels from one stored level to the next.
RUN, STEPS = 8, 3
_BELOW = RUN ** STEPS  # nodes below one of the next stored level, at most
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """Where the nodes are stored, how many levels of them were for documents and for languages, and the root."""
    folder: str
    levels: int
    language_levels: int
    root: str | None


def _field(value: Column) -> Column:
    """A value that can't run into the next one: its length in bytes, a colon, and itself; a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _leaf(docs: DataFrame) -> Column:
    return F.sha2(F.concat(*(_field(docs[name]) for name in FIELDS)), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in their tree (from 0, by doc_id and digest) and the number of leaves there."""
    row = F.monotonically_increasing_id()  # of a row within its partition, in the lower 33 bits
    rows = cut_lineage(leaves.repartitionByRange("tree", "doc_id", "digest").sortWithinPartitions("tree", "doc_id", "digest")
                       .withColumn("part", F.spark_partition_id()).withColumn("row", row.bitwiseAND(F.lit((1 << 33) - 1))))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("begin"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")  # a row for each partition that holds a part of it
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", "begin", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"),
                         F.sum("held").over(tree).alias("nodes"))
    # Ranges part few trees, so there are hardly more such rows than partitions and trees.
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") - F.col("begin") + F.col("before")).drop(
        "part", "row", "begin", "before")


def _next_level(digests: Column, nodes: Column) -> Column:
    """Hash runs of a level; a level of a single node is the top and stays."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    hashed = F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(digests, k * RUN + 1, RUN), ""), 256))
    return F.when(nodes > 1, hashed).otherwise(digests)


def _subtrees(nodes: DataFrame, *kept: str) -> DataFrame:
    """A row for each node of the next stored level, with the levels below it (level0 to level3) and their nodes in the whole tree."""
    below = (nodes.groupBy("tree", "nodes", F.floor(F.col("place") / _BELOW).alias("above"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "digest", *kept))).alias("members")))
    below = below.withColumns({"level0": F.col("members.digest"), "nodes0": F.col("nodes")})
    for step in range(STEPS):
        below = below.withColumns({f"level{step + 1}": _next_level(F.col(f"level{step}"), F.col(f"nodes{step}")),
                                   f"nodes{step + 1}": F.ceil(F.col(f"nodes{step}") / RUN)})
    return below


def _store(nodes: DataFrame, folder: str) -> int:
    """Write every third level of all trees, from the leaves to their roots; returns how many were written."""
    nodes.write.parquet(f"{folder}/0")
    nodes = nodes.sparkSession.read.parquet(f"{folder}/0")
    most, levels = nodes.agg(F.max("nodes")).first()[0] or 0, 1
    while most > 1:
        above = _subtrees(nodes).select("tree", F.col("above").alias("place"), F.col(f"nodes{STEPS}").alias("nodes"),
                                        F.col(f"level{STEPS}")[0].alias("digest"))
        above.write.parquet(f"{folder}/{levels}")
        nodes = nodes.sparkSession.read.parquet(f"{folder}/{levels}")
        most, levels = -(-most // _BELOW), levels + 1
    return levels


def write_manifest(docs: DataFrame, folder: str) -> Manifest:
    """Hash all documents and store the nodes below ``folder``, a new one that all executors reach.

    Rows with equal ids are ordered by their digests, and those without an id
    come first; every row has a leaf.  A table without rows has no root (None).
    Columns other than the five of a document are ignored.
    """
    leaves = docs.select(_field(docs["lang"]).alias("tree"), docs["lang"].alias("lang"), docs["doc_id"].cast("long").alias("doc_id"), _leaf(docs).alias("digest"))
    leaves = _placed(cut_lineage(leaves))
    levels = _store(leaves, f"{folder}/documents")
    roots = docs.sparkSession.read.parquet(f"{folder}/documents/{levels - 1}")
    languages = docs.sparkSession.read.parquet(f"{folder}/documents/0").select("tree", "lang").distinct()
    order = Window.orderBy(F.asc_nulls_first("lang"))  # a row for each language
    languages = roots.select("tree", "digest").join(languages, "tree").select(
        F.lit("").alias("tree"), F.col("tree").alias("language"), (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("nodes"), "digest")
    language_levels = _store(languages, f"{folder}/languages")
    root = docs.sparkSession.read.parquet(f"{folder}/languages/{language_levels - 1}").first()
    return Manifest(folder, levels, language_levels, root.digest if root else None)


def _beside(step: int) -> Column:
    """What stands left and right of a member's ancestor in its run, ``step`` levels up."""
    level, at = F.col(f"level{step}"), F.floor(F.col("at") / RUN ** step).cast("int")
    begin = F.floor(at / RUN).cast("int") * RUN
    sides = F.struct(F.array_join(F.slice(level, begin + 1, at - begin), "").alias("left"),
                     F.array_join(F.slice(level, at + 2, begin + RUN - 1 - at), "").alias("right"))
    return F.when(F.col(f"nodes{step}") > 1, F.array(sides)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def _ways_up(nodes: DataFrame, above: DataFrame, *kept: str) -> DataFrame:
    """Nodes with the hashes beside their way to the root; ``above`` has those of the next stored level (tree, place, way, top)."""
    subtrees = _subtrees(nodes, *kept).join(above.withColumnRenamed("place", "above"), ["tree", "above"])
    members = subtrees.select("*", F.posexplode("members").alias("at", "member"))
    way = F.concat(*(_beside(step) for step in range(STEPS)), "way")
    return members.select("tree", "member.place", "member.digest", *(f"member.{name}" for name in kept), way.alias("way"), "top")


def _above_leaves(spark: SparkSession, folder: str, levels: int, above: DataFrame) -> DataFrame:
    """Ways from the lowest stored level above the leaves; ``above`` has a row for each tree, with the way from its root on."""
    for level in range(levels - 1, 0, -1):
        above = _ways_up(spark.read.parquet(f"{folder}/{level}"), above).drop("digest")
    return above


def verify_documents(manifest: Manifest, found: DataFrame) -> DataFrame:
    """Check documents as they are found now against the root, a row for each document of the manifest.

    Returns doc_id, leaf (as stored), subroot (of its language), root, proof (the
    hashes beside its way up, in a row, level by level and from left to
    right, hashed), folded_root (what the document found leads to) and
    verified.  A document that is gone has no folded_root and isn't verified.  Where
    rows share a doc_id, a stored one is verified if any of those found equals
    it.  Documents that aren't in the manifest are left out.
    """
    spark = found.sparkSession
    claims = cut_lineage(found.select(_field(found["doc_id"].cast("long")).alias("id"), _leaf(found).alias("claim")).distinct())
    leaves = spark.read.parquet(f"{manifest.folder}/documents/0").withColumn("id", _field(F.col("doc_id")))
    same = claims.select("id", F.col("claim").alias("digest"), F.lit(True).alias("same"))
    other = claims.groupBy("id").agg(F.min("claim").alias("other"))
    leaves = leaves.join(same, ["id", "digest"], "left").join(other, "id", "left").withColumn(
        "claim", F.when(F.col("same"), F.col("digest")).otherwise(F.col("other")))
    nowhere = spark.range(1).select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("place"),
                                    F.array().cast("array<struct<left:string,right:string>>").alias("way"), F.lit("").alias("top"))
    languages = _ways_up(spark.read.parquet(f"{manifest.folder}/languages/0"),
                         _above_leaves(spark, f"{manifest.folder}/languages", manifest.language_levels, nowhere), "language")
    above = _above_leaves(spark, f"{manifest.folder}/documents", manifest.levels, languages.select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "way", F.col("digest").alias("top")))
    ways = _ways_up(leaves, above, "doc_id", "claim")
    folded = F.aggregate("way", F.col("claim"), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    proof = F.sha2(F.array_join(F.transform("way", lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
    return ways.select("doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(manifest.root).alias("root"),
                       proof.alias("proof"), folded.alias("folded_root"),
                       F.coalesce(folded == F.lit(manifest.root), F.lit(False)).alias("verified"))
