"""Fixity audit of web archives (WARC): where do two replicas of an archive differ?

Each record is hashed.  The hashes of an archive form a Merkle tree over ordered
ranges of byte offsets: a leaf covers ``LEAF_BYTES`` bytes, and every further level
joins ``FAN_OUT`` ranges.  Equal roots prove an archive equal.  For the others only
the branches that differ are followed down to the records at fault.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.llm.storage import stored

LEAF_BYTES, FAN_OUT = 1 << 16, 16


def response_records(pages: DataFrame, records_per_archive: int = 1000) -> DataFrame:
    """WARC response records (archive, record_id, content) from rows (page_id, url, html).

    Pages lie in ascending page_id order, ``records_per_archive`` ids to an
    archive.  Null urls and pages are empty; rows without a page_id share one
    archive.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.length(body).cast("string"), F.lit("\r\n\r\n")).cast("binary")
    return pages.select(F.expr(f"page_id div {records_per_archive}").alias("archive"), F.col("page_id").alias("record_id"),
                        F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("content"))


def record_digests(records: DataFrame) -> DataFrame:
    """Each record's place and SHA-256 (archive, offset, record_id, digest), with records in order of their ids.

    An offset is the length of all records before it in the archive.  Contents
    are hashed and measured where they are read and never moved.
    """
    content = F.col("content").cast("binary")
    rows = records.select("archive", "record_id", F.unhex(F.sha2(content, 256)).alias("digest"),
                          F.coalesce(F.length(content), F.lit(0)).alias("length"))
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "record_id", "digest")


def _counted(digests: DataFrame, replica: str) -> DataFrame:
    """One row per place, record and digest, with the number of copies."""
    return digests.groupBy(F.lit(replica).alias("replica"), "archive", "offset", "record_id", "digest").agg(F.count("*").alias("copies"))


def _joined(children: DataFrame, level: int) -> DataFrame:
    """Hash of each range: its children's places and hashes in order."""
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "copies", F.hex("digest").alias("digest")))),
                                    lambda c: F.concat_ws(":", c["place"].cast("string"), c["copies"].cast("string"), c["digest"])), "\n")
    return (children.groupBy("replica", "archive", "node").agg(F.unhex(F.sha2(text, 256)).alias("digest"))
            .withColumn("level", F.lit(level)))


def merkle_trees(digests: DataFrame) -> tuple[DataFrame, int]:
    """All ranges of all archives (replica, archive, level, node, digest) and the level of the roots."""
    place = F.coalesce("offset", F.lit(-1))
    nodes = _joined(digests.select("replica", "archive", F.floor(place / LEAF_BYTES).alias("node"), place.alias("place"), "copies", "digest"), 0)
    levels, level = [stored(nodes, "tree-level")], 0
    last = levels[0].agg(F.max("node")).first()[0] or 0
    while last > 0 or level == 0:
        children = levels[-1].select("replica", "archive", F.floor(F.col("node") / FAN_OUT).alias("node"),
                                     F.col("node").alias("place"), F.lit(1).alias("copies"), "digest")
        last, level = last // FAN_OUT, level + 1
        levels.append(stored(_joined(children, level), "tree-level"))
    return reduce(DataFrame.unionByName, levels), level


def _differing(rows: DataFrame, keys: list[str], kept: list[str]) -> DataFrame:
    """Keys whose digests are not the same in both replicas."""
    left, right = (rows.filter(F.col("replica") == r).select(
        *(F.coalesce(F.col(k), F.lit(-1)).alias(k) for k in keys), *(F.col(c).alias(f"{c}_{r}") for c in kept)) for r in ("first", "second"))
    return left.join(right, keys, "full").filter(~F.col("digest_first").eqNullSafe(F.col("digest_second")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every record that differs between two replicas, each given as in :func:`record_digests`.

    ``archive`` is an integer.  Returns archive, offset, record_id, problem and
    both SHA-256 digests.  The problem is ``changed``, or ``missing`` or
    ``extra`` in the second replica; a record stored more or less often than
    in the first is extra or missing too.  Inside the ranges that differ,
    records are matched by id and digest, so those that only moved because an
    earlier one was lost are not reported.  Where several records of one id
    changed, they are paired in the order of their digests.  Null contents
    have a null digest; a null archive or offset is returned as -1.  Equal or
    empty replicas give no rows.
    """
    digests = stored(_counted(first, "first").union(_counted(second, "second")), "record-digests")
    trees, root = merkle_trees(digests)
    suspects = _differing(trees.filter(F.col("level") == root), ["archive", "node"], ["digest"]).select("archive", "node")
    for level in range(root - 1, -1, -1):
        inside = (trees.filter(F.col("level") == level).withColumn("archive", F.coalesce("archive", F.lit(-1)))
                  .withColumn("parent", F.floor(F.col("node") / FAN_OUT)))
        parents = suspects.withColumnRenamed("node", "parent")
        suspects = _differing(inside.join(parents, ["archive", "parent"], "left_semi"), ["archive", "node"], ["digest"]).select("archive", "node")
    records = (digests.withColumn("archive", F.coalesce("archive", F.lit(-1))).withColumn("offset", F.coalesce("offset", F.lit(-1)))
               .withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(suspects, ["archive", "node"], "left_semi"))
    # Ranges that do not differ hold the same copies in both replicas, so the surplus here is that of the whole archive.
    in_first = F.col("replica") == "first"
    surplus = records.groupBy("archive", "record_id", "digest").agg(
        F.sum(F.when(in_first, F.col("copies")).otherwise(-F.col("copies"))).alias("surplus"),
        F.coalesce(F.min(F.when(in_first, F.col("offset"))), F.min("offset")).alias("offset")).filter("surplus <> 0")
    lost = F.col("surplus") > 0
    paired = surplus.withColumn("turn", F.row_number().over(Window.partitionBy("archive", "record_id", lost).orderBy("digest")))
    both = paired.groupBy("archive", "record_id", "turn").agg(
        F.coalesce(F.min(F.when(lost, F.col("offset"))), F.min("offset")).alias("offset"),
        *(F.max(F.when(side, F.lower(F.hex("digest")))).alias(name) for side, name in ((lost, "first_sha256"), (~lost, "second_sha256"))),
        F.count_if(lost).alias("_first"), F.count_if(~lost).alias("_second"))
    problem = F.when(F.col("_second") == 0, "missing").when(F.col("_first") == 0, "extra").otherwise("changed")
    return both.select("archive", "offset", "record_id", problem.alias("problem"), "first_sha256", "second_sha256")
