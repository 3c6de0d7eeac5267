"""Documents tables in which a doc_id, or a whole row, may stand more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import materialize


def numbered_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of `docs` as a struct `doc`, with `row`, a number that no other row has and that rises with doc_id.

    Where every row has a doc_id of its own, that is the number. Any other table is sorted and written
    once, so that its numbers are the same each time it is read.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("row"))
    docs = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("read"))
    docs = docs.repartitionByRange("doc.doc_id", "read").sortWithinPartitions("doc.doc_id", "read").drop("read")
    return materialize(docs.withColumn("row", F.monotonically_increasing_id()), spark, "numbered-rows")


def one_row_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with one row for each doc_id."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return materialize(docs.dropDuplicates(["doc_id"]), spark, "single-rows")


def join_few(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`docs` with the columns of `found`, both with `row`, for the rows that are in it, and null for the others.

    One bit per row, sent to every task, tells which rows those are. Only they are shuffled to meet their
    match; the others, with their texts, stay where they are read.
    """
    block, place = F.shiftright("row", 6), F.col("row").bitwiseAND(63).cast("int")
    marks = found.groupBy(block.alias("block")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("marks"))
    marked = docs.withColumn("block", block).join(F.broadcast(marks), "block", "left")
    has = F.coalesce(F.getbit("marks", place) == 1, F.lit(False))
    rest = marked.where(~has).drop("block", "marks")
    return marked.where(has).drop("block", "marks").join(found, "row").unionByName(rest, allowMissingColumns=True)
