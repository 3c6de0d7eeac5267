"""Mixing sources to target weights, as a schedule of equal blocks of words.

The schedule's slots are the multiples of the golden ratio, mapped through the sources'
cumulative shares, so every stretch of it holds each source close to its share. A source's
k-th slot takes the k-th block of that source's documents, laid end to end in shuffled order
and started again when they end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import numbered_rows
from tessera.sources.tables import load_table
from tessera.workspace import materialize, settle

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Documents, or slots, that one running sum goes over; sums of whole buckets are added to it.
BUCKET_ROWS = 50_000
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, source_size, target, and place, its number in code-point order.

    sizes: source and size of each document. The sources, null last, have the weights in turn and split
    `share` times all words by them. A source gives at most `most` times its words; the others take the
    rest by weight. This works on one row for each source.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = each.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    each = each.withColumn("weight", cycle[(F.col("place") - 1) % len(weights)])
    # Sources reach their limit in the order of limit over weight. What is left when the first ones have is split by weight.
    each = each.withColumn("limit", most * F.col("source_size"))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    each = each.withColumn("level", left / open_weight)
    # That level rises while sources reach their limit, and falls after.
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return each.select("source", "place", "source_size", target.alias("target"))


def _running(rows: DataFrame, bucket: str, order: list, value: Column, into: str) -> DataFrame:
    """Sum of `value` over the earlier rows of the same place, by bucket and then by order, without a task for a whole place."""
    sums = rows.groupBy("place", bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("place").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("place", bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("place", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(sums, ["place", bucket]).withColumn(into, F.col("_before") + F.col("_within")).drop("_before", "_within", bucket)


def mix_sources(
    spark: SparkSession, sizes: DataFrame, targets: DataFrame, seed: int = 1, block_words: int = 1024
) -> DataFrame:
    """The mix: a row for each part of a document in a slot.

    sizes: row (none twice), doc_id, source and size, kept in files, as they are read more than once. targets:
    from source_targets. Returns slot (the order of the mix), row, doc_id, source, pass (0, then 1 when the source
    is gone through again), first_word (from 0) and words. A source gives its target, rounded; documents
    without a word take no part. The same input and seed give the same mix.
    """
    targets = targets.withColumn("goal", F.round("target").cast("bigint")).where("goal > 0")
    total, n = targets.agg(F.sum("goal"), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], "slot bigint, row bigint, doc_id bigint, source string, pass int, first_word bigint, words bigint")

    # Each source holds a stretch of [0, 1). Slots find theirs by cell, so the two join on equal values.
    cells = max(CELLS, 4 * n)
    upto = F.sum("goal").over(Window.orderBy("place"))
    stretches = targets.select("place", ((upto - F.col("goal")) / total).alias("low"), (upto / total).alias("high"))
    stretches = stretches.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells)))
    )
    high, low = F.floor(F.col("slot") / 65536), F.col("slot") % 65536  # a product of large numbers would lose its fraction
    point = (high * (65536 * GOLDEN % 1) + low * GOLDEN) % 1
    slots = spark.range(-(-total // block_words)).withColumnRenamed("id", "slot").withColumn("point", point)
    slots = slots.withColumn("cell", F.floor(F.col("point") * cells)).join(stretches, "cell")
    slots = slots.where("low <= point AND point < high").select("place", "slot")
    # A source too small for the sequence to have met gets one slot at the end.
    missed = targets.select("place").join(slots, "place", "left_anti").select("place", F.lit(total).alias("slot"))
    slots = materialize(slots.union(missed), spark, "mixture-slots")
    slots = _running(slots.withColumn("_bucket", F.floor(F.col("slot") / BUCKET_ROWS)), "_bucket", ["slot"], F.lit(1), "rank")
    widths = slots.groupBy("place").agg(F.count("*").alias("n")).join(targets, "place")
    widths = widths.select("place", "source", "source_size", "goal", (F.col("goal") / F.col("n")).alias("width"))

    docs = sizes.where("size > 0").alias("d").join(widths.alias("w"), F.expr("d.source <=> w.source")).drop(F.col("w.source"))
    buckets = -(-sizes.count() // BUCKET_ROWS)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    docs = docs.withColumn("_draw", draw).withColumn("_bucket", F.pmod(F.shiftright("_draw", 20), F.lit(buckets)))
    docs = _running(docs, "_bucket", ["_draw", "doc_id", "size", "row"], F.col("size"), "start")
    docs = docs.withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    docs = docs.withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
    docs = docs.withColumn("end", F.least(F.col("start") + F.col("size"), F.col("goal"))).where("start < end")
    first, last = F.floor(F.col("start") / F.col("width")) - 1, F.floor(F.col("end") / F.col("width")) + 1
    docs = docs.withColumn("rank", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    edge = lambda rank: F.round(rank * F.col("width")).cast("bigint")
    docs = docs.withColumn("from", F.greatest("start", edge(F.col("rank"))))
    docs = docs.withColumn("words", F.least("end", edge(F.col("rank") + 1)) - F.col("from")).where("words > 0")
    return docs.join(slots, ["place", "rank"]).select(
        "slot", "row", "doc_id", "source", "pass", (F.col("from") - F.col("start")).alias("first_word"), "words"
    )


def mixed_documents(
    spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """`docs` (doc_id, source, text and any other columns) as the mix takes them, in its order.

    A document taken twice is there twice, and one that its source's target leaves out isn't there. The
    last one that a source gives may be cut after a word. n_chars, if there, is counted again then.
    """
    columns, docs = docs.columns, numbered_rows(spark, docs)

    def taken() -> DataFrame:
        sizes = docs.select("row", "doc.doc_id", "doc.source", word_count(F.col("doc.text")).alias("size"))
        sizes = materialize(sizes, spark, "mixture-sizes")
        targets = materialize(source_targets(sizes, list(weights), share, most), spark, "mixture-targets")
        parts = mix_sources(spark, sizes, targets).groupBy("row", "pass").agg(F.min("slot").alias("slot"), F.sum("words").alias("words"))
        return parts.join(sizes.select("row", "size"), "row").select("row", "slot", "words", (F.col("words") < F.col("size")).alias("cut"))

    whole = F.col("doc.text")
    words = F.split(F.regexp_replace(whole, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("cut"), F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")).otherwise(whole)
    mixed = docs.join(settle(spark, "mixture-parts", taken), "row").withColumn("text", text)
    mixed = mixed.repartitionByRange("slot", "doc.doc_id").sortWithinPartitions("slot", "doc.doc_id")
    changed = {"text": F.col("text")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(F.col("cut"), F.length("text").cast("bigint")).otherwise(F.col("doc.n_chars"))
    return mixed.select([changed.get(c, F.col("doc")[c]).alias(c) for c in columns])


def document_mixture(
    spark: SparkSession, folder: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes, repeats counted."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Written once, these numbers need no order.
    sizes = materialize(docs.withColumn("row", F.monotonically_increasing_id()), spark, "mixture-sizes")
    targets = materialize(source_targets(sizes, list(weights), share, most), spark, "mixture-targets")
    taken = mix_sources(spark, sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(taken, "row", "left").alias("d")
        .join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    )
