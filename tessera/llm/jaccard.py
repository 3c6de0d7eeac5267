"""Exact join of texts by the Jaccard similarity of their word n-grams, as a metric-space join.

1 - similarity is a distance. Texts are near only if they share one of their rarest n-grams, so those
open the regions: all texts with the same rare n-gram, around the first of them. Outlines of the sets, whose
distance is never above that of the sets, tell which texts can have a neighbour there. In each region some
texts are pivots, and every text is measured against all of them. Its nearest pivot is its cell. Texts
that this links in one component need no further look. Each other text goes to the cell of every pivot
that lies at most twice the wanted distance farther than its nearest one: by the triangle inequality,
all its neighbours are there. Cells are then joined exactly.

Equal sets are joined once. Large regions and cells are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import TextBlock, mix, shingle_hashes, text_blocks
from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize, settle

#: Counters for how common n-grams are. They only order them, so shared counters do no harm.
COUNTER_BITS = 24
COUNTERS = 1 << COUNTER_BITS
COUNTER_PARTS = 64
#: A set's outline: how many of its n-grams fall into each of so many bins.
BINS = 64
#: Regions of more texts keep them all before their sets are looked at.
OUTLINE_ROWS = 2048
PIVOTS = 8
#: Tasks that the copies of one text are dealt to.
SHARES = 32
#: N-grams that a task holds of one region, and in one cell.
TASK_GRAMS = 2_000_000


def text_sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of `size` words; a shorter text has one, an empty one none."""
    words, edges = block.word_hashes(), block.first_word.tolist()
    runs = shingle_hashes(words, size) if len(words) >= size else words[:0]
    for start, end in zip(edges, edges[1:]):
        yield np.unique(runs[start : end - size + 1] if end - start >= size else shingle_hashes(words[start:end], size))


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def count_grams(spark: SparkSession, texts: DataFrame, size: int) -> np.ndarray:
    """How often n-grams of all texts fall on each of COUNTERS counters, up to 255. One byte each reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, block in text_blocks(batch.column(0), lower=True):
                words = block.word_hashes()
                if len(words) >= size:
                    np.add.at(total, _counter(shingle_hashes(words, size)), np.uint32(1))
        yield packed(dict(enumerate(np.split(total, COUNTER_PARTS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
        yield packed(total)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = [np.minimum(n, 255).astype(np.uint8).tobytes() for n in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array([*parts], pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    return np.frombuffer(b"".join(counts for _, counts in sorted(rows)), np.uint8) if rows else np.zeros(COUNTERS, np.uint8)


def rare_grams(grams: np.ndarray, counters: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest n-grams that any set at least `percent` similar has one of them among its own."""
    if not len(grams):
        return grams
    n = len(grams) + 1 + (-percent * len(grams) // 100)
    order = counters[_counter(grams)].astype(np.uint64) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF)
    return grams[order <= np.partition(order, n - 1)[n - 1]]


def shared_counts(flat: np.ndarray, starts: np.ndarray, one: np.ndarray) -> np.ndarray:
    """How many values of `one` each of the sets laid end to end in `flat` has. All are sorted; none is empty."""
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    return np.add.reduceat((one[at] == flat).astype(np.int64), starts)


class _Sets:
    """The sets of a group's rows, to measure all against one."""

    def __init__(self, table: pa.Table):
        sets = table.column("grams").combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        self.ids = table.column("id").to_numpy()
        self.flat = sets.flatten().to_numpy().view(np.uint64)
        self.sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __getitem__(self, k: int) -> np.ndarray:
        return self.flat[self.starts[k] : self.starts[k] + self.sizes[k]]

    def measure(self, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Size of each set's intersection with `one`, and of the union."""
        shared = shared_counts(self.flat, self.starts, one)
        return shared, self.sizes + len(one) - shared


def similar_texts(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar texts: id, n_shingles and component_id for each row of `docs` (id bigint, text).

    A text's set is its distinct runs of `size` words, A-Z lowered, or the whole text when it has fewer. Two texts
    are linked when their sets' intersection is at least `percent` (50 to 100) percent of the union. component_id is
    the smallest id that links reach, the text's own included. Texts without a word, and null, have no set and no
    link. Rows of one id count as one text each, all with the same component.
    """
    ship_package(spark)
    return settle(spark, "similar-texts", lambda: _similar_texts(spark, docs, size, percent))


def _similar_texts(spark: SparkSession, docs: DataFrame, size: int, percent: int) -> DataFrame:
    counters = spark.sparkContext.broadcast(count_grams(spark, docs.select("text"), size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), lower=True):
                sizes, keys, rare, outlines = [], [], [], []
                for grams in text_sets(block, size):
                    sizes.append(len(grams))
                    keys.append(mix(grams).sum(dtype=np.uint64).tobytes() + mix(grams ^ np.uint64(0x5555)).sum(dtype=np.uint64).tobytes())
                    rare.append(rare_grams(grams, counters.value, percent).view(np.int64))
                    bins = np.bincount((grams & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
                    outlines.append(np.minimum(bins, 32767).astype(np.int16).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(block)), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(rare, pa.list_(pa.int64())), pa.array(outlines, pa.binary())],
                    ["id", "n_shingles", "kind", "rare", "outline"],
                )

    texts = docs.select("id", "text").mapInArrow(describe, "id bigint, n_shingles bigint, kind binary, rare array<bigint>, outline binary")
    texts = materialize(texts, spark, "jaccard-texts")
    # Equal sets are one node, named by their smallest id. Joins on the id, too, keep the copies of a text in many tasks.
    kinds = texts.where("n_shingles > 0").groupBy("kind").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = texts.join(kinds, ["kind", "id"])
    nodes = materialize(nodes.select("id", "n_shingles", "rare", "outline"), spark, "jaccard-nodes")
    grams = nodes.select("id", F.explode("rare").alias("gram"))
    leaders = grams.groupBy("gram").agg(F.min("id").alias("region"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = grams.join(leaders, "gram").select("region", "id").distinct()
    members = materialize(near_outlines(members.join(nodes.drop("rare"), "id"), percent), spark, "jaccard-regions")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), lower=True):
                found = [grams.view(np.int64) for grams in text_sets(block, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(block)), pa.array(found, pa.list_(pa.int64()))], ["id", "grams"]
                )

    wanted = docs.select("id", "text").join(members.select("id").distinct(), "id", "left_semi")
    wanted = materialize(wanted.mapInArrow(sets, "id bigint, grams array<bigint>"), spark, "jaccard-sets")
    links = link_regions(spark, members, wanted, percent)
    found = connected_components(spark, links)
    # Each kind's component goes to its copies, which are dealt to several tasks; a kind of one text, to the task of that text.
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")
    shares = F.when(F.col("copies") > 1, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(share))
    named = kinds.join(found, "id", "left").select("kind", F.explode(shares).alias("share"), F.coalesce("component", "id").alias("component_id"))
    return texts.select("id", "n_shingles", "kind", share.alias("share")).join(named, ["kind", "share"], "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def near_outlines(members: DataFrame, percent: int) -> DataFrame:
    """Rows of `members` (region, id, n_shingles, outline) that may have a neighbour in their region, without outline."""

    def near(table: pa.Table) -> pa.Table:
        outlines = np.stack([np.frombuffer(o, np.int16) for o in table.column("outline").to_pylist()])
        sizes, keep = table.column("n_shingles").to_numpy(), np.zeros(len(outlines), bool)
        for k, outline in enumerate(outlines):
            apart = np.abs(outlines - outline).sum(1, dtype=np.int64)
            keep[k] = ((100 + percent) * apart <= (100 - percent) * (sizes + sizes[k])).sum() > 1
        return table.select(["region", "id", "n_shingles"]).filter(pa.array(keep))

    crowds = members.groupBy("region").count()
    members = members.join(crowds, "region")
    large = members.where(F.col("count") > OUTLINE_ROWS).select("region", "id", "n_shingles")
    small = members.where(F.col("count") <= OUTLINE_ROWS).select("region", "id", "n_shingles", "outline")
    return small.groupBy("region").applyInArrow(near, "region bigint, id bigint, n_shingles bigint").unionByName(large)


def link_regions(spark: SparkSession, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets into their components.

    members: region, id and n_shingles; two similar sets share a region. sets: id and grams.
    """
    tasks = F.ceil(F.sum("n_shingles") / TASK_GRAMS).cast("int")
    regions = members.groupBy("region").agg(tasks.alias("tasks"))
    # Pivots: the members with the smallest hashes. Spark keeps the first few of each task before it brings them together.
    drawn = members.join(regions, "region").withColumn("draw", F.xxhash64("region", "id"))
    place = F.row_number().over(Window.partitionBy("region").orderBy("draw", "id"))
    first = drawn.withColumn("pivot", place).where(F.col("pivot") <= PIVOTS)
    pivots = materialize(first.select("region", "id", "pivot", "tasks"), spark, "jaccard-pivots")
    # Every task of a region gets the pivots, and its own share of the members.
    rows = drawn.join(pivots.drop("tasks"), ["region", "id"], "left").withColumn("home", F.pmod("draw", F.col("tasks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("tasks") - 1)
    rows = rows.withColumn("task", F.explode(F.when(F.col("pivot").isNull(), F.array("home")).otherwise(everywhere)))
    rows = rows.select("region", "id", "task", F.coalesce("pivot", F.lit(0)).alias("pivot"), (F.col("task") == F.col("home")).alias("own"))

    def measure(table: pa.Table) -> pa.Table:
        group, pivot = _Sets(table), table.column("pivot").to_numpy()
        rows = np.flatnonzero(table.column("own").to_numpy(zero_copy_only=False))
        at = np.flatnonzero(pivot > 0)
        at = at[np.argsort(pivot[at])]
        shared, union = (np.stack(x, 1)[rows] for x in zip(*(group.measure(group[k]) for k in at)))
        near = 100 * shared >= percent * union
        linked = [group.ids[at[row]] for row in near]
        return pa.table({
            "region": table.column("region").take(pa.array(rows)), "id": group.ids[rows],
            "linked": pa.array(linked, pa.list_(pa.int64())), "distances": pa.array(list(1 - shared / union), pa.list_(pa.float64())),
        })

    measured = rows.join(sets, "id").groupBy("region", "task").applyInArrow(
        measure, "region bigint, id bigint, linked array<bigint>, distances array<double>"
    )
    measured = materialize(measured, spark, "jaccard-distances")
    links = measured.select(F.col("id").alias("a"), F.explode("linked").alias("b")).where("a != b")
    # What pivots have linked needs no more links within. In each region all but its largest component, pivots left out, go on.
    parts = connected_components(spark, links)
    state = measured.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    state = state.select("region", "id", "component", "distances").join(pivots.select("region", "id", "pivot"), ["region", "id"], "left")
    largest = state.groupBy("region", "component").count().groupBy("region").agg(F.max(F.struct("count", "component")).alias("most"))
    state = state.join(largest, "region").withColumn("open", F.col("pivot").isNull() & (F.col("component") != F.col("most.component")))
    state = materialize(state.drop("most", "pivot"), spark, "jaccard-open")
    state = state.join(state.where("open").select("region").distinct(), "region", "left_semi").join(members, ["region", "id"])
    nearest = F.array_min("distances")
    home = state.withColumn("cell", F.array_position("distances", nearest).cast("int"))
    cells = home.groupBy("region", "cell").agg(tasks.alias("tasks"))
    home = home.join(cells, ["region", "cell"]).withColumn("task", F.pmod(F.xxhash64("id"), F.col("tasks")).cast("int"))
    reach = nearest + 2 * (1 - percent / 100) + 1e-9
    guests = state.where("open").select("region", "id", "component", "distances", F.posexplode("distances").alias("cell", "distance"))
    guests = guests.where(F.col("distance") <= reach).withColumn("cell", F.col("cell") + 1).join(cells, ["region", "cell"])
    guests = guests.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    columns = ["region", "cell", "task", "id", "component", "guest"]

    def join_cell(table: pa.Table) -> pa.Table:
        guest = table.column("guest").to_numpy(zero_copy_only=False)
        component, a, b = table.column("component").to_numpy(), [], []
        home = _Sets(table.filter(pa.array(~guest)))
        if len(home.ids):
            guests, of = _Sets(table.filter(pa.array(guest))), component[~guest]
            for k, own in enumerate(component[guest]):
                shared, union = home.measure(guests[k])
                near = (100 * shared >= percent * union) & (of != own)
                a.append(np.full(near.sum(), guests.ids[k]))
                b.append(home.ids[near])
        return pa.table({"a": np.concatenate([np.zeros(0, np.int64), *a]), "b": np.concatenate([np.zeros(0, np.int64), *b])})

    cells = home.withColumn("guest", F.lit(False)).select(columns).unionByName(guests.withColumn("guest", F.lit(True)).select(columns))
    more = cells.join(sets, "id").groupBy("region", "cell", "task").applyInArrow(join_cell, "a bigint, b bigint")
    return links.unionByName(more)


def document_components(spark: SparkSession, folder: str, size: int = 3, percent: int = 90) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    docs = load_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_texts(spark, docs, size, percent).withColumnRenamed("id", "doc_id")
