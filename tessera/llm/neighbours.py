"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are scaled to length 1, rotated at random, and filed under the nearest of some
centroids. A query looks into the files of its nearest centroids. There it reads the rotated
vectors a block of columns at a time; after each block a test on the partial distances drops the
candidates that are almost surely farther than the best found so far. What remains is compared
exactly, on the original vectors.

Equal vectors are searched once, and a large file is cut into parts, so a vector or region that
many rows share makes neither a large task nor a large result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize

#: Vectors that the centroids are learned from, at most; all vectors are filed and searched.
SAMPLE_ROWS = 20_000
#: Vectors in one part of a file, and queries that go through it together.
PART_ROWS = 4096
COLUMN_BLOCK = 16
#: Vectors of the sample whose neighbours tell how many files to look into.
PROBE_QUERIES = 256
#: How far a partial distance may lie above its share before a candidate is dropped, in units of 1/sqrt(columns seen).
CONFIDENCE = 2.1


@dataclass
class VectorIndex:
    """rotation: an orthogonal matrix; centroids: of the rotated unit vectors, one a row; probes: how many to look into."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int = 1

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ self.rotation).astype(np.float32)

    def nearest(self, rotated: np.ndarray, n: int) -> np.ndarray:
        """The n nearest centroids of each vector, nearest first."""
        closeness = rotated @ self.centroids.T - (self.centroids**2).sum(1) / 2
        n = min(n, len(self.centroids))
        found = np.argpartition(-closeness, n - 1, axis=1)[:, :n]
        return np.take_along_axis(found, np.argsort(-np.take_along_axis(closeness, found, 1), 1), 1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(
    spark: SparkSession, vectors: DataFrame, k: int, recall: float, seed: int = 5, rounds: int = 8
) -> VectorIndex | None:
    """Learn from at most SAMPLE_ROWS of the distinct vectors (column `vector`): sqrt(rows) / 4 centroids, and probes.

    Each query will look into as many files as hold the share `recall` of the k nearest neighbours within the sample.
    """
    n = vectors.count()
    if not n:
        return None
    drawn = vectors.select("vector").orderBy(F.xxhash64(F.lit(seed), "vector")).limit(SAMPLE_ROWS).toPandas()["vector"]
    sample = np.stack([np.asarray(v, np.float64) for v in drawn])
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    index = VectorIndex(rotation, np.zeros((1, sample.shape[1]), np.float32))
    rotated = index.rotate(sample)
    index.centroids = rotated[random.choice(len(rotated), max(1, min(int(n**0.5 / 4), len(rotated) // 8)), replace=False)].copy()
    for _ in range(rounds):
        of = index.nearest(rotated, 1)[:, 0]
        for cell in np.unique(of):
            index.centroids[cell] = rotated[of == cell].mean(0)
    of = index.nearest(rotated, 1)[:, 0]
    asking = rotated[:PROBE_QUERIES]
    closest = np.argsort(-(asking @ rotated.T), 1)[:, 1 : k + 1]  # without the query itself
    order = index.nearest(asking, len(index.centroids))
    found = np.argmax(order[:, None, :] == of[closest][:, :, None], 2).ravel()
    index.probes = 1 + int(np.quantile(found, recall, method="higher")) if len(found) else 1
    return index


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Candidates that may be among the k nearest of one query; blocks: column blocks of rotated vectors."""
    alive, far = np.arange(len(blocks[0])), np.zeros(len(blocks[0]), np.float32)
    width, seen, limit = len(query), 0, np.inf
    if len(alive) > 4 * k:  # the limit comes from whole distances of a few that begin well
        first = ((blocks[0] - query[: blocks[0].shape[1]]) ** 2).sum(1)
        few = np.argpartition(first, 2 * k)[: 2 * k]
        whole = sum(((b[few] - query[i * COLUMN_BLOCK : i * COLUMN_BLOCK + b.shape[1]]) ** 2).sum(1) for i, b in enumerate(blocks))
        limit = np.partition(whole, k - 1)[k - 1]
    for block in blocks:
        part = block if len(alive) == len(block) else block[alive]
        far = far + ((part - query[seen : seen + block.shape[1]]) ** 2).sum(1)
        seen += block.shape[1]
        slack = (1 + CONFIDENCE / seen**0.5) ** 2 if seen < width else 1 + 1e-5
        near = far <= limit * seen / width * slack + 1e-6
        alive, far = alive[near], far[near]
    if len(alive) > k:
        kth = np.partition(far, k - 1)[k - 1]
        alive = alive[far <= kth + 1e-5]
    return alive


def nearest_neighbours(
    spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.97, seed: int = 5
) -> DataFrame:
    """The k rows nearest to each query by cosine: query_id, rank (from 1), id and score.

    vectors: id (bigint, distinct) and vector (array of numbers, of one length). queries: which rows are
    queries; a row is no neighbour of its own. Ties go to the smaller id. Rows whose vector is null, zero
    or not finite take no part. `probes` centroids are looked into for each query, and more rows found than
    missed: raise it for more recall.
    """
    ship_package(spark)
    rows = vectors.withColumn("_query", F.coalesce(queries, F.lit(False)))
    rows = rows.select("id", "_query", F.col("vector").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    # Squares of very small or large components would leave the range of a double. A power of two changes no digit.
    largest = F.array_max(F.transform("vector", F.abs))
    scale = F.pow(F.lit(2.0), F.least(-F.floor(F.log2(largest)), F.lit(1000)))
    odd = (largest < 1e-100) | (largest > 1e100)
    rows = rows.withColumn("vector", F.when(odd, F.transform("vector", lambda x: x * scale)).otherwise(F.col("vector")))
    rows = materialize(rows.withColumn("key", F.sha2(F.to_json("vector"), 256)), spark, "vector-rows")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width["width"] if width else 0))
    kinds = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("_query").alias("asks"))
    each = rows.select("id", "key", "vector").join(kinds.drop("key"), F.col("id") == F.col("first"))
    each = materialize(each.select("key", "first", "vector", "asks"), spark, "vector-kinds")
    index = fit_index(spark, each, k, recall, seed)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    shared = spark.sparkContext.broadcast(index)

    def file(n: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                stacked = np.stack([np.asarray(v) for v in batch.column("vector").to_numpy(zero_copy_only=False)])
                cells = shared.value.nearest(shared.value.rotate(stacked), n)
                of = pa.array(np.repeat(np.arange(len(batch)), cells.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(of) for c in ("key", "first", "vector")), pa.array(cells.ravel(), pa.int32())],
                    ["key", "first", "vector", "cell"],
                )

        return place

    schema = "key string, first bigint, vector array<double>, cell int"
    filed = materialize(each.select("key", "first", "vector").mapInArrow(file(1), schema), spark, "vector-files")
    asked = materialize(each.where("asks").select("key", "first", "vector").mapInArrow(file(index.probes), schema), spark, "vector-queries")
    # Each part of a file meets each part of the queries that look into it.
    parts = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))
    sizes = parts(filed, "parts").join(parts(asked, "groups"), "cell")
    part = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = filed.join(sizes, "cell").withColumn("part", part("parts", 1)).withColumn("group", every("groups"))
    right = asked.join(sizes, "cell").withColumn("group", part("groups", 2)).withColumn("part", every("parts"))

    def search(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asking.empty:
            return pd.DataFrame({"asks": [], "key": [], "first": [], "score": []})
        exact, wanted = np.stack(candidates["vector"]), np.stack(asking["vector"])
        rotated, queries = shared.value.rotate(exact), shared.value.rotate(wanted)
        blocks = [np.ascontiguousarray(rotated[:, i : i + COLUMN_BLOCK]) for i in range(0, rotated.shape[1], COLUMN_BLOCK)]
        lengths, out = np.sqrt((exact**2).sum(1)), []
        for query, vector, key in zip(queries, wanted, asking["key"]):
            found = scan(query, blocks, k + 1)  # one may be the query itself
            score = (exact[found] * vector).sum(1) / (lengths[found] * np.sqrt((vector**2).sum()))
            near = candidates[["key", "first"]].iloc[found].assign(asks=key, score=score)
            out.append(near.sort_values(["score", "first"], ascending=[False, True]).head(k + 1))
        return pd.concat(out)[["asks", "key", "first", "score"]]

    keyed = ["cell", "part", "group"]
    columns = [*keyed, "key", "first", "vector"]
    pairs = left.select(columns).groupBy(*keyed).cogroup(right.select(columns).groupBy(*keyed))
    pairs = pairs.applyInPandas(search, "asks string, key string, first bigint, score double")

    # Back from kinds of vectors to rows. A row among the k + 1 nearest is of a kind among the k + 1 nearest,
    # and among the k + 1 smallest ids of its kind.
    def leading(frame: DataFrame, by: str, order: list, n: int) -> DataFrame:
        return frame.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)

    near = leading(pairs, "asks", [F.desc("score"), "first"], k + 1).select("asks", "key", "score")
    members = leading(rows.select("key", "id"), "key", ["id"], k + 1).select("key", "id")
    near = leading(near.join(members, "key"), "asks", [F.desc("score"), "id"], k + 1).select("asks", "id", "score")
    asking = rows.where("_query").select(F.col("id").alias("query_id"), F.col("key").alias("asks"))
    found = asking.join(near, "asks").where("id != query_id")
    return leading(found, "query_id", [F.desc("score"), "id"], k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k nearest embeddings to each one whose id is divisible by `every`."""
    vectors = load_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_neighbours(spark, vectors, F.col("id") % every == 0, k)
    return found.withColumnRenamed("id", "vec_id")
