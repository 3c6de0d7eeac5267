"""Removal of passages that several documents share, by content-defined chunks.

A gear hash rolls over each text, and a chunk ends before a word where it has a certain value.
So chunks depend only on the text around their ends: inside a shared passage they are the same in
every document, whatever was inserted before. A chunk's digest tells the first document that has it;
runs of chunks that earlier documents have are cut out when they are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import join_few, numbered_rows
from tessera.llm.words import TextBlock, mix, text_blocks
from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize, settle

#: A word may start a chunk when this many leading bits of the hash before it are 0 ...
CUT_BITS = 2
#: ... and none of so many words before it may. Chunks of one or two words would recur by chance.
APART = 2
_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256).astype(np.uint16)


def chunk_starts(block: TextBlock) -> np.ndarray:
    """Indexes of the words that start a chunk, about one in seven; each text's first word does.

    The hash is 16 bits wide and shifts by one with every byte, so it covers the 16 bytes before a word.
    """
    rolling = _GEAR[block.data]
    for width in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes
        rolling[width:] += rolling[:-width] << np.uint16(width)
    may = rolling[np.maximum(block.starts - 1, 0)] >> np.uint16(16 - CUT_BITS) == 0
    may &= block.starts - np.repeat(block.offsets[:-1], block.word_counts) >= 16  # else it covers an earlier text
    starts = may.copy()
    for back in range(1, APART + 1):
        starts[back:] &= ~may[:-back]
    starts[block.first_word[:-1][block.word_counts > 0]] = True
    return np.flatnonzero(starts)


def text_chunks(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Chunks of `docs` (row, text): row, chunk (from 0), start and end in bytes, words and digest.

    Letter case and the white space between words don't matter to the digest.
    """
    ship_package(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), lower=True):
                starts = chunk_starts(block)
                of = block.text_of_word()[starts]
                ends = np.append(starts[1:], len(block.starts))
                # A digest adds up the chunk's words, each hashed with its place.
                place = np.arange(len(block.starts)) - np.repeat(starts, ends - starts)
                sums = np.zeros(len(block.starts) + 1, np.uint64)
                np.cumsum(mix(block.word_hashes() + place.astype(np.uint64)), out=sums[1:])
                first = np.searchsorted(of, of)
                opens = first == np.arange(len(of))
                begins = np.where(opens, 0, block.starts[starts] - block.offsets[:-1][of])
                sizes = np.diff(block.offsets)[of]
                stops = np.where(np.append(opens[1:], True), sizes, np.append(begins[1:], 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").take(pa.array(of + row)), pa.array((np.arange(len(of)) - first).astype(np.int32)),
                        pa.array(begins), pa.array(stops), pa.array((ends - starts).astype(np.int32)), pa.array((sums[ends] - sums[starts]).view(np.int64)),
                    ],
                    ["row", "chunk", "start", "end", "words", "digest"],
                )

    return docs.select("row", "text").mapInArrow(cut, "row bigint, chunk int, start bigint, end bigint, words int, digest bigint")


def repeated_spans(spark: SparkSession, docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Passages of `docs` (row, text; no row twice) that a smaller row has, too: row, start and end in bytes, and words.

    Whole chunks are found, so a passage keeps some words at each end, seven or eight on average. What is
    left must have `least_words`: nearly all passages of more than 50 words are found, and none of fewer than
    `least_words`. The smallest row with a chunk keeps it; repeats within one row don't count.
    """
    chunks = materialize(text_chunks(spark, docs), spark, "text-chunks")
    shared = chunks.groupBy("digest").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    again = chunks.join(shared.select("digest", "first"), "digest").where("first < row")
    runs = again.withColumn("run", F.col("chunk") - F.row_number().over(Window.partitionBy("row").orderBy("chunk")))
    runs = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
    return runs.where(F.col("words") >= least_words).drop("run")


def remove_repeats(spark: SparkSession, docs: DataFrame, least_words: int = 20, report: str | None = "removed") -> DataFrame:
    """`docs` (doc_id, text and any other columns) without passages that an earlier row has, in the order of doc_id.

    Column `report` tells the byte ranges that were cut, or is null; it takes the place of one of that name. None
    adds no column. n_chars, if there, is counted again for texts that were cut. A text that is all repeats becomes
    empty; null stays null. So of a row that is there twice, one keeps its text.
    """
    columns, docs = docs.columns, numbered_rows(spark, docs)

    def spans() -> DataFrame:
        found = repeated_spans(spark, docs.select("row", "doc.text"), least_words)
        return found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed"))

    docs = join_few(docs, settle(spark, "repeated-passages", spans))
    whole, cut = F.col("doc.text"), F.col("removed").isNotNull()
    start = lambda k: F.when(k > 0, F.col("removed")[k - 1]["end"]).otherwise(0)
    end = lambda k: F.when(k < F.size("removed"), F.get("removed", k)["start"]).otherwise(F.octet_length(whole))
    part = lambda k: F.substring(whole.cast("binary"), (start(k) + 1).cast("int"), (end(k) - start(k)).cast("int"))
    parts = F.transform(F.sequence(F.lit(0), F.size("removed")), lambda k: part(k).cast("string"))
    docs = docs.withColumn("text", F.when(cut, F.array_join(parts, "")).otherwise(whole))
    changed = {"text": F.col("text")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(cut, F.length("text").cast("bigint")).otherwise(F.col("doc.n_chars"))
    out = [changed.get(c, F.col("doc")[c]).alias(c) for c in columns if c != report]
    return docs.select(*out, *([F.col("removed").alias(report)] if report else []))


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that earlier documents have."""
    return remove_repeats(spark, load_table(spark, folder, "documents"))
