"""Language of a text, by error-correcting output codes.

Every language has a codeword of +1 and -1. For each place of the codewords, a binary
classifier over byte 3-grams tells the languages with +1 there from those with -1. A text
gets the language whose codeword is nearest to the classifiers' answers, each answer
counting by how well its classifier does on that language. A second codeword almost as
near makes the answer ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import TextBlock, text_blocks
from tessera.session import ship_package
from tessera.sources.tables import load_table

#: Places that 3-grams are hashed to; a model holds this many numbers for each place of a codeword.
SLOTS = 1 << 14
UNKNOWN = "und"
#: Up to so many languages, the codewords have a place for every way to part them in two.
MOST_FOR_ALL_SPLITS = 5

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_slots(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The slot of the 3-gram that starts at each byte, and whether it lies within one text.

    Case doesn't matter, and all that isn't a letter counts as a space.
    """
    data = np.concatenate([_LETTERS[block.data], np.full(2, 32, np.uint32)])
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    slots = (codes * np.uint32(2654435769)) >> np.uint32(18)
    inside = np.ones(len(slots), bool)
    for back in (1, 2):
        ends = block.offsets[1:] - back
        inside[ends[ends >= block.offsets[:-1]]] = False
    return slots, inside & (codes != 0x202020)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of n classes, far apart from each other."""
    if n <= MOST_FOR_ALL_SPLITS:
        splits = np.arange(1, 1 << max(n - 1, 1))[: (1 << max(n - 1, 0)) - 1 or 1]
        return np.array([[1 if not c or not s >> (c - 1) & 1 else -1 for s in splits] for c in range(n)])
    length = int(np.ceil(10 * np.log2(n)))
    made = (np.random.default_rng(k).choice([-1, 1], (n, length)) for k in range(200))

    def nearest(code: np.ndarray) -> int:
        apart = length - code @ code.T
        np.fill_diagonal(apart, 2 * length)
        return int(apart.min()) if (abs(code.sum(0)) < n).all() else -1

    return max(made, key=nearest)


@dataclass
class LanguageModel:
    """languages; code: a codeword each; weights: of each slot for each place; skill: mean answer on each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    skill: np.ndarray

    def score(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, and how much nearer it is than the next: 0 (as near) to 1."""
        slots, inside = gram_slots(block)
        grams = np.maximum(block.sum_by_text(inside), 1)
        answers = np.stack([block.sum_by_text(np.where(inside, w[slots], np.float32(0))) / grams for w in self.weights], 1)
        answers *= 3 / np.maximum(self.skill.mean(0), 1e-9)
        trust = self.skill / np.maximum(self.skill.sum(1, keepdims=True), 1e-9)
        loss = (np.logaddexp(0, -self.code[None] * answers[:, None]) * trust[None]).sum(2)
        ranked = np.sort(loss, 1)
        margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12) if loss.shape[1] > 1 else np.ones(len(loss))
        return loss.argmin(1), margin


def count_grams(labelled: DataFrame) -> DataFrame:
    """Occurrences of every slot's 3-grams in the texts of each language: lang, slot, n. Each task sends sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            known = names.dictionary.to_pylist()
            index = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for row, block in text_blocks(batch.column("text")):
                slots, inside = gram_slots(block)
                of = np.repeat(index[row : row + len(block)], np.diff(block.offsets))
                found = np.bincount((of * SLOTS + slots)[inside], minlength=len(known) * SLOTS).reshape(-1, SLOTS)
                for lang, n in zip(known, found):
                    sums[lang] = sums.get(lang, 0) + n
        for lang, n in sums.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(n[slots], pa.int64())],
                ["lang", "slot", "n"],
            )

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    return rows.mapInArrow(count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def fit_languages(spark: SparkSession, labelled: DataFrame) -> LanguageModel | None:
    """Learn from all rows with a text and a lang; None if there are none.

    What reaches the driver is one number for each language and slot, whatever the number of texts.
    """
    ship_package(spark)
    counts = count_grams(labelled).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), SLOTS))
    table[np.searchsorted(languages, counts["lang"]), counts["slot"]] = counts["n"]
    shares = (table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * SLOTS)
    code = codewords(len(languages))
    weights = []
    for side in code.T:
        rest = shares[side < 0].mean(0) if (side < 0).any() else np.full(SLOTS, 1 / SLOTS)
        weights.append(np.log(shares[side > 0].mean(0) / rest))
    skill = np.maximum((shares @ np.array(weights).T) * code, 1e-6)
    return LanguageModel(languages, code, np.array(weights, np.float32), skill)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; without one it has no language. Null for null."""
    return text.rlike(r"\p{L}")


def predict_language(text: Column, spark: SparkSession, model: LanguageModel | None, least_margin: float = 0.1) -> Column:
    """The language of a text column: a struct of lang, score (0 to 1) and ambiguous.

    lang is 'und', with score 0, for null, for a text without a letter, and when nothing was learned.
    ambiguous marks a score below `least_margin`.
    """
    ship_package(spark)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, block in text_blocks(texts):
            found = shared.value.score(block)
            best.append(found[0])
            score.append(found[1])
        best, score = np.concatenate(best), np.concatenate(score)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score < least_margin)], ["lang", "score", "ambiguous"])

    found = F.arrow_udf(predict, "struct<lang:string, score:double, ambiguous:boolean>")(text)
    return F.when(has_letter(text), found).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Documents whose crc32(doc_id) leaves 1 when divided by 3 are held out of learning, to measure accuracy on.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    found = predict_language(F.col("text"), spark, fit_languages(spark, docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )
