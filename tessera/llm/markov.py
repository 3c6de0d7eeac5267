"""A hidden Markov language model of words, and the exact likelihood of texts under it.

The model goes from one hidden state to the next with every word; a state chooses a class of
words, and the class chooses the word by its frequency. The most frequent words are classes of
their own, the others share one with words of the same ending. Baum-Welch expectations are
summed over the partitions of all training texts; a scaled forward recursion over a whole text
gives its likelihood.

Counts of the most frequent words go to every task, at most HEAD_WORDS of them. The others, none
of which is frequent, are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from tessera.llm.words import TextBlock, distinct, text_blocks
from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize

HEAD_WORDS = 1 << 18
#: Classes: the end of a text, frequent words, then endings.
CLASSES = 4096
OWN_CLASS = 2048
#: Distinct words that a task sums up before it sends their counts on.
HELD_WORDS = 1_000_000
#: Training cuts longer texts into pieces of so many words; scoring never cuts.
PIECE_WORDS = 256
BATCH_WORDS = 1 << 18


def ending_classes(block: TextBlock) -> np.ndarray:
    """The class that each word has by its last three bytes."""
    code = np.zeros(len(block.starts), np.uint32)
    for back in (1, 2, 3):
        at = block.ends - back
        code = code * np.uint32(256) + np.where(at >= block.starts, block.data[np.maximum(at, 0)], 0).astype(np.uint32)
    return OWN_CLASS + (code * np.uint32(2654435769) >> np.uint32(8)) % np.uint32(CLASSES - OWN_CLASS)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word in the only column: word (a hash), ending (a class) and n. A-Z are lowered."""

    def send(words: np.ndarray, endings: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)], ["word", "ending", "n"]
        )

    def merged(held: list[tuple]) -> tuple:
        words, endings, n = (np.concatenate(c) for c in zip(*held))
        shown, like = distinct(words)
        return words[shown], endings[shown], np.bincount(like, n, len(shown)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, least = [], 0, HELD_WORDS // 2
        for batch in batches:
            for _, block in text_blocks(batch.column(0), lower=True):
                words = block.word_hashes()
                shown, like = distinct(words)
                held.append((words[shown], ending_classes(block)[shown], np.bincount(like, minlength=len(shown))))
                size += len(shown)
                if size > HELD_WORDS:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > least:
                        yield send(*held[0])
                        held, size = [], 0
        if held:
            yield send(*merged(held))

    rows = texts.mapInArrow(count, "word bigint, ending int, n bigint")
    return rows.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class WordCounts:
    """What scoring needs to know of the training words.

    words: sorted hashes of the frequent words, with their counts and classes. size, kinds: tokens and distinct
    tokens in training. class_size: denominator of each class's word frequencies. shares: of the classes among all
    training tokens. ends: training texts.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    size: int
    kinds: int
    class_size: np.ndarray
    shares: np.ndarray
    ends: int


def summarise_counts(counts: DataFrame, texts: int) -> WordCounts:
    """counts: a written table from count_words. At most HEAD_WORDS words and CLASSES sums reach the driver."""
    level = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(level.alias("level")).agg(F.count("*").alias("kinds")).orderBy(F.desc("level")).collect()
    least, held = float("inf"), 0
    for step in steps:
        held += step["kinds"]
        if held > HEAD_WORDS:
            break
        least = step["level"]
    head = counts.where(level >= F.lit(float(least))).toPandas().sort_values(["n", "word"], ascending=False)
    own = np.zeros(len(head), bool)
    own[: OWN_CLASS - 1] = True
    classes = np.where(own, np.arange(len(head)) + 1, head["ending"]).astype(np.int64)
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    size[sums["ending"]], kinds[sums["ending"]] = sums["n"], sums["kinds"]
    np.subtract.at(size, head["ending"].to_numpy()[own], head["n"].to_numpy()[own])
    np.subtract.at(kinds, head["ending"].to_numpy()[own], 1)
    shares = size + 0.5
    shares[0] += texts
    shares[classes[own]] += head["n"].to_numpy()[own]
    words = head["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return WordCounts(
        words[order], head["n"].to_numpy(np.int64)[order], classes.astype(np.uint16)[order], int(sums["n"].sum()) + texts,
        int(sums["kinds"].sum()) + (texts > 0), size + 0.5 * (kinds + 1), shares / shares.sum(), texts,
    )


@dataclass
class MarkovModel:
    """Probabilities of the first state, of each next state, and of each class (a row) in each state."""

    first: np.ndarray
    moves: np.ndarray
    classes: np.ndarray

    @staticmethod
    def start(shares: np.ndarray, states: int, seed: int) -> MarkovModel:
        """States that stay, each with its own random leaning to some of the classes."""
        random = np.random.default_rng(seed)
        classes = shares[:, None] * random.exponential(size=(len(shares), states)) + 1e-9
        moves = np.full((states, states), 0.05 / max(states - 1, 1))
        np.fill_diagonal(moves, 0.95)
        return MarkovModel(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), classes / classes.sum(0))

    def likelihood(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of the class sequences symbols[start : start + length], all of a word at least."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        out, chance = np.zeros(len(order)), np.tile(self.first, (len(order), 1))
        open_at = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
        for t, n in enumerate(open_at):
            chance = (chance[:n] @ self.moves if t else chance) * self.classes[symbols[starts[:n] + t]]
            scale = chance.sum(1)
            chance /= scale[:, None]
            out[:n] += np.log10(scale)
        result = np.empty(len(order))
        result[order] = out
        return result

    def expectations(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opening: np.ndarray) -> np.ndarray:
        """Expected first states, moves and classes over the sequences, in one vector. opening: which ones start a text."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, opening = starts[order], lengths[order], opening[order]
        open_at = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
        seen, emits, forward, scales = [], [], [], []
        chance = np.tile(self.first, (len(order), 1))
        for t, n in enumerate(open_at):
            seen.append(symbols[starts[:n] + t])
            emits.append(self.classes[seen[t]])
            chance = (chance[:n] @ self.moves if t else chance) * emits[t]
            scales.append(chance.sum(1, keepdims=True))
            chance /= scales[t]
            forward.append(chance)
        moves, after = np.zeros_like(self.moves), np.ones_like(forward[-1])
        posterior = [None] * len(forward)
        for t in range(len(forward) - 1, -1, -1):
            if t + 1 < len(forward):
                n = len(forward[t + 1])
                weighted = emits[t + 1] * after / scales[t + 1]
                moves += forward[t][:n].T @ weighted
                after = np.ones_like(forward[t])
                after[:n] = weighted @ self.moves.T
            posterior[t] = forward[t] * after
        states, flat, weights = len(self.first), np.concatenate(seen), np.concatenate(posterior)
        classes = np.stack([np.bincount(flat, weights[:, s], len(self.classes)) for s in range(states)], 1)
        return np.concatenate([posterior[0][opening].sum(0), (moves * self.moves).ravel(), classes.ravel()])

    def learned(self, sums: np.ndarray, shares: np.ndarray) -> MarkovModel:
        """The model that the expectations give, each state leaning a little to the classes' overall shares."""
        s = len(self.first)
        first, moves, classes = sums[:s] + 1, sums[s : s + s * s].reshape(s, s) + 1, sums[s + s * s :].reshape(-1, s)
        classes = classes + shares[:, None] * (50 + 0.001 * classes.sum(0))
        return MarkovModel(first / first.sum(), moves / moves.sum(1, keepdims=True), classes / classes.sum(0))


def _sequences(classes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class sequences in one array, with the start and length of each."""
    lengths = pc.binary_length(classes).to_numpy(zero_copy_only=False) // 2
    symbols = np.frombuffer(b"".join(classes.to_pylist()), np.uint16)
    return symbols, np.cumsum(lengths) - lengths, lengths.astype(np.int64)


def _batches(lengths: np.ndarray) -> Iterator[slice]:
    """Runs of sequences with about BATCH_WORDS words."""
    block = np.cumsum(lengths) // BATCH_WORDS
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lengths)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def train(spark: SparkSession, encoded: DataFrame, shares: np.ndarray, states: int, rounds: int, seed: int) -> MarkovModel:
    """Baum-Welch over all rows of `encoded`, a written table of class sequences."""
    model = MarkovModel.start(shares, states, seed)
    merges = int(encoded.rdd.getNumPartitions() ** 0.5) + 1  # sums of tasks meet in so many, and those in the driver
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                symbols, starts, lengths = _sequences(batch.column(0))
                pieces = -(-lengths // PIECE_WORDS)
                index = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begins = np.repeat(starts, pieces) + index * PIECE_WORDS
                sizes = np.minimum(PIECE_WORDS, np.repeat(starts + lengths, pieces) - begins)
                for part in _batches(sizes):
                    total = total + shared.value.expectations(symbols, begins[part], sizes[part], index[part] == 0)
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for sums in batch.column(0).to_pylist():
                    total = total + np.frombuffer(sums)
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

        sums = encoded.mapInArrow(expect, "sums binary").repartition(merges).mapInArrow(add, "sums binary")
        found = [np.frombuffer(row["sums"]) for row in sums.collect()]
        if not found:
            return model
        model = model.learned(np.sum(found, 0), shares)
    return model


def score_texts(
    spark: SparkSession, docs: DataFrame, states: int = 8, rounds: int = 6, seed: int = 3
) -> DataFrame:
    """Rows of `docs` (text, learn and any other columns) without text, with their scores.

    The model learns from all rows where `learn` is true. Each text is its words, A-Z lowered, and an end;
    null is empty. Adds n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 of the
    product of smoothed word frequencies) and score (log10 of the model's probability).
    """
    ship_package(spark)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    training = docs.where("learn")
    counts = materialize(count_words(training.select("text")), spark, "markov-words")
    known = summarise_counts(counts, training.count())
    shared = spark.sparkContext.broadcast(known)
    others = [c for c in docs.columns if c != "text"]
    made = {
        "_classes": BinaryType(), "_tokens": LongType(), "_known": LongType(), "_base": DoubleType(), "_inner": DoubleType(),
        "_rare": ArrayType(LongType()),
    }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        logs, frequent = np.log10(known.counts + 0.5), known.classes < OWN_CLASS
        sizes = np.log10(known.class_size)
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), lower=True):
                words, of = block.word_hashes(), block.text_of_word()
                at = np.minimum(np.searchsorted(known.words, words), max(len(known.words) - 1, 0))
                found = known.words[at] == words if len(known.words) else np.zeros(len(words), bool)
                at = np.where(found, at, 0)
                classes = ending_classes(block).astype(np.uint16)
                classes[found] = known.classes[at[found]]
                log = np.zeros(len(words))
                log[found] = logs[at[found]]
                alone = np.zeros(len(words), bool)
                alone[found] = frequent[at[found]]
                total = lambda values: np.bincount(of, values, len(block)).astype(np.float64)
                # Each text's classes, then class 0 for its end.
                whole = np.zeros(len(words) + len(block), np.uint16)
                whole[np.arange(len(words)) + of] = classes
                edges = (block.first_word + np.arange(len(block) + 1)) * 2
                rare = np.concatenate([[0], np.cumsum(~found)])[block.first_word]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(row, len(block)) for c in others),
                        pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(whole)]),
                        pa.array(block.word_counts + 1),
                        pa.array(total(found).astype(np.int64) + (known.ends > 0)),
                        pa.array(total(log) + np.log10(known.ends + 0.5)),
                        pa.array(total(np.where(alone, 0, log - sizes[classes]))),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~found].view(np.int64))),
                    ],
                    [*others, *made],
                )

    encoded = docs.mapInArrow(encode, StructType([*(docs.schema[c] for c in others), *(StructField(*f) for f in made.items())]))
    encoded = materialize(encoded.withColumn("_row", F.monotonically_increasing_id()), spark, "markov-encoded")
    model = train(spark, encoded.where("learn").select("_classes"), known.shares, states, rounds, seed)
    chance = spark.sparkContext.broadcast(model)

    def likelihood(classes: pa.Array) -> pa.Array:
        return pa.array(chance.value.likelihood(*_sequences(classes)))

    # The words that tasks don't know: how often each was seen in training, if at all.
    rare = encoded.select("_row", F.explode("_rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_log"), F.count("n").alias("_seen"))
    log = F.coalesce("_log", F.lit(0.0))
    all_tokens = float(np.log10(known.size + 0.5 * (known.kinds + 1)))
    return (
        encoded.withColumn("_chance", F.arrow_udf(likelihood, "double")("_classes")).drop("_classes", "_rare")
        .join(rare, "_row", "left")
        .withColumn("n_tokens", F.col("_tokens"))
        .withColumn("n_known", F.col("_known") + F.coalesce("_seen", F.lit(0)))
        .withColumn("train_tokens", F.lit(known.size).cast("bigint"))
        .withColumn("base_score", F.col("_base") + log - F.col("_tokens") * all_tokens)
        .withColumn("score", F.col("_chance") + F.col("_inner") + log)
        .select(*others, *added)
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learned from four fifths of them.

    Documents whose crc32(doc_id) leaves 1 when divided by 5 are held out of learning.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1).withColumn("learn", ~F.col("held_out"))
    return score_texts(spark, docs).drop("learn")
