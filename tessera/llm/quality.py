"""Quality rules for texts: repetition and length, and bands of n-gram perplexity.

Perplexity comes from a modified Kneser-Ney model over four characters in a row, of any script.
Spark counts them in all texts, in a table that grows with these. Each occurrence is judged by
all others, else a garbled text would vouch for itself. Tasks hold the common runs of characters;
the log-probabilities of rare ones are joined to the texts that have them.
Each language has its own band: texts far below it are monotonous, texts far above it garbled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import TextBlock, distinct, mix, shingle_hashes, text_blocks
from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize

ORDER = 4
#: Bits of a character's code point.
BITS = 21
#: Runs of characters that each task holds at most.
COMMON = 1 << 20
_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])

FEATURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_grams bigint, log_perplexity double"
)


def characters(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, white space as 32, and where each text starts among them, and the end."""
    at = np.flatnonzero(block.data & 0xC0 != 0x80)
    codes = block.data[at].astype(np.int64)
    codes[(codes >= 9) & (codes <= 13)] = 32
    wide = np.flatnonzero(codes >= 0xC0)
    lead = codes[wide]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    lead &= 0x7F >> size
    for k in range(1, ORDER):
        more = size > k
        lead[more] = lead[more] << 6 | block.data[np.minimum(at[wide[more]] + k, len(block.data) - 1)] & 0x3F
    codes[wide] = lead
    return codes, np.searchsorted(at, block.offsets)


def letter_grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each run of four characters within a text: its hash, the first three packed, and the last; and each text's number of runs."""
    codes, edges = characters(block)
    ends = np.repeat(edges[1:], np.diff(edges))
    starts = np.flatnonzero(np.arange(len(codes)) + ORDER <= ends)
    context = codes[starts] << 2 * BITS | codes[starts + 1] << BITS | codes[starts + 2]
    last = codes[starts + 3]
    grams = mix(context.view(np.uint64) ^ mix(last.view(np.uint64))).view(np.int64)
    return grams, context, last, np.maximum(np.diff(edges) - ORDER + 1, 0)


def count_letter_grams(texts: DataFrame) -> DataFrame:
    """Runs of four characters in all texts of the only column: gram (a hash), context, last and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                grams, context, last, _ = letter_grams(block)
                first, like = distinct(grams)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[first]), pa.array(context[first]), pa.array(last[first]), pa.array(np.bincount(like, minlength=len(first)))],
                    ["gram", "context", "last", "n"],
                )

    found = texts.mapInArrow(count, "gram bigint, context bigint, last bigint, n bigint")
    return found.groupBy("gram", "context", "last").agg(F.sum("n").alias("n"))


def letter_chances(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Each run of four characters in the texts of the only column: gram, context, last, n, chance and held.

    chance: modified Kneser-Ney probability of the last character after the three before it. held: the same
    from counts that lack one occurrence of the run.
    """
    ship_package(spark)
    tables = [materialize(count_letter_grams(texts), spark, "letter-grams")]
    for order in range(ORDER - 1, 0, -1):  # in how many ways a shorter run is continued to the left
        shorter = F.col("context").bitwiseAND((1 << BITS * (order - 1)) - 1).alias("context")
        tables.append(materialize(tables[-1].groupBy(shorter, "last").agg(F.count("*").alias("n")), spark, "letter-grams"))
    even = F.lit(1 / max(tables[-1].count(), 1))
    lower = None
    for order, table in enumerate(reversed(tables), 1):
        of = [max(k, 1) for k in table.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()]
        y = of[0] / (of[0] + 2 * of[1])
        off = [0.0, *(float(np.clip(k - (k + 1) * y * of[k] / of[k - 1], 0.1, k)) for k in (1, 2, 3))]
        cut = lambda n: F.array(*map(F.lit, off))[F.least(n, F.lit(3)).cast("int")]
        n, fewer = F.col("n"), F.col("n") - 1
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum(cut(n)).alias("spread"))
        rows = table.join(contexts, "context")
        if lower is None:
            rows = rows.withColumns({"_chance": even, "_held": even})
        else:
            rows = rows.withColumn("_context", F.col("context").bitwiseAND((1 << BITS * (order - 2)) - 1))
            rows = rows.join(lower.select(F.col("context").alias("_context"), "last", F.col("chance").alias("_chance"), F.col("held").alias("_held")), ["_context", "last"])
        # A run that occurs once is gone without that occurrence, and so is one way to continue the shorter run.
        below = F.when(n == 1, F.col("_held")).otherwise(F.col("_chance"))
        held = (fewer - cut(fewer) + (F.col("spread") - cut(n) + cut(fewer)) * below) / F.nullif(F.col("total") - 1, F.lit(0))
        chance = (n - cut(n) + F.col("spread") * F.col("_chance")) / F.col("total")
        lower = materialize(rows.select(*table.columns, chance.alias("chance"), F.coalesce(held, below).alias("held")), spark, "letter-chances")
    return lower


def common_from(chances: DataFrame) -> int:
    """The smallest power of two that at most COMMON runs occur as often as."""
    least, total = 1 << 62, 0
    for digits, n in sorted(chances.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True):
        total += n
        if total > COMMON:
            break
        least = 1 << (digits - 1)
    return least


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    text = np.searchsorted(block.offsets, starts, "right") - 1
    # A line starts at each text's start and after each break; a break that ends a text opens an empty line.
    ends = np.minimum(np.append(starts[1:], len(block.data)), block.offsets[np.minimum(text + 1, len(block))])
    ends = np.where((ends > starts) & (block.data[np.maximum(ends - 1, 0)] == 10), ends - 1, ends) if len(block.data) else ends
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = mix(block.hash_ranges(starts, ends) + text.astype(np.uint64))
    first, _ = distinct(keys)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def _repeated_words(block: TextBlock, size: int = 3) -> np.ndarray:
    """Words within runs of three that their text has twice or more."""
    words, text = block.word_hashes(), block.text_of_word()
    out = np.zeros(len(words), bool)
    if len(words) >= size:
        runs = np.flatnonzero(text[size - 1 :] == text[: 1 - size])
        keys = mix(shingle_hashes(words, size)[runs] + text[runs].astype(np.uint64))
        _, like = distinct(keys)
        twice = runs[np.bincount(like)[like] > 1] if len(runs) else runs
        for k in range(size):
            out[twice + k] = True
    return np.bincount(text[out], minlength=len(block))


def text_features(text: Column, spark: SparkSession, grams: np.ndarray, logs: np.ndarray) -> Column:
    """Counts of a text column, as a struct: FEATURES without the last, log_sum and rare.

    grams: sorted hashes of runs of four characters; logs: their log-probabilities, which log_sum adds up.
    rare has the text's other runs. Null counts as empty.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast((grams, logs))
    fields = FEATURES.rsplit(", ", 1)[0] + ", log_sum double, rare array<bigint>"

    def measure(texts: pa.Array) -> pa.Array:
        common, values = shared.value
        parts, rare = [[] for _ in range(7)], [pa.array([], pa.list_(pa.int64()))]
        for _, block in text_blocks(texts):
            in_word = np.zeros(len(block.data) + 1, np.int8)
            in_word[block.starts] += 1
            np.add.at(in_word, block.ends, -1)
            found, _, _, n = letter_grams(block)
            first, like = distinct(found)
            wanted = found[first]
            at = np.searchsorted(common, wanted)
            known = np.append(common, 0)[at] == wanted
            known &= at < len(common)
            sums = np.concatenate([[0.0], np.cumsum(np.where(known, np.append(values, 0.0)[at], 0.0)[like])])
            others = np.concatenate([[0], np.cumsum(~known[like])])
            edges = np.concatenate([[0], np.cumsum(n)])
            rare.append(pa.ListArray.from_arrays(pa.array(others[edges], pa.int32()), pa.array(found[~known[like]])))
            for part, column in zip(parts, (
                block.word_counts,
                block.sum_by_text((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & (block.data & 0xC0 != 0x80)),
                block.sum_by_text(_SYMBOL[block.data]),
                _repeated_lines(block),
                _repeated_words(block),
                n,
                np.diff(sums[edges]),
            )):
                part.append(column)
        columns = [np.concatenate(p) if p else np.zeros(0) for p in parts]
        return pa.StructArray.from_arrays(
            [*(pa.array(c.astype(np.int64)) for c in columns[:-1]), pa.array(columns[-1], pa.float64()), pa.concat_arrays(rare)],
            [f.split()[0] for f in fields.split(", ")],
        )

    return F.arrow_udf(measure, f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")(text)


def judge_texts(spark: SparkSession, docs: DataFrame, width: float = 2.75, steady: int = 1000) -> DataFrame:
    """Rows of `docs` (text, lang and any other columns) with FEATURES, base_failed and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated runs of three. Other texts are
    kept when their log-perplexity lies within `width` interquartile ranges of their language's median;
    for texts under `steady` letters the band is wider, as their perplexity varies more by chance.
    Null languages form a group of their own. log_perplexity is null for texts under four characters.
    """
    chances = letter_chances(spark, docs.select("text")).select("gram", "n", F.log("held").alias("log"))
    least = common_from(chances)
    common = chances.where(F.col("n") >= least).select("gram", "log").toPandas().sort_values("gram")
    features = text_features(F.col("text"), spark, common["gram"].to_numpy(np.int64), common["log"].to_numpy(np.float64))
    names = [f.split()[0] for f in FEATURES.split(", ")]
    docs = docs.drop(*names, "base_failed", "kept").withColumn("_features", features)
    docs = docs.select("*", "_features.*").drop("text", "_features").withColumn("_row", F.monotonically_increasing_id())
    docs = materialize(docs, spark, "text-quality")
    rare = docs.select("_row", F.explode("rare").alias("gram")).join(chances.where(F.col("n") < least), "gram")
    rare = rare.groupBy("_row").agg(F.sum("log").alias("_rare"))
    logs = F.col("log_sum") + F.coalesce("_rare", F.lit(0.0))
    docs = docs.drop("rare").join(rare, "_row", "left").withColumn("log_perplexity", -logs / F.nullif("n_grams", F.lit(0)))
    docs = materialize(docs.drop("_row", "_rare", "log_sum"), spark, "text-perplexity")
    quartiles = docs.groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("log_perplexity", F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias("_quartiles")
    )
    docs = docs.join(quartiles, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    off = F.abs(F.col("log_perplexity") - F.col("_quartiles")[1])
    band = width * (F.col("_quartiles")[2] - F.col("_quartiles")[0]) * F.sqrt(F.greatest(F.lit(1.0), steady / F.col("n_grams")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(off <= band, F.lit(True)))
        .drop("_lang", "_quartiles")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality features of every document, and whether it is worth training on."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge_texts(spark, docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )
