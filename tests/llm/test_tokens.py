"""Token ids and counts against the public libraries."""

from __future__ import annotations

import random

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import bpe_decode, encode_documents, round_trip
from tessera.llm.files import tokenizer_file
from tessera.llm.token_counts import token_count

# Made up for the test: odd spacing, special strings, combining marks and random letters.
TEXTS = [
    None, "", " ", "  a  b ", "Hello WORLD's don't 12,345!", "a<|endoftext|>b <|ENDOFTEXT|>", "\u03a3\u0391\u03a3 e\u0301\u00e9",
    "\u65e5\u672c \U0001f600", "\u2581x \u2581 y\u2581", "ab" * 3000, "line\n\nline\ttab", "<s> </s> <unk>", "same", "same",
]
_RANDOM = random.Random(4)
TEXTS += ["".join(_RANDOM.choices("abcdeinorst's.!?019 \n\u00e9", k=_RANDOM.randint(1, 90))) for _ in range(300)]


def test_ids_and_decoded_text_match_the_library(spark):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string").withColumnRenamed("ids", "doc_id")
    rows = encode_documents(spark, docs.withColumn("decoded", F.lit("another column"))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_a_batch_is_encoded_a_few_texts_at_a_time():
    path = tokenizer_file("word_bpe_49k.json")
    texts = pa.array([f"{'some words ' * 20_000}{i}" if i % 4 else None for i in range(40)])
    batch = pa.RecordBatch.from_arrays([texts, pa.nulls(40), pa.nulls(40)], ["text", "ids", "decoded"])
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        content = f.read()
    before, rows = pa.total_allocated_bytes(), 0
    for part in round_trip(batch, content):
        assert pa.total_allocated_bytes() - before < batch.nbytes
        for text, ids in zip(part["text"].to_pylist(), part["ids"].to_pylist()):
            assert len(ids) == (40_000 + len(library.encode(text[-2:]).ids) if text else 0)
        rows += part.num_rows
    assert rows == 40


def test_unknown_and_null_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, [-1, 10**6]), (3, [])], "k int, ids array<int>")
    got = rows.select(bpe_decode(spark, F.col("ids"), tokenizer_file("word_bpe_49k.json")).alias("t")).collect()
    assert [r["t"] for r in got] == ["", "", ""]


def test_counts_match_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "k long, t string").withColumn("n", token_count(spark, F.col("t"), path))
    assert all(r["n"] == len(library.encode(r["t"] or "")) for r in rows.collect())
    assert rows.where("false").count() == 0
