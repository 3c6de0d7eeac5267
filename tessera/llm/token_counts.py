"""Number of tokens of every text under a SentencePiece model.

Arrow batches are cut into blocks of about equal bytes. Texts are split where no
piece of the model can reach across, before each run of spaces; the library encodes
a block's new parts in one call, and only lengths come back.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.llm.files import read_bytes
from tessera.llm.kept import kept
from tessera.llm.pieces import PieceTable, sums
from tessera.llm.words import BLOCK_BYTES, byte_ranges, text_bytes
from tessera.session import ship_package
from tessera.sources.tables import load_table

SPACE = "▁"  # how the library writes a space; in a text it means one, too
_PART = re.compile(" +[^ ]*")


class _Counter:
    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table = PieceTable(self._encode)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        #: Whether a text can be split before its runs of spaces.
        self.splits = (
            rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces and not any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces)
        )

    def _encode(self, parts: list[str]) -> list[list[int]]:
        # The library puts a space before what it encodes, so a part leaves out its first.
        # A lone space can't be given to it that way; it is what "a " has more than "a".
        found = self.library.encode([p[1:] for p in parts], num_threads=1)
        lone = len(self.library.encode("a ")) - len(self.library.encode("a"))
        return [[0] * lone if p == " " else ids for p, ids in zip(parts, found)]

    def parts(self, text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(SPACE, " ")
        return _PART.findall(f" {text}") if self.splits else [f" {text}"]

    def counts(self, texts: list[str]):
        split = [self.parts(t) for t in texts]
        numbers = self.table.numbers([p for parts in split for p in parts])
        return sums(self.table.lengths[numbers], [len(parts) for parts in split])


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Number of tokens of a text column, as a long, without begin and end tokens.

    Nulls and empty texts have 0. Special strings inside a text are ordinary text,
    as in the library.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_bytes(spark, model_path))

    def count(texts: pa.Array) -> pa.Array:
        _, offsets = text_bytes(texts)
        out = []
        with kept(("counter", hash(model.value)), lambda: _Counter(model.value)) as counter:
            for row, end in byte_ranges(offsets, BLOCK_BYTES):
                out.extend(counter.counts([t or "" for t in texts[row:end].to_pylist()]))
        return pa.array(out, pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def document_token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than `limit`."""
    from tessera.llm.files import tokenizer_file

    docs = load_table(spark, folder, "documents")
    n = token_count(spark, F.col("text"), model_path or tokenizer_file("piece_bpe_32k.model"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), n.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
