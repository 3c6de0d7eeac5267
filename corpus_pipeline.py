"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it kept, written as Parquet. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_documents
from tessera.llm.jaccard import similar_texts
from tessera.llm.language import fit_languages, has_letter, predict_language
from tessera.llm.mixture import mixed_documents
from tessera.llm.rows import one_row_each
from tessera.llm.substrings import remove_repeats
from tessera.sources.tables import load_table
from tessera.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with it in `lang`. Null texts and texts without a letter go."""
    model = fit_languages(spark, docs)
    # The rule by which a text has no language, applied first, so that each text is predicted once.
    return docs.where(has_letter(F.col("text"))).withColumn("lang", predict_language(F.col("text"), spark, model)["lang"])


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group whose runs of five words are 80 % the same."""
    docs = one_row_each(spark, docs)
    groups = similar_texts(spark, docs.select(F.col("doc_id").alias("id"), "text"), size=5, percent=80)
    kept = groups.where("id = component_id").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long passages that an earlier one has."""
    return remove_repeats(spark, docs, report=None)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, repeated or left out to meet the weights of their sources."""
    return mixed_documents(spark, docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the SHA-256 of what they decode to."""
    docs = encode_documents(spark, docs.select("doc_id", "lang", "source", "text"))
    return docs.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", identify_language),
    ("near copies", remove_near_copies),
    ("shared passages", remove_shared_passages),
    ("source mixture", mix_by_source),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
