"""Small model files, read once by Spark and sent to the tasks."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("TOKENIZER_DIR is not set: name the folder of vocabulary files or pass a path")
    return os.path.join(folder, name)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Content of a small file, on this machine or in any store that Spark reads."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
