"""Readers for the tables in a corpus directory, and production settings shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from racetrace.session import configure

# Hold out 20% of the documents from training to evaluate the quality classifier.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
MIN_QUALITY_SCORE = 0.3

EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
NUM_SHARDS = 40
SAMPLING_SEED = 7

_TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels``, ``embeddings`` or ``pages`` from ``<name>.parquet``."""
    return configure(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the document labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILENAME
    )
