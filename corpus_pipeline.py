"""Build packed training sequences from raw documents: filter, deduplicate, mask PII, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the document schema.

    spark-submit corpus_pipeline.py CORPUS_FOLDER TARGET_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, size, struct, when

from racetrace.llm import corpus
from racetrace.llm.frames import stored
from racetrace.llm.mixing import (
    select_mix_documents,
    interleave_blocks,
    build_tempered_recipe,
)
from racetrace.llm.near_duplicates import drop_near_duplicates
from racetrace.llm.packing import assemble_sequences, pack_documents
from racetrace.llm.quality import fit_quality_model, score_quality
from racetrace.llm.sanitising import sanitise
from racetrace.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    Long texts are scored without truncation, and the threshold is inclusive. Duplicate rows and rows with a null id are
    scored like any other. Extra columns are preserved regardless of name. Empty input yields empty output.
    """
    model = fit_quality_model(docs, corpus.read_training_labels(spark, sf_dir))
    scored = score_quality(_select_with_document_struct(docs, "text"), model)
    return scored.where(scored.score >= corpus.MIN_QUALITY_SCORE).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null and empty texts count as duplicates of each other, and long texts are compared without truncation. Identical
    rows collapse to one. Null ids sort last. Extra columns are preserved. Empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute ``n_chars`` where the text changed.

    All rows are kept, including duplicates and those with a null id. Null and empty texts are unchanged, and long texts
    are scanned in full. Extra columns are preserved regardless of name. Empty input yields empty output.
    """
    wrapped = _select_with_document_struct(docs, "text")
    masked = sanitise(
        wrapped.withColumn("document", wrapped.document.withField("text", lit("")))
    )
    document = masked.document.withField("text", masked.text)
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("text")).otherwise(
            masked.document.n_chars
        )
        document = document.withField("n_chars", n_chars)
    return masked.select(document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents using tempered weights that downsample large sources. This determines each source's share.

    A null source is treated as its own source, and text is ignored. Rows with the same id and source are kept or
    dropped together. Extra columns are preserved regardless of name. Empty input yields empty output.
    """
    return select_mix_documents(docs, build_tempered_recipe(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return the token ids as pieces of sequences, numbered in mix order.

    Each source is packed in space-filling curve order, so similar documents are adjacent and only its last sequence can
    be partially filled. In any prefix of the output, every source is less than one sequence from its overall share.

    A null or empty text becomes a single EOS token, and a long text spans several sequences. All rows are packed,
    including duplicates and those with a null id or source. Extra columns are ignored. Empty input yields no pieces.
    """
    tokenizer_path = corpus.resolve_tokenizer_path()
    pieces = pack_documents(
        docs,
        tokenizer_path,
        corpus.EOS_TOKEN_ID,
        corpus.SEQUENCE_LENGTH,
        per_source=True,
    )
    return interleave_blocks(stored(pieces, "pieces"), "sequence_id")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operator outputs cannot overwrite its fields."""
    return docs.select(struct("*").alias("document"), *columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the padded sequences")
    arguments = parser.parse_args()
    packed = run(build_session(), arguments.corpus)
    assemble_sequences(
        packed, corpus.EOS_TOKEN_ID, corpus.SEQUENCE_LENGTH
    ).write.parquet(arguments.target)
