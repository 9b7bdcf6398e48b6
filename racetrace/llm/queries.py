"""Queries that run each operator with production settings on a full corpus table and return a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racetrace.llm import corpus
from racetrace.llm.chat import audit_conversations, format_conversations
from racetrace.llm.chat_template import ChatFormat
from racetrace.llm.collision_search import find_nearest_neighbours
from racetrace.llm.corpus import read_table
from racetrace.llm.entities import PII_ENTITY_KINDS
from racetrace.llm.mixing import mix_sources, build_tempered_recipe
from racetrace.llm.near_duplicates import cluster_near_duplicates
from racetrace.llm.packing import pack_documents
from racetrace.llm.quality import fit_quality_model, score_quality
from racetrace.llm.repeats import remove_repeats
from racetrace.llm.resampling import fit_importance_model, resample
from racetrace.llm.sanitising import sanitise
from racetrace.llm.sharding import assign_shards
from racetrace.llm.vector_duplicates import find_duplicate_vectors
from racetrace.llm.warc import write_pages_to_warc, parse_archived_pages
from racetrace.llm.warc_files import read_archives
from racetrace.storage.workspace import new_work_folder


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    return score_quality(
        docs, fit_quality_model(docs, corpus.read_training_labels(spark, folder))
    ).selectExpr(
        "doc_id",
        f"{corpus.HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {corpus.MIN_QUALITY_SCORE}) AS predicted",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = corpus.resolve_tokenizer_path(tokenizer_dir)
    checksum = "crc32(token_bytes) AS ids_crc32"
    return pack_documents(
        docs, tokenizer_path, corpus.EOS_TOKEN_ID, corpus.SEQUENCE_LENGTH
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records, read them back, and return each page's metadata and verification status."""
    archive_dir = new_work_folder(spark, "archives")
    write_pages_to_warc(read_table(spark, folder, "pages"), archive_dir)
    return parse_archived_pages(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "chunks",
        "verified",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).drop(
        "digest"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as repeats of earlier documents, and a digest of the rest."""
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), '[\\x09-\\x0D]\\s*| \\s+', ' '))"
    )
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shard row counts differ by at most one."""
    summaries = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
    )
    return assign_shards(summaries, corpus.NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spans of PII and of terms that disclose it, with counts by kind."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    entity_spans = "filter(spans, s -> s.kind != 'term')"
    return sanitise(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(count_spans_sql(kind.name) for kind in PII_ENTITY_KINDS),
        f"sha2({format_spans_sql(entity_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql("term"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents in the training mix and their positions. Large sources are down-weighted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, *build_tempered_recipe(docs))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether it is kept."""
    return find_duplicate_vectors(read_table(spark, folder, "embeddings"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark texts, and its rank if in the 25% sample."""
    docs = read_table(spark, folder, "documents")
    model = fit_importance_model(docs, read_table(spark, folder, "benchmark"))
    return resample(docs, model, seed=corpus.SAMPLING_SEED).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations, then return counts and digests of the parsed turns and the decoded loss-mask tokens."""
    chat_format = ChatFormat(corpus.resolve_tokenizer_path(tokenizer_dir))
    return audit_conversations(
        format_conversations(turns, chat_format), chat_format
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
