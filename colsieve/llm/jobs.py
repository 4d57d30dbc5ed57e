"""Jobs that run each corpus operator on a full table, replacing large outputs with digests.

The digests make it cheap to compare two runs, or a run with the output of another tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.estate import DataEstate
from colsieve.llm.byte_bpe import ByteBpe
from colsieve.llm.corpus import (
    held_out,
    read_documents,
    resolve_tokenizer_path,
    read_training_labels,
)
from colsieve.llm.embedding_dedup import group_near_duplicate_vectors
from colsieve.llm.jaccard_join import JaccardJoin
from colsieve.llm.license_scan import scan_licenses
from colsieve.llm.packing import pack_documents
from colsieve.llm.quality_classifier import (
    ACCEPTANCE_THRESHOLD,
    extract_document_features,
    fit_quality_model,
)
from colsieve.llm.quality_rules import learn_quality_rules
from colsieve.llm.secret_scan import SECRET_FORMATS, SecretScanner
from colsieve.llm.token_counts import count_tokens
from colsieve.llm.token_ids import ids_crc32
from colsieve.llm.token_store import read_token_store, write_token_store
from colsieve.sources.shared import get_job_dir


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin(DataEstate(spark, data_dir).read("documents")).groups()


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and highest confidence.

    The ``base`` columns cover only detections from pinned signatures.
    """
    scanned = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    pinned_detections = F.filter("licenses", lambda detection: detection.pinned)

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(pinned_detections).cast("long").alias("n_base"),
        F.array_min(pinned_detections.first_word).alias("first_word"),
        F.array_max(pinned_detections.first_word).alias("last_word"),
        format_labels(pinned_detections).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.expr("coalesce(array_max(licenses.confidence), 0D) AS score"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return group_near_duplicate_vectors(DataEstate(spark, data_dir).read("embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    features = extract_document_features(read_documents(spark, data_dir))
    model = fit_quality_model(features, read_training_labels(spark, data_dir))
    score = model.score_statistics("statistics")
    scored = features.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def token_store_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, length and checksum."""
    store_dir = get_job_dir(spark, "token_store", output_dir)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(
        DataEstate(spark, data_dir).read("documents"), tokenizer_path, store_dir
    )
    checksum = ids_crc32("token_ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each document chunk."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, with_ids=False
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report the digests of its token ids and decoded bytes."""
    codec = ByteBpe(
        spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and the results of the base and learned quality rules."""
    documents = read_documents(spark, data_dir)
    rules = learn_quality_rules(documents, read_training_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.apply(documents).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document without exposing their values.

    ``base_sha256`` covers only the known secret formats.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    known_kinds = [secret_format.kind for secret_format in SECRET_FORMATS]
    scanned = SecretScanner().scan(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
