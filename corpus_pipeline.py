"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns. Edge-case rows are handled by each stage's underlying operator.
Every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from colsieve.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    read_training_labels,
)
from colsieve.llm.jaccard_join import JaccardJoin
from colsieve.llm.packing import pack_documents
from colsieve.llm.quality_classifier import extract_document_features, fit_quality_model
from colsieve.llm.quality_rules import learn_quality_rules
from colsieve.llm.secret_scan import SecretScanner
from colsieve.sources.shared import get_job_dir


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the labelled documents, then drop rejected texts and those with no words."""
    return fit_quality_model(
        extract_document_features(docs), read_training_labels(spark, sf_dir)
    ).filter(docs)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or similar to the remaining low-quality examples."""
    return learn_quality_rules(docs, read_training_labels(spark, sf_dir)).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates, including duplicate rows."""
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``, keeping every document."""
    return SecretScanner().redact(
        docs, length="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read."""
    job_dir = get_job_dir(spark, "corpus_pipeline", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{job_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.data_dir, arguments.output_dir)
