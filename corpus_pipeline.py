"""Prepare a training corpus: good, deduplicated, secret-free documents, mixed by source and packed.

Each stage takes the documents that the one before it wrote, and the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import line_quality, mixing, near_duplicates, packing, secret_scan
from quayside.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the line classifier rejects."""
    model = line_quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return line_quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    found = stored(secret_scan.find_candidates(docs), "secret-candidates")
    return secret_scan.redact(docs, secret_scan.train(*secret_scan.labelled_findings(found)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens into training sequences; workers still hold what earlier stages left, so they cache fewer words."""
    return packing.packed_pieces(docs, cached_words=500_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept as a table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
