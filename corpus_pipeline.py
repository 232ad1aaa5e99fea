"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Usage: `spark-submit corpus_pipeline.py EXTRACT OUTPUT`. The extract contains the `documents`, `labels` and
`benchmark` tables. Each stage consumes the previous stage's output, passes extra columns through, and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunehouse.llm import decontamination, mixing, near_duplicates, quality, sharding
from tunehouse.llm.queries import (
    MIXTURE,
    SHARDS,
    SOURCE_WEIGHTS,
    quality_model,
    read_table,
)
from tunehouse.operators.skew import is_large, ensure_parallelism
from tunehouse.session import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the extract's labels. Null text is scored as empty text."""
    return quality.keep_good_documents(docs, quality_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id in each near-duplicate group (80% similarity on five-word shingles).

    Documents with no words or a null id are never grouped and are always kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, similarity=0.8)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the extract's benchmark. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Copies keep the original id."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIXTURE)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns. Null text counts as one byte."""
    return sharding.with_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the extract's documents, materializing each result to shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    if not is_large(docs):
        # A small table has a single row group, so without repartitioning every stage would run on one core.
        docs = materialize(ensure_parallelism(docs, "doc_id"), "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "extract",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.extract), args.output)


if __name__ == "__main__":
    main()
