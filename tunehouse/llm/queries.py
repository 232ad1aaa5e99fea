"""Queries that run the corpus operators on an extract's tables. Each takes a SparkSession and the extract directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
    xxhash64,
)

from tunehouse.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    quality,
    sharding,
    url_filter,
)
from tunehouse.llm.columns import text_bytes, word_count
from tunehouse.llm.url_filter import ALLOW, BLOCK, Rule
from tunehouse.operators.skew import is_large, materialize_if_large, ensure_parallelism
from tunehouse.sources.extract import table_path

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE = mixing.MixtureConfig(scale=1.5, most_copies=2)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Flag the 25% of `doc_id` values that are held out from training for evaluation."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the extract's labels, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the built-in types, and all spans as `kind:start:end`."""

    def filter_spans(pii_type: str) -> Column:
        return F.filter("spans", lambda span: span.kind == pii_type)

    def format_spans(*pii_types: str) -> Column:
        spans = concat(*map(filter_spans, pii_types))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = _read_document_texts(spark, data_dir)
    return personal_data.with_pii_spans(docs).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in personal_data.PII_PATTERNS
        ),
        sha2(format_spans(*personal_data.PII_PATTERNS), 256).alias("base_sha256"),
        format_spans(*personal_data.PII_PATTERNS, personal_data.LEARNED_PII_TYPE).alias(
            "spans"
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and its best match, if any, with that match's Dice coefficient and offsets."""
    docs = _read_document_texts(spark, data_dir)
    matches = licenses.with_licenses(docs).withColumn("best", get("licenses", 0))
    all_licenses = (
        "array_join(sort_array(array_distinct(licenses.license)), ',') as all_licenses"
    )
    return matches.selectExpr(
        "doc_id", "best.license", "best.dice", "best.start", "best.end", all_licenses
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    predictions = language.with_language(_read_document_texts(spark, data_dir), model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "bits")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose `vec_id` is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with `predicted` = 1 if it meets the threshold."""
    score = quality_model(spark, data_dir).score("text")
    scored = _read_document_texts(spark, data_dir).select(
        "doc_id", is_held_out(), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents with at least 80% word-bigram similarity."""
    similarity_config = near_duplicates.SimilarityConfig(
        shingle_words=2, similarity=0.8
    )
    return near_duplicates.near_duplicate_groups(
        _read_document_texts(spark, data_dir), similarity_config
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size.

    `law` names the metric being balanced. `grown_shard` is null because adding a shard would shift every boundary.
    """
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        xxhash64("text").alias("key"),
    )
    sharded = sharding.with_shards(
        materialize_if_large(digests, "digests"),
        SHARDS,
        key=col("key"),
        size=col("size"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, matched item count, maximum containment and item IDs."""
    docs = _read_document_texts(spark, data_dir)
    return decontamination.with_benchmark_items(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(items) > 0 as contaminated",
        "bigint(size(items)) as n_items",
        "coalesce(array_max(items.containment), 0D) as containment",
        "array_join(cast(items.item_id as array<string>), ',') as items",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture 1.5x the corpus size, with its source's size and target."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sizes = materialize_if_large(sizes, "sizes")
    mix_plan = mixing.with_copy_counts(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIXTURE, col("size")
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL, falling back to the model when no rule matches."""
    model = url_filter.train_url_model(url_filter.build_seed_labels(spark))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.with_url_verdict(pages, model, URL_RULES).drop("url")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text`. A small table is a single row group, so it is repartitioned to use all cores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs if is_large(docs) else ensure_parallelism(docs, "doc_id")
