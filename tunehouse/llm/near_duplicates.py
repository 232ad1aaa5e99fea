"""Cluster near-duplicate documents by word shingle similarity using HyperMinHash.

Exact duplicates are collapsed first. The remaining texts become candidates when they share an LSH band of registers.
Each bucket is assigned a leader that is compared with all its members, which resolves a large cluster of near
duplicates in linear time. Only members still in different components are then compared pairwise, in blocks, so no
candidate is skipped and candidate pairs are never materialised. When many remain, as when unrelated documents share a
passage, shared shingle counts are first used to prune those that cannot match. Each comparison estimates similarity
from the sketches, then verifies it on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, xxhash64

from tunehouse.llm import hyperminhash
from tunehouse.llm.blocks import compare_in_blocks
from tunehouse.llm.columns import (
    document_key,
    pack_columns,
    text_bytes,
    text_digest,
    unpack_columns,
)
from tunehouse.llm.hashing import ngram_hashes, word_hashes
from tunehouse.llm.workers import map_values
from tunehouse.operators.frames import summarize
from tunehouse.operators.graph import connected_components
from tunehouse.operators.skew import LookupTable, skew_aware_join, lookup
from tunehouse.session import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    short_lived_scratch,
)

# Pairs estimated up to this far below the threshold are still verified. At similarity 0.8 this is six standard errors.
_ESTIMATE_MARGIN = 0.15

# Shingle budget for each side of a block. One sketch uses about as much memory as 100 shingles.
_BLOCK_SHINGLES = 200_000
_SKETCH_SHINGLES = 100

# Above this many followers outside a leader's largest component, pruning costs less than the comparisons it can avoid.
_CROWD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `shingle_words`-word shingle sets reach the Jaccard `similarity` threshold.

    Text is split on ASCII whitespace, and only ASCII letters are lower-cased. A text shorter than `shingle_words` forms
    a single shingle. Bands are sized for a false negative rate of about `miss_rate` at the threshold; the rate is much
    lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order."""
        words = word_hashes(text.lower().split())
        if not len(words):
            return words
        hashes = np.sort(
            np.concatenate(
                list(ngram_hashes(words, [min(self.shingle_words, len(words))]))
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, text: bytes) -> tuple[int, bytes | None]:
        """Return the distinct shingle count and the sketch registers (None if there are no shingles)."""
        hashes = self.hashes(text)
        return len(hashes), (
            hyperminhash.sketch(hashes).tobytes() if len(hashes) else None
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows by `text` and return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    The component id is the minimum id in the connected component, and that document is the one kept. Rows with no words
    or a null text or id are never linked and always kept. Duplicate rows get identical results. If one id is the
    minimum for several distinct texts, their components are merged. Other columns are ignored.
    """
    return _compute_groups(docs, config).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated by id and text."""
    duplicates = summarize(
        _compute_groups(docs, config), ["document", "kept"], copies="count(*)"
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates.filter("not kept or copies > 1"), "duplicates", repeats="any(kept)"
    )
    rows = pack_columns(docs, document=document_key())
    deduplicated = lookup(rows, duplicates.select("document"), ["document"], "anti")
    if metrics["repeats"]:
        exact_duplicates = lookup(
            rows, duplicates.filter("kept").select("document"), ["document"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            summarize(exact_duplicates, ["document"], row="min_by(row, to_json(row))")
        )
    return unpack_columns(deduplicated)


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each `document`'s component and write the result once, cleaning up the larger intermediate tables."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    output_path = scratch_folder(spark, "groups")
    with short_lived_scratch(spark):
        sketches = _build_sketches(texts, config)
        distinct_texts = _deduplicate_texts(sketches, config)
        components = _find_components(texts, distinct_texts, config)
        labels = distinct_texts.select("digest", "id").join(components, "id", "left")
        groups = skew_aware_join(sketches, labels, ["digest"], "left").selectExpr(
            "document",
            "size as n_shingles",
            "if(document.doc_id is null, null, coalesce(component, id, document.doc_id)) as component_id",
        )
        groups.write.parquet(output_path)
    stored = spark.read.schema(groups.schema).parquet(output_path)
    return stored.selectExpr("*", "document.doc_id <=> component_id as kept")


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = map_values(
        config.sketch, text_bytes("text"), "struct<size: bigint, registers: binary>"
    )
    rows = texts.select(
        document_key().alias("document"),
        text_digest("text").alias("digest"),
        sketch.alias("sketch"),
    )
    return materialize(rows.select("document", "digest", "sketch.*"), "sketches")


def _deduplicate_texts(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text that contains words, with its minimum `id`, sketch and LSH keys (`bands`)."""
    band_width = hyperminhash.max_band_width(config.similarity, config.miss_rate)

    def hash_bands(registers: bytes) -> np.ndarray:
        return hyperminhash.band_keys(
            np.frombuffer(registers, hyperminhash.REGISTER_DTYPE), band_width
        )

    eligible = sketches.filter("size > 0 and document.doc_id is not null")
    distinct = summarize(
        eligible, ["digest", "size", "registers"], id="bigint(min(document.doc_id))"
    )
    return materialize(
        distinct.withColumn(
            "bands", map_values(hash_bands, col("registers"), "array<bigint>")
        ),
        "bands",
    )


def _assign_bucket_leaders(distinct_texts: DataFrame) -> DataFrame:
    """Pair each `id` with the `leader` of every bucket it belongs to, excluding self-pairs.

    The leader is the member with the most collisions across all its buckets. In a cluster of edited copies, this is the
    document closest to their shared content.
    """
    members = distinct_texts.selectExpr("id", "explode(bands) as bucket")
    collision_counts = materialize(
        summarize(members, ["bucket"], others="count(*) - 1").filter("others > 0"),
        "crowds",
    )
    candidates = skew_aware_join(members, collision_counts, ["bucket"])
    candidates = materialize(
        candidates.selectExpr(
            "bucket", "id", "sum(others) over (partition by id) as company"
        ),
        "buckets",
    )
    leaders = materialize(
        summarize(candidates, ["bucket"], leader="min_by(id, struct(-company, id))"),
        "leaders",
    )
    followers = (
        skew_aware_join(candidates, leaders, ["bucket"])
        .filter("id != leader")
        .select("leader", "id")
        .distinct()
    )
    return materialize(followers, "followers")


def _get_candidate_features(
    texts: DataFrame, distinct_texts: DataFrame, followers: DataFrame
) -> DataFrame:
    """Return the sketch and text of every candidate."""
    candidate_ids = LookupTable.of(
        materialize(
            followers.selectExpr("explode(array(leader, id)) as id").distinct(),
            "involved",
        )
    )
    candidate_texts = candidate_ids.join(
        texts.selectExpr("bigint(doc_id) as id", "text"), ["id"], "semi"
    )
    candidate_texts = candidate_texts.select(
        "id", text_digest("text").alias("digest"), text_bytes("text").alias("text")
    )
    features = candidate_texts.join(
        candidate_ids.join(distinct_texts.drop("bands"), ["id"], "semi"),
        ["id", "digest"],
    )
    return materialize(
        features.dropDuplicates(["id", "digest"]).drop("digest"), "profiles"
    )


def _find_components(
    texts: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of every `id` in `distinct_texts` that has at least one link."""
    followers = _assign_bucket_leaders(distinct_texts)
    features = _get_candidate_features(texts, distinct_texts, followers)

    def find_links(left: DataFrame, right: DataFrame) -> DataFrame:
        return compare_in_blocks(
            left.join(features, "id"),
            right.join(features, "id"),
            "leader",
            partial(_verify_links, config),
            "src bigint, dst bigint",
            weight=f"size + {_SKETCH_SHINGLES}",
            block_weight=_BLOCK_SHINGLES,
        )

    initial_cols = "leader", "id", "id as component", "false as is_stray"
    leaders = followers.selectExpr("leader", "leader as id").distinct()
    labels = _label_linked_ids(
        materialize(
            find_links(
                leaders.selectExpr(*initial_cols), followers.selectExpr(*initial_cols)
            ),
            "links",
        )
    )

    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_members(followers, labels),
        "undecided",
        crowds="any(is_crowded)",
    )
    if metrics["crowds"]:
        candidates = _prune_candidates(
            unresolved.filter("is_crowded"), features, config
        )
        unresolved = materialize(
            unresolved.filter("not is_crowded").unionByName(candidates), "undecided"
        )
    new_links, metrics = materialize_with_metrics(
        find_links(unresolved.filter("is_stray"), unresolved),
        "bridges",
        links="count(*)",
    )
    return _merge_components(labels, new_links) if metrics["links"] else labels


def _label_linked_ids(links: DataFrame) -> DataFrame:
    """Return the connected `component` of every `id` in `links`.

    The links form star graphs, so each id is first mapped to its minimum hub id. Connected components then only need to
    be computed over the small set of hubs.
    """
    min_hubs = materialize(summarize(links, ["src"], least="min(dst)"), "nearest")
    hubs = links.selectExpr("dst as src").distinct()
    indirect_links = links.join(min_hubs, "src").selectExpr("dst as src", "least")
    hub_links = indirect_links.unionByName(
        min_hubs.join(hubs, "src", "semi")
    ).withColumnRenamed("least", "dst")
    return _merge_components(
        min_hubs.unionByName(hubs.selectExpr("src", "src as least")).toDF(
            "id", "component"
        ),
        hub_links,
    )


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by `links` and return each `id` with its updated `component`."""
    merged = materialize(
        connected_components(links).toDF("component", "merged"), "merged"
    )
    members = labels.unionByName(merged.selectExpr("component as id", "component"))
    relabelled = skew_aware_join(members, merged, ["component"], "left")
    return materialize(
        relabelled.selectExpr(
            "id", "coalesce(merged, component) as component"
        ).distinct(),
        "components",
    )


def _find_unresolved_members(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each leader's followers if they span multiple components. `is_stray` flags those outside the largest."""
    labelled = followers.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    component_sizes = summarize(labelled, ["leader", "component"], members="count(*)")
    leader_stats = summarize(
        component_sizes,
        ["leader"],
        largest="max_by(component, struct(members, component))",
        strays="sum(members) - max(members)",
    )
    unresolved = skew_aware_join(
        labelled, materialize(leader_stats.filter("strays > 0"), "mixed"), ["leader"]
    )
    return unresolved.selectExpr(
        "leader",
        "id",
        "component",
        "component != largest as is_stray",
        f"strays > {_CROWD} as is_crowded",
    )


def _prune_candidates(
    crowds: DataFrame, features: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter `crowds` to the followers that could match a follower of the same leader in another component.

    For any such pair, the intersection is at most the shingles the first document shares with other components. The
    union is at least the first document's shingles plus those of the second that are exclusive to its component. This
    gives an upper bound on Jaccard similarity, so pruning introduces no false negatives.
    """
    members = features.join(crowds.select("id", "component").distinct(), "id")
    bounds = summarize(
        _count_shared_shingles(members, config),
        ["id"],
        own="min(size - shared)",
        room=f"max(ceil(shared / {config.similarity}) - size)",
    )
    with_bounds = materialize(crowds.join(bounds, "id"), "bounds")
    min_exclusive_counts = summarize(with_bounds, ["leader"], least_own="min(own)")
    return (
        lookup(with_bounds, min_exclusive_counts, ["leader"])
        .filter("least_own <= room")
        .select(crowds.columns)
    )


def _count_shared_shingles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each member's `id`, `size` and number of shingles `shared` with another `component`."""
    hashes = map_values(
        lambda text: config.hashes(text).view(np.int64), col("text"), "array<bigint>"
    )
    hashed = members.select(
        "id",
        "size",
        "component",
        xxhash64("text").alias("wording"),
        hashes.alias("hashes"),
    )
    shingles = (
        materialize(hashed, "shingles")
        .withColumn("shingle", explode("hashes"))
        .drop("hashes")
    )
    shingle_flags = summarize(
        shingles, ["shingle"], is_shared="min(component) != max(component)"
    )
    flagged = lookup(
        shingles,
        materialize(shingle_flags.filter("is_shared"), "shared"),
        ["shingle"],
        "left",
    )
    return summarize(flagged, ["id", "wording", "size"], shared="count(is_shared)")


def _verify_links(
    config: SimilarityConfig, left: pa.Table, right: pa.Table
) -> Iterator[tuple[int, int]]:
    """Compare two blocks and return enough links between components to connect every similar pair."""
    rows = pa.concat_tables([left, right])
    ids, sizes, outside_largest = (
        rows[name].to_numpy() for name in ("id", "size", "is_stray")
    )
    components = rows["component"].to_numpy().copy()
    registers = np.frombuffer(
        b"".join(rows["registers"].to_pylist()), hyperminhash.REGISTER_DTYPE
    ).reshape(len(rows), -1)
    probabilities = hyperminhash.exponent_probabilities(sizes)
    numerator, denominator = Fraction(str(config.similarity)).as_integer_ratio()

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return config.shingles(rows["text"][row].as_py())

    def is_similar(first: set[bytes], second: set[bytes]) -> bool:
        overlap = len(first & second)
        return overlap * denominator >= numerator * (len(first) + len(second) - overlap)

    right_rows = np.arange(len(left), len(rows))
    for row in range(len(left)):
        # Rows outside the largest component appear on both sides, so order by id to compare each such pair only once.
        should_compare = (components != components[row]) & (
            ~outside_largest | (ids > ids[row])
        )
        candidates = right_rows[should_compare[right_rows]]
        estimates = hyperminhash.estimate_similarity(
            registers[row],
            probabilities[row],
            registers[candidates],
            probabilities[candidates],
        )
        for candidate in candidates[
            estimates >= config.similarity - _ESTIMATE_MARGIN
        ].tolist():
            if components[candidate] != components[row] and is_similar(
                get_shingles(row), get_shingles(candidate)
            ):
                min_label, max_label = sorted(components[[row, candidate]])
                components[components == max_label] = min_label
    label_pairs = set(
        zip(rows["component"].to_pylist(), components.tolist(), strict=True)
    )
    return (
        (old_label, new_label)
        for old_label, new_label in label_pairs
        if old_label != new_label
    )
