"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH with 2-stable projections.

Each hash table partitions the unit vectors into buckets using a randomly oriented and shifted grid (Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions"). A query probes its own bucket, then adjacent
buckets in order of distance to their boundaries (Lv et al., "Multi-Probe LSH"). Candidates from all tables are merged
and ranked by exact cosine similarity.

Vectors and probes are co-partitioned by bucket, so neither side is broadcast. Skewed buckets are split into blocks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from tunehouse.llm.blocks import compare_in_blocks
from tunehouse.llm.workers import map_batches, map_values
from tunehouse.operators.frames import summarize
from tunehouse.operators.ranking import top_per_group
from tunehouse.operators.skew import ensure_parallelism
from tunehouse.session import materialize, materialize_with_metrics

# Slot width in standard deviations of a projection, and the resulting collision probability for unrelated vectors.
_SLOT_WIDTH = 3.0
_SLOT_COLLISION_PROBABILITY = 0.63

_BUCKET_ROWS = 64
_BLOCK_NUMBERS = 1 << 19

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TuningConfig:
    """Settings for tuning the LSH index.

    Ground truth is computed by brute force over all rows for up to `sample_queries` queries. Tuning selects the finest
    buckets, then the fewest probes (at most `max_probes` in each of the `tables`), that reach the target `recall`.
    """

    recall: float = 0.97
    tables: int = 4
    max_probes: int = 256
    sample_queries: int = 200
    seed: int = 0


@dataclass(frozen=True)
class HashTables:
    """Hash functions for all LSH tables, with the number of `probes` per table and the measured `recall`.

    A bucket key is the table's `salt` plus the dot product of the slot indices and `weights`, so the key of an adjacent
    bucket takes a single addition to compute.
    """

    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    salt: np.ndarray
    probes: int
    recall: float = 1.0

    @classmethod
    def drawn(
        cls, config: TuningConfig, functions: int, dimensions: int, slot_width: float
    ) -> HashTables:
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, functions)
        directions = rng.normal(size=(*shape, dimensions)) / slot_width
        weights = rng.integers(1 << 63, size=shape)
        salt = rng.integers(1 << 63, size=config.tables)
        return cls(directions, rng.random(shape), weights, salt, config.max_probes)

    def buckets(self, vectors: Sequence[Sequence[float]]) -> np.ndarray:
        """Return the bucket keys, with one row per vector and one column per table."""
        return self._keys(self._positions(vectors))

    def probe_order(self, vector: Sequence[float]) -> np.ndarray:
        """Return the buckets to probe, one row per table, ordered by total squared distance to the boundaries crossed."""
        position = self._positions([vector])[0]
        keys = self._keys(position)[:, None]
        costs = np.zeros((len(position), 1))
        for slot_offset, weight in zip(
            (position % 1).T[:, :, None], self.weights.T[:, :, None], strict=True
        ):
            keys = np.hstack([keys, keys - weight, keys + weight])
            costs = np.hstack(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2]
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys

    def _positions(self, vectors: Sequence[Sequence[float]]) -> np.ndarray:
        return (
            np.einsum(
                "vd,tfd->vtf",
                _normalize_vectors(vectors, self.directions.shape[2]),
                self.directions,
            )
            + self.offsets
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.weights).sum(
            axis=-1
        ) + self.salt


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Return the approximate `k` nearest `vectors` for each query as `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs require `vec_id` and `embedding`; other columns are ignored. Results exclude the query's own id, break
    ties by ascending id, and count duplicate ids once. Queries with fewer than `k` candidates fall back to brute force.
    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Shorter vectors are zero-padded.
    """
    rows = _filter_valid_vectors(vectors)
    valid_queries, metrics = materialize_with_metrics(
        _filter_valid_vectors(queries), "queries", dimensions="max(size(vector))"
    )
    count, dimensions = rows.selectExpr("count(*)", "max(size(vector))").first()
    dimensions = max(dimensions or 1, metrics["dimensions"] or 1)
    tables = _fit_hash_tables(rows, valid_queries, count, dimensions, k, config)
    log.info(
        "%d hashes and %d probes per table: recall %.3f",
        tables.offsets.shape[1],
        tables.probes,
        tables.recall,
    )

    # Group buckets into cells of half a block, so each query vector is shuffled once per cell rather than per bucket.
    num_cells = max(
        1, math.ceil(2 * count * dimensions * config.tables / _BLOCK_NUMBERS)
    )
    results = materialize(
        _rank_candidates(
            _build_probes(valid_queries, tables, num_cells),
            _build_index(rows, tables, num_cells),
            k,
        ),
        "neighbours",
    )
    complete = results.filter(f"rank = {k}").selectExpr("query_id as id")
    incomplete, metrics = materialize_with_metrics(
        valid_queries.join(complete, "id", "anti"), "unanswered", queries="count(*)"
    )
    if not metrics["queries"]:
        return results
    return results.join(
        incomplete.selectExpr("id as query_id"), "query_id", "anti"
    ).unionByName(_brute_force_search(incomplete, rows, k))


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Like `nearest_neighbours`, but compare every query with every row, in blocks. Use this to measure recall."""
    return _brute_force_search(
        _filter_valid_vectors(queries), _filter_valid_vectors(vectors), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr("bigint(vec_id) as id", "embedding as vector")
    is_finite = "forall(vector, x -> x is not null and abs(x) < double('Infinity'))"
    return rows.filter(
        f"id is not null and {is_finite} and exists(vector, x -> x != 0)"
    )


def _fit_hash_tables(
    rows: DataFrame,
    queries: DataFrame,
    count: int,
    dimensions: int,
    k: int,
    config: TuningConfig,
) -> HashTables:
    sample = (
        queries.dropDuplicates(["id"])
        .orderBy(xxhash64("id"))
        .limit(config.sample_queries)
    )
    sample = materialize(sample, "sample")
    # Small enough to broadcast and collect: at most k rows per sampled query.
    ground_truth = _brute_force_search(sample, rows, k).join(
        sample.selectExpr("id as query_id", "vector as query"), "query_id"
    )
    ground_truth = rows.join(
        broadcast(ground_truth.withColumnRenamed("vec_id", "id")), "id"
    ).dropDuplicates(["query_id", "id"])
    pairs = sorted(ground_truth.select("query_id", "id", "query", "vector").collect())
    if not pairs:
        return HashTables.drawn(config, 0, dimensions, _SLOT_WIDTH)

    query_vectors = {pair.query_id: pair.query for pair in pairs}
    neighbours = [pair.vector for pair in pairs]
    stddev = math.sqrt(
        _normalize_vectors([*query_vectors.values(), *neighbours], dimensions)
        .var(axis=0)
        .sum()
    )
    num_hashes = max(
        0, math.ceil(math.log(_BUCKET_ROWS / count, _SLOT_COLLISION_PROBABILITY))
    )
    # The loop terminates: with zero hash functions, each table is a single bucket containing every neighbour.
    while True:
        tables = HashTables.drawn(
            config, num_hashes, dimensions, _SLOT_WIDTH * max(stddev, 1e-6)
        )
        probe_orders = {
            query_id: tables.probe_order(query)
            for query_id, query in query_vectors.items()
        }
        probe_counts = np.array(
            list(
                map(
                    _probes_needed,
                    (probe_orders[pair.query_id] for pair in pairs),
                    tables.buckets(neighbours),
                )
            )
        )
        num_probes = np.sort(probe_counts)[
            math.ceil(config.recall * len(probe_counts)) - 1
        ]
        if num_probes <= config.max_probes:
            return replace(
                tables,
                probes=int(num_probes),
                recall=np.mean(probe_counts <= num_probes),
            )
        num_hashes -= 1


def _probes_needed(order: np.ndarray, buckets: np.ndarray) -> float:
    """Return the number of probes per table needed to reach one of a row's `buckets`, or infinity if none is probed."""
    hits = np.flatnonzero((order == buckets[:, None]).any(axis=0))
    return hits[0] + 1 if len(hits) else math.inf


def _build_index(rows: DataFrame, tables: HashTables, num_cells: int) -> DataFrame:
    buckets = map_batches(
        lambda vectors: list(tables.buckets(vectors)), col("vector"), "array<bigint>"
    )
    entries = materialize(rows.withColumn("buckets", buckets), "index").selectExpr(
        "*", "explode(buckets) as bucket"
    )
    return entries.selectExpr(
        "id", "vector", "bucket", f"pmod(bucket, {num_cells}) as cell"
    )


def _build_probes(queries: DataFrame, tables: HashTables, num_cells: int) -> DataFrame:
    def group_probes_by_cell(vector: list[float]) -> list[tuple[int, list[int]]]:
        buckets_by_cell: dict[int, list[int]] = {}
        for bucket in tables.probe_order(vector).T.ravel().tolist():
            buckets_by_cell.setdefault(bucket % num_cells, []).append(bucket)
        return list(buckets_by_cell.items())

    cell_probes = map_values(
        group_probes_by_cell,
        col("vector"),
        "array<struct<cell: bigint, probes: array<bigint>>>",
    )
    return materialize(
        ensure_parallelism(queries, "id").withColumn("visits", cell_probes), "probes"
    ).selectExpr("id", "vector", "inline(visits)")


def _brute_force_search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    probes = queries.selectExpr("*", "0L as cell", "array(0L) as probes")
    return _rank_candidates(
        probes, rows.selectExpr("*", "0L as cell", "0L as bucket"), k
    )


def _rank_candidates(probes: DataFrame, index: DataFrame, k: int) -> DataFrame:
    candidates = compare_in_blocks(
        probes,
        index,
        "cell",
        partial(_nearest_in_block, k),
        "query_id bigint, vec_id bigint, score double",
        weight="size(vector) + if(probes is null, 1, size(probes))",
        block_weight=_BLOCK_NUMBERS,
    )
    deduplicated = summarize(candidates, ["query_id", "vec_id"], score="max(score)")
    ranked = top_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _nearest_in_block(
    k: int, probes: pa.Table, entries: pa.Table
) -> Iterator[tuple[int, int, float]]:
    """Yield each query's top `k` matches among the block's rows in the buckets it probes."""
    ids, first_indices, row_indices = np.unique(
        entries["id"].to_numpy(), return_index=True, return_inverse=True
    )
    buckets, bucket_indices = np.unique(
        entries["bucket"].to_numpy(), return_inverse=True
    )
    vectors = [
        *entries["vector"].take(first_indices).to_numpy(),
        *probes["vector"].to_numpy(),
    ]
    rows, queries = np.split(
        _normalize_vectors(vectors, max(map(len, vectors))), [len(ids)]
    )
    for query_id, query, probe_keys in zip(
        probes["id"].to_pylist(), queries, probes["probes"].to_numpy(), strict=True
    ):
        positions = np.searchsorted(buckets, probe_keys).clip(max=len(buckets) - 1)
        is_probed = np.zeros(len(buckets), bool)
        is_candidate = np.zeros(len(ids), bool)
        is_probed[positions[buckets[positions] == probe_keys]] = True
        is_candidate[row_indices[is_probed[bucket_indices]]] = True
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        # Unlike matmul, einsum's rounding does not depend on row position, so identical vectors get identical scores.
        scores = np.einsum("rd,d->r", rows[candidates], query).clip(-1, 1)
        for best in np.argsort(-scores, kind="stable")[:k]:
            yield query_id, ids[candidates[best]], scores[best]


def _normalize_vectors(
    vectors: Sequence[Sequence[float]], dimensions: int
) -> np.ndarray:
    """Return the vectors as L2-normalised float64 rows, rescaling first to avoid overflow or underflow when squaring."""
    rows = np.zeros((len(vectors), dimensions))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("rd,rd->r", rows, rows))[:, None]
