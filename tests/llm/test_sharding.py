import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, to_multiset, read_input_rows
from tests.llm.made_up import with_extra_columns, make_df, numbered
from tunehouse.llm import queries
from tunehouse.llm.sharding import with_shards, write_shards

KEYED_DOCS_SCHEMA = "doc_id bigint, site string, bytes bigint"


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("task_rows", [1_000_000, 40])
def test_shards_are_balanced_and_sorted_with_skewed_key(spark, task_rows):
    rng = random.Random(7)
    sites = [None, "é😀\"'", *(f"site{i}" for i in range(3000))]
    rows = [
        (n, rng.choice(sites) if n % 3 else "site5", rng.randint(1, 9 if n % 2 else 99))
        for n in range(9000)
    ]
    sharded_df = with_shards(
        make_df(spark, rows, KEYED_DOCS_SCHEMA),
        8,
        col("site"),
        col("bytes"),
        task_rows=task_rows,
    )
    shards = group_by_shard(sharded_df.collect())

    mean_size = sum(size for _, _, size in rows) / 8
    assert [
        sum(row.bytes for row in shard) for shard in shards.values()
    ] == pytest.approx([mean_size] * 8, rel=0.011)
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1], row[0]))
    assert [row[:3] for shard in shards.values() for row in shard] == sorted_rows


def test_sharding_colocates_duplicates_and_ignores_input_partitioning(spark):
    docs_df = numbered(spark, [f"text {i % 4000}" for i in range(8000)])
    sharded_rows = with_shards(docs_df, 3).collect()
    assert len({(row.text, row.shard) for row in sharded_rows}) == 4000
    assert_rows_equal(with_shards(docs_df.repartition(7), 3), sharded_rows)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "a"), (3, "b" * 500_000), *[(4, "same")] * 50]
    docs_df = with_extra_columns(
        make_df(spark, rows), "shard", "size", "range", "place"
    )
    write_shards(with_shards(docs_df, 16), str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert set(group_by_shard(stored_rows)) <= set(range(16))
    assert to_multiset(
        (row.doc_id, row.text, row.size) for row in stored_rows
    ) == to_multiset((*row, "extra") for row in rows)


def test_shard_assignment_on_sample_extract(spark, sample_extract):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(sample_extract, "documents")
    }
    rows = queries.shard_assignment(spark, sample_extract).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    assert sizes == pytest.approx(
        [sum(sizes) / 16] * 16, abs=max(row.size for row in rows)
    )
