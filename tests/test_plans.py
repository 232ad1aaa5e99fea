"""Tests that physical plans include the optimizations needed for large inputs."""

import re

from tests.compare import get_query_plan
from tunehouse.analytics import queries as analytics
from tunehouse.audits import queries as audits
from tunehouse.plans import dimensions
from tunehouse.plans.star import build_staged_star
from tunehouse.schema import SONGPLAYS
from tunehouse.sources import extract, records


def test_dimension_is_partially_deduplicated_before_shuffle(spark, odd_extract):
    plan = get_query_plan(
        dimensions.songs(extract.read_staged_songs(spark, odd_extract))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_time_dimension_reads_one_column_without_shuffle(spark, odd_extract):
    plan = get_query_plan(
        dimensions.time(extract.read_staged_events(spark, odd_extract))
    )
    assert "Exchange" not in plan and "ReadSchema: struct<ts:bigint>" in plan


def test_events_are_not_shuffled_when_catalog_is_broadcast(spark, odd_extract):
    assert "hashpartitioning(song#" not in get_query_plan(
        build_staged_star(spark, odd_extract).table(SONGPLAYS)
    )


def test_events_are_aggregated_before_join_when_catalog_is_not_broadcast(
    spark, odd_extract, cluster_plans
):
    plan = get_query_plan(analytics.top_songs(spark, odd_extract))
    assert "Broadcast" not in plan
    assert re.search(
        r"HashAggregate\(keys=\[song#\d+, artist#\d+, length#\d+\], functions=\[partial_count",
        plan,
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_extract):
    plan = get_query_plan(analytics.top_songs(spark, odd_extract), "formatted")
    assert "ReadSchema: struct<artist:string,length:decimal(18,0),song:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(song), IsNotNull(artist), IsNotNull(length)]" in plan
    )


def test_filtering_parsed_lines_does_not_reparse_json(spark, odd_extract):
    parsed_df = records.parse_events(extract.log_lines(spark, odd_extract))
    assert (
        get_query_plan(records.filter_accepted(parsed_df)).count("from_json")
        == get_query_plan(parsed_df).count("from_json")
        > 0
    )
    assert "Python" not in get_query_plan(parsed_df)


def test_orphan_audit_scans_events_once_for_fact_and_once_for_keys(spark, odd_extract):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]",
        get_query_plan(audits.fk_orphans(spark, odd_extract)),
    )
    assert sum("user_id#" in columns or "ts#" in columns for columns in scans) == 2
