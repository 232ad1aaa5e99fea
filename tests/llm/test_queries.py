import duckdb
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal, get_query_plan
from tests.llm import made_up
from tunehouse.llm import definitions, queries

REFERENCE_SQL = {
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAINMENT,
}
JVM_ONLY_QUERIES = [
    queries.personal_data_report,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.shard_assignment,
]
SHUFFLE_FREE_QUERIES = [
    queries.license_report,
    queries.language_predictions,
    queries.quality_scores,
    queries.url_verdicts,
]
OTHER_QUERIES = [
    queries.embedding_neighbours,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return made_up.write_extract(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(query, result_on, sample_extract):
    with duckdb.connect() as conn:
        for table in made_up.TABLE_SCHEMAS:
            conn.sql(f"create view {table} as from '{sample_extract}/{table}.parquet'")
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    result_df = result_on(sample_extract)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())


@pytest.mark.parametrize(
    "query", [*OTHER_QUERIES, *JVM_ONLY_QUERIES, *SHUFFLE_FREE_QUERIES]
)
def test_empty_input_returns_no_rows(query, result_on, empty_corpus):
    result_df = result_on(empty_corpus)
    assert result_df.collect() == []
    assert query not in JVM_ONLY_QUERIES or "Python" not in get_query_plan(result_df)
    assert query not in SHUFFLE_FREE_QUERIES or "Exchange" not in get_query_plan(
        result_df
    )
