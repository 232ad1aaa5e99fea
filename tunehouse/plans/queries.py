"""Warehouse jobs that run on an extract. Jobs that write tables use a scratch warehouse and read results from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunehouse.audits import inventory
from tunehouse.operators.frames import summarize
from tunehouse.plans import dimensions, incremental, layout, maintenance, refresh
from tunehouse.plans.star import (
    CATALOG_COLUMNS,
    build_catalog_lookup,
    match_plays,
    build_staged_star,
    wide_plays,
)
from tunehouse.schema import (
    ARTISTS,
    CREATE_ORDER,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    START_SECOND,
    TIME,
    USERS,
)
from tunehouse.session import materialize, scratch_folder
from tunehouse.sources import extract
from tunehouse.warehouse import Warehouse


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the raw delivery and profile its seven tables."""
    location = scratch_folder(spark, "warehouse")
    refresh.full_refresh(spark, *_raw_locations(data_dir), location)
    return inventory.profile_tables(Warehouse(spark, location), CREATE_ORDER)


def warehouse_load_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed staging with the earlier deliveries, load the next one, and report each table's growth."""
    warehouse = Warehouse.scratch(spark)
    seed_results = [
        warehouse.overwrite(
            STAGING_EVENTS, extract.read_staged_events(spark, data_dir)
        ),
        warehouse.overwrite(STAGING_SONGS, extract.read_staged_songs(spark, data_dir)),
    ]
    for table in STAR_TABLES:
        warehouse.create(table)
    refresh.load_delivery(warehouse, *_raw_locations(data_dir))
    return inventory.growth(
        warehouse, CREATE_ORDER, {result.table: result.rows for result in seed_results}
    )


def warehouse_apply_delivery(
    spark: SparkSession, data_dir: str, run_id: str = "next-delivery"
) -> DataFrame:
    """Apply the raw delivery on top of the earlier ones, retry it, and report how each table changed."""
    warehouse = Warehouse.scratch(spark)
    refresh.load_from_staged(warehouse, *_read_staging_tables(spark, data_dir))
    tables_before = {table: warehouse.read(table) for table in CREATE_ORDER}
    for _ in range(2):
        incremental.apply_delivery(warehouse, *_raw_locations(data_dir), run_id=run_id)
    return inventory.count_changes(warehouse, tables_before)


def warehouse_compact(
    spark: SparkSession, data_dir: str, file_bytes: int = maintenance.TARGET_FILE_BYTES
) -> DataFrame:
    """Append plays in weekly batches, compact them, retry two batches, and compare each play date before and after."""
    warehouse = Warehouse.scratch(spark)
    fact_table = incremental.PLAYS_BY_DATE
    warehouse.create(fact_table)
    catalog = build_catalog_lookup(
        materialize(song_catalog(spark, data_dir), "catalog")
    )
    batches = list(
        incremental.batch_by_period("week", extract.read_staged_events(spark, data_dir))
    )
    for week_start, events in batches:
        incremental.append_plays(warehouse, events, catalog, str(week_start))
    plays_before = warehouse.read(fact_table)
    maintenance.compact(warehouse, fact_table, file_bytes)
    for week_start, events in batches[:1] + batches[-1:]:
        incremental.append_plays(warehouse, events, catalog, str(week_start))
    return inventory.compaction_effect(plays_before, warehouse.read(fact_table))


def warehouse_erase_users(
    spark: SparkSession, data_dir: str, inactive_since: date = date(2025, 1, 6)
) -> DataFrame:
    """Erase users last logged before `inactive_since` from a populated warehouse, and count remaining rows and users."""
    warehouse, (events, song_records) = Warehouse.scratch(spark), _read_staging_tables(
        spark, data_dir
    )
    counts_before = {
        result.table: result.rows
        for result in refresh.load_from_staged(warehouse, events, song_records)
    }
    inactive_users = summarize(events, ["user_id"], last_seen="max(log_date)").filter(
        f"last_seen < date'{inactive_since}'"
    )
    maintenance.erase_users(warehouse, inactive_users)
    user_counts = inventory.user_counts(warehouse, CREATE_ORDER).withColumnRenamed(
        "users", "users_after"
    )
    return inventory.growth(warehouse, CREATE_ORDER, counts_before).join(
        user_counts, "table_name", "left"
    )


def warehouse_publish(
    spark: SparkSession, data_dir: str, database: str = "tunehouse_extract"
) -> DataFrame:
    """Publish the earlier deliveries and query them from another session, before and after a rebuild from raw files."""
    events, song_records = _read_staging_tables(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark,
        layout="distributed",
        buckets=layout.bucket_count(events),
        database=database,
    )
    reader_session = spark.newSession()
    location = scratch_folder(spark, "editions")
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )

    def snapshot_report(version: int) -> DataFrame:
        report = layout.published_plays_by_month(reader_session, database).selectExpr(
            f"{version} as edition", "*"
        )
        report.write.parquet(f"{location}/{version}")
        return spark.read.schema(report.schema).parquet(f"{location}/{version}")

    refresh.load_from_staged(warehouse, events, song_records)
    initial_report = snapshot_report(1)
    refresh.rebuild(warehouse, *_raw_locations(data_dir))
    return initial_report.unionByName(snapshot_report(2))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and four dimensions from staging, and count their rows and keys."""
    warehouse = Warehouse.scratch(spark)
    refresh.load_star_schema(warehouse, *_read_staging_tables(spark, data_dir))
    return inventory.key_counts(warehouse, STAR_TABLES)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension."""
    return Warehouse.scratch(spark).store(
        USERS, dimensions.users(extract.read_staged_events(spark, data_dir))
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension."""
    return Warehouse.scratch(spark).store(
        SONGS, dimensions.songs(extract.read_staged_songs(spark, data_dir))
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension."""
    return Warehouse.scratch(spark).store(
        ARTISTS, dimensions.artists(extract.read_staged_songs(spark, data_dir))
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension, with one row per event."""
    return Warehouse.scratch(spark).store(
        TIME, dimensions.time(extract.read_staged_events(spark, data_dir))
    )


def dim_time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension, deduplicated to one row per second that had an event."""
    return Warehouse.scratch(spark).store(
        TIME,
        dimensions.time(extract.read_staged_events(spark, data_dir), distinct=True),
    )


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table that events are joined to: each song's ids, title, artist name and length."""
    return build_staged_star(spark, data_dir).catalog.selectExpr(*CATALOG_COLUMNS)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the songplays fact table."""
    return Warehouse.scratch(spark).store(SONGPLAYS, _build_plays(spark, data_dir))


def songplays_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with deterministic sequential ids, starting at 0 in time order."""
    columns = ["start_time", "staging_event_id", "song_id"]
    return layout.with_dense_ids(_build_plays(spark, data_dir).select(columns)).select(
        "songplay_id", *columns
    )


def distribution_key_balance(
    spark: SparkSession, data_dir: str, num_buckets: int = 64
) -> DataFrame:
    """Measure the skew of bucketing the fact table by start second, each other foreign key, or session id."""
    plays = _build_plays(spark, data_dir).selectExpr(
        "*", f"{START_SECOND.generated} as {START_SECOND.name}"
    )
    return layout.measure_bucket_skew(
        plays,
        [START_SECOND.name, "user_id", "song_id", "artist_id", "session_id"],
        num_buckets,
    )


def songplays_time_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by weekday and hour from a co-bucketed fact table and time dimension."""
    events = extract.read_staged_events(spark, data_dir)
    warehouse = Warehouse.scratch(spark, buckets=layout.bucket_count(events))
    distinct_time = dimensions.time(events, distinct=True)
    layout.write_colocated_tables(
        warehouse,
        _build_plays(spark, data_dir),
        distinct_time,
        layout.find_hot_seconds(events),
    )
    return layout.plays_by_weekday_and_hour(warehouse)


def songplays_sorted_range_read(
    spark: SparkSession,
    data_dir: str,
    level: str = "paid",
    start_date: date = date(2024, 12, 30),
    end_date: date = date(2025, 1, 6),
) -> DataFrame:
    """Write the full fact table in sort order and read back one level and date range (`end_date` is exclusive)."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(layout.RANGE_PARTITIONED_PLAYS, _build_plays(spark, data_dir))
    return layout.read_plays(warehouse, level, start_date, end_date).drop(
        SONGPLAYS.identity
    )


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized reporting row per play."""
    return wide_plays(build_staged_star(spark, data_dir), play_id="staging_event_id")


def users_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the staged events in monthly batches and return the user dimension."""
    warehouse = Warehouse.scratch(spark)
    for month, events in incremental.batch_by_period(
        "month", extract.read_staged_events(spark, data_dir)
    ):
        incremental.upsert_users(warehouse, events, month)
    return warehouse.read_or_empty(incremental.USERS_WITH_AUDIT_COLUMNS)


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new song files into the songs from earlier deliveries and return each song with its merge action."""
    warehouse = Warehouse.scratch(spark)
    song_records = extract.read_staged_songs(spark, data_dir)
    warehouse.overwrite(SONGS, dimensions.songs(song_records))
    warehouse.overwrite(ARTISTS, dimensions.artists(song_records))
    return incremental.merge_song_files(warehouse, extract.song_files(spark, data_dir))


def songplays_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays in monthly batches, replay the last batch to simulate a retry, and summarize each play date."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(incremental.PLAYS_BY_DATE)
    catalog = build_catalog_lookup(build_staged_star(spark, data_dir).catalog)
    batches = list(
        incremental.batch_by_period(
            "month", extract.read_staged_events(spark, data_dir)
        )
    )
    for month, events in batches + batches[-1:]:
        incremental.append_plays(warehouse, events, catalog, f"{month:%Y-%m}")
    return incremental.deliveries_by_play_date(warehouse)


def songplays_late_song_backfill(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 1, 6)
) -> DataFrame:
    """Backfill a fact table built from songs delivered before `cutoff_date` and return the added and removed plays."""
    warehouse = Warehouse.scratch(spark)
    events = extract.read_staged_events(spark, data_dir)
    old_catalog = build_staged_star(spark, data_dir, cutoff_date).catalog
    new_catalog = build_staged_star(spark, data_dir).catalog
    warehouse.overwrite(
        incremental.PLAYS_WITH_LINEAGE_BY_DATE,
        match_plays(events, build_catalog_lookup(old_catalog)),
    )
    changes = incremental.backfill_plays(warehouse, events, old_catalog, new_catalog)
    return changes.select("staging_event_id", "song_id", "artist_id", "change")


def _build_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    star = build_staged_star(spark, data_dir)
    return match_plays(star.table(STAGING_EVENTS), build_catalog_lookup(star.catalog))


def _read_staging_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return extract.read_staged_events(spark, data_dir), extract.read_staged_songs(
        spark, data_dir
    )


def _raw_locations(data_dir: str) -> tuple[str, str]:
    return extract.log_location(data_dir), extract.song_location(data_dir)
