"""Incremental loads that keep the warehouse current between full refreshes. All jobs are idempotent."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tunehouse.operators.frames import summarize
from tunehouse.operators.ranking import nulls_last_key
from tunehouse.operators.sequence import with_sequence
from tunehouse.operators.skew import LookupTable, materialize_if_large
from tunehouse.plans import dimensions
from tunehouse.plans.refresh import stage_delivery
from tunehouse.plans.star import (
    CATALOG_COLUMNS,
    StoredStarSchema,
    build_catalog_lookup,
    match_plays,
    build_song_catalog,
)
from tunehouse.schema import (
    ARTISTS,
    CHANGED_SONGS,
    PLAY_DATE,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
    fields,
)
from tunehouse.session import materialize, short_lived_scratch
from tunehouse.sources import loads
from tunehouse.warehouse import Warehouse, generate_batch_label
from tunehouse.writer import BATCH_COLUMN, WriteResult

# The user dimension with audit columns for the months in which each row was inserted and last updated.
USERS_WITH_AUDIT_COLUMNS = USERS.variant(
    USERS.name, *fields(inserted_month="date", updated_month="date")
)

# The fact table with each play's source event id. The date-partitioned variant limits how much a backfill rewrites.
PLAYS_WITH_LINEAGE = SONGPLAYS.variant(
    SONGPLAYS.name, *fields(staging_event_id="bigint")
)
PLAYS_WITH_LINEAGE_BY_DATE = PLAYS_WITH_LINEAGE.variant(
    SONGPLAYS.name, PLAY_DATE, partitioned_by=(PLAY_DATE.name,)
)

# The fact table partitioned by play date, with each play's delivery date.
PLAYS_BY_DATE = SONGPLAYS.variant(
    "songplays_by_date",
    *fields(log_date="date"),
    PLAY_DATE,
    partitioned_by=(PLAY_DATE.name,),
)


def batch_by_period(period: str, events: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield the start date and events of each 'week' or 'month' of `log_date`, oldest first."""
    periods = summarize(events, [f"trunc(log_date, '{period}')"], last="max(log_date)")
    for start_date, end_date in sorted(periods.collect()):
        yield start_date, events.filter(
            f"log_date between date'{start_date}' and date'{end_date}'"
        )


def merge_dimension(target: DataFrame, source: DataFrame, table: Table) -> DataFrame:
    """Upsert `source` (one row per key) into the `target` dimension and add an `action` column.

    A source row is 'inserted' if its key is new. A target row is 'updated' only if the source row sorts before it,
    which keeps the record that a full rebuild from staging would choose. Extra target columns pass through.
    """
    (key,) = table.key
    source = source.selectExpr(
        key,
        "true as _offered",
        *(f"{name} as _new_{name}" for name in table.attributes),
    )
    source_sorts_first = nulls_last_key(
        [f"_new_{name}" for name in table.attributes]
    ) < nulls_last_key(table.attributes)
    action = (
        when(isnull("_stored"), "inserted")
        .when(col("_offered") & source_sorts_first, "updated")
        .otherwise("unchanged")
    )
    joined = (
        target.withColumn("_stored", lit(True))
        .join(source, key, "full")
        .withColumn("action", action)
    )
    merge_exprs = {
        name: f"if(action = 'unchanged', {name}, _new_{name}) as {name}"
        for name in table.attributes
    }
    return joined.selectExpr(
        *(merge_exprs.get(name, name) for name in target.columns), "action"
    )


def upsert_users(warehouse: Warehouse, events: DataFrame, month: date) -> WriteResult:
    """Upsert the users from one month of `events` into the user dimension."""
    merged = merge_dimension(
        warehouse.read_or_empty(USERS_WITH_AUDIT_COLUMNS),
        dimensions.users(events),
        USERS,
    )
    audit_exprs = [
        f"if(action = '{action}', date'{month}', {action}_month) as {action}_month"
        for action in ("inserted", "updated")
    ]
    return warehouse.overwrite(
        USERS_WITH_AUDIT_COLUMNS, merged.selectExpr(*USERS.columns, *audit_exprs)
    )


def merge_song_files(
    warehouse: Warehouse, song_files: DataFrame, batch: str | None = None
) -> DataFrame:
    """Stage a delivery of song files and merge it into songs and artists. Return all songs with their `action`."""
    batch = batch or generate_batch_label()
    loads.load_songs(warehouse, song_files, batch=batch)
    song_records = warehouse.read_batch(STAGING_SONGS, batch)
    songs = materialize(
        merge_dimension(
            warehouse.read_or_empty(SONGS), dimensions.songs(song_records), SONGS
        ),
        "songs",
    )
    artists = merge_dimension(
        warehouse.read_or_empty(ARTISTS), dimensions.artists(song_records), ARTISTS
    )
    warehouse.overwrite(SONGS, songs)
    warehouse.overwrite(ARTISTS, artists)
    return songs


def append_plays(
    warehouse: Warehouse, events: DataFrame, catalog: LookupTable, batch: str
) -> WriteResult | None:
    """Append plays, including late arrivals, to their play date partitions. Repeating a `batch` is a no-op."""
    return warehouse.append(PLAYS_BY_DATE, match_plays(events, catalog), batch)


def deliveries_by_play_date(warehouse: Warehouse) -> DataFrame:
    """Count the plays, source batches and late-arriving plays in each play date partition."""
    return summarize(
        warehouse.read(PLAYS_BY_DATE, with_batch=True),
        ["play_date"],
        plays="count(*)",
        batches=f"count(distinct {BATCH_COLUMN})",
        late_plays="count_if(log_date > play_date)",
    )


def backfill_plays(
    warehouse: Warehouse,
    events: DataFrame,
    old_catalog: DataFrame,
    new_catalog: DataFrame,
) -> DataFrame:
    """Backfill a fact table built from `old_catalog` to reflect `new_catalog`, and return each play's `change`.

    Only songs whose catalog entry changed are rematched. Their plays are compared with the stored ones, so unchanged
    plays keep their ids and a rerun is a no-op.
    """
    return _reconcile_plays(
        warehouse,
        PLAYS_WITH_LINEAGE,
        events,
        new_catalog,
        _find_changed_songs(old_catalog, new_catalog),
    )[0]


def apply_delivery(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    options: loads.LoadOptions = loads.PERMISSIVE_OPTIONS,
    run_id: str | None = None,
) -> list[WriteResult]:
    """Incrementally load one raw delivery into all tables of a populated warehouse and return the write results.

    The delivery is staged and merged into the dimensions. Historical events are rematched only against songs whose
    catalog entry changed. The delivery's own plays are written last, so the run is complete once the fact table has
    committed `run_id`. Resume an interrupted delivery with the same id before applying the next one.
    """
    run_id = run_id or generate_batch_label()
    if warehouse.holds(SONGPLAYS, run_id):
        return []
    old_catalog = StoredStarSchema(warehouse).catalog
    results = stage_delivery(warehouse, log_location, song_location, options, run_id)
    events = warehouse.read_batch(STAGING_EVENTS, run_id)
    song_records = warehouse.read_batch(STAGING_SONGS, run_id)
    incoming = {
        USERS: dimensions.users(events),
        SONGS: dimensions.songs(song_records),
        ARTISTS: dimensions.artists(song_records),
    }
    with short_lived_scratch(warehouse.spark):
        merged = {
            table: materialize(
                merge_dimension(warehouse.read(table), df, table), table.name
            )
            for table, df in incoming.items()
        }
        # Write the changed songs first, because a retry cannot detect them once the dimensions are updated.
        new_catalog = build_song_catalog(merged[SONGS], merged[ARTISTS])
        warehouse.append(
            CHANGED_SONGS, _find_changed_songs(old_catalog, new_catalog), run_id
        )
        for table, df in merged.items():
            updated_keys = df.filter("action = 'updated'").select(*table.key)
            results.append(
                warehouse.replace_rows(
                    table, updated_keys, df.filter("action != 'unchanged'")
                )
            )
        results.append(warehouse.append(TIME, dimensions.time(events), run_id))

        historical_events = warehouse.read(STAGING_EVENTS, with_batch=True).filter(
            col(BATCH_COLUMN) != run_id
        )
        changed_song_ids = warehouse.read_batch(CHANGED_SONGS, run_id)
        results.append(
            _reconcile_plays(
                warehouse, SONGPLAYS, historical_events, new_catalog, changed_song_ids
            )[1]
        )
        results.append(
            warehouse.append(
                SONGPLAYS,
                match_plays(events, build_catalog_lookup(new_catalog)),
                run_id,
            )
        )
    return [result for result in results if result]


def _find_changed_songs(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    entries = old_catalog.selectExpr(*CATALOG_COLUMNS).unionByName(
        new_catalog.selectExpr(*CATALOG_COLUMNS)
    )
    return (
        summarize(entries, CATALOG_COLUMNS, sides="count(*)")
        .filter("sides = 1")
        .select("song_id")
        .distinct()
    )


def _reconcile_plays(
    warehouse: Warehouse,
    fact_table: Table,
    events: DataFrame,
    catalog: DataFrame,
    song_ids: DataFrame,
) -> tuple[DataFrame, WriteResult | None]:
    """Reconcile stored plays of `song_ids` with `events` matched to `catalog`. Return the changes and write result.

    Missing plays are appended, and only parts that contain a removed play are rewritten.
    """
    song_lookup = LookupTable.of(materialize(song_ids, "changed-songs"))
    catalog_lookup = build_catalog_lookup(
        song_lookup.join(catalog, ["song_id"], "left_semi")
    )

    def number_duplicates(plays: DataFrame, id_column: str) -> DataFrame:
        """Assign sequence numbers to duplicate plays so that the two sides compare as multisets."""
        play_structs = plays.selectExpr(
            f"struct({', '.join(fact_table.data_columns)}) as play",
            f"{id_column} as id",
        )
        return with_sequence(
            materialize_if_large(play_structs, "plays"), ["play"], ["id"]
        )

    existing = number_duplicates(
        song_lookup.join(warehouse.read(fact_table), ["song_id"], "left_semi"),
        "songplay_id",
    )
    expected = number_duplicates(
        match_plays(events, catalog_lookup), "staging_event_id"
    ).withColumnRenamed("id", "event_id")
    unmatched = existing.join(expected, ["play", "step"], "full").filter(
        "id is null or event_id is null"
    )
    changes = unmatched.selectExpr(
        "id as songplay_id", "play.*", "if(id is null, 'added', 'removed') as change"
    )
    changes = materialize(changes, "play-changes")
    removed_ids = changes.filter("change = 'removed'").select("songplay_id")
    return changes, warehouse.replace_rows(
        fact_table, removed_ids, changes.filter("change = 'added'")
    )
