"""The command line: `python -m tunehouse <command> ...`. Arguments can also come from a file, as `@file`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tunehouse.analytics import audience, charts, plays, sessions, traffic
from tunehouse.audits import constraints, deliveries, inventory, matching
from tunehouse.catalog import NameTaken
from tunehouse.plans import incremental, maintenance, refresh
from tunehouse.plans.star import Star, StoredStarSchema, wide_plays
from tunehouse.schema import (
    CREATE_ORDER,
    LAYOUTS,
    QUARANTINE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from tunehouse.session import build_session
from tunehouse.sources import files
from tunehouse.sources.field_map import read_field_map
from tunehouse.sources.json_paths import InvalidPaths, read_json_paths
from tunehouse.sources.loads import LoadAborted, LoadOptions
from tunehouse.streaming.ingest import LogLoader
from tunehouse.warehouse import (
    RequiredValueMissing,
    SettingsConflict,
    Warehouse,
    generate_batch_label,
)

log = logging.getLogger(__name__)

# Reports and audits that can be run on a stored warehouse.
REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "top_songs": charts.top_songs,
    "top_artists": charts.top_artists,
    "weekly_song_chart": charts.weekly_songs,
    "top_artists_by_location": charts.artists_by_location,
    "traffic_by_hour": plays.by_hour,
    "plays_by_level": plays.by_level,
    "plays_calendar_rollup": plays.calendar_rollup,
    "plays_by_song_type": plays.by_song_type,
    "plays_by_artist_region": plays.by_artist_region,
    "artist_catalog_reach": plays.artist_reach,
    "user_listening_summary": plays.user_summary,
    "songplays_wide": wide_plays,
    "session_summary": lambda star: sessions.summarize_sessions(
        star.table(STAGING_EVENTS)
    ),
    "page_transitions": lambda star: sessions.page_transitions(
        star.table(STAGING_EVENTS)
    ),
    "song_skip_rates": lambda star: sessions.skip_rates(star.table(STAGING_EVENTS)),
    "rolling_active_users": lambda star: audience.rolling_active_users(
        star.table(STAGING_EVENTS)
    ),
    "cohort_retention": lambda star: audience.cohort_retention(
        star.table(STAGING_EVENTS)
    ),
    "upgrade_funnel": lambda star: audience.upgrade_funnel(star.table(STAGING_EVENTS)),
    "user_level_history": lambda star: audience.level_history(
        star.table(STAGING_EVENTS)
    ),
    "listens_by_platform": lambda star: audience.listens_by_platform(
        star.table(STAGING_EVENTS)
    ),
    "peak_concurrent_listens": lambda star: traffic.peak_concurrent_listens(
        star.table(STAGING_EVENTS)
    ),
    "not_null_violations": constraints.not_null_violations,
    "length_violations": lambda star: constraints.length_violations(star, CREATE_ORDER),
    "pk_duplicates": constraints.pk_duplicates,
    "fk_orphans": lambda star: constraints.fk_orphans(star.table(SONGPLAYS), star),
    "dimension_conflicts": lambda star: deliveries.dimension_conflicts(
        star.table(STAGING_EVENTS), star.table(STAGING_SONGS)
    ),
    "unmatched_listens": lambda star: matching.unmatched_listens(
        star.table(STAGING_EVENTS), star.catalog
    ),
    "ambiguous_catalog_keys": lambda star: matching.ambiguous_keys(
        star.table(STAGING_EVENTS), star.catalog
    ),
    "fuzzy_catalog_match": lambda star: matching.near_matches(
        star.table(STAGING_EVENTS), star.catalog
    ),
}

_QUERY_PACKAGES = ("sources", "plans", "audits", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tunehouse.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tunehouse").setLevel(logging.INFO)
    try:
        result_df = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (
        LoadAborted,
        RequiredValueMissing,
        SettingsConflict,
        InvalidPaths,
        NameTaken,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        decimals=args.decimals,
        layout=args.layout,
        buckets=args.buckets,
        database=args.database,
    )


def _load_options(spark: SparkSession, args: argparse.Namespace) -> LoadOptions:
    field_map = read_field_map(spark, args.field_map) if args.field_map else None
    json_paths = read_json_paths(spark, args.json_paths) if args.json_paths else None
    return LoadOptions(
        args.strict, field_map, wide_ids=not args.narrow_ids, json_paths=json_paths
    )


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.reset(_warehouse(spark, args))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    run_id = args.run_id or generate_batch_label()
    log.info("if this run stops, carry it on with --run-id %s", run_id)
    options = replace(
        _load_options(spark, args),
        event_per_file=args.event_per_file,
        song_per_line=args.song_per_line,
    )
    args.job(warehouse, args.logs, args.songs, options, run_id)
    return inventory.row_counts(
        warehouse, filter(warehouse.exists, (*CREATE_ORDER, *QUARANTINE_TABLES))
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    loader = LogLoader(_warehouse(spark, args), _load_options(spark, args))
    lines = files.stream_logs(spark, args.logs, maxBytesPerTrigger=args.batch_bytes)
    if args.every:
        (query,) = loader.start(lines, processingTime=args.every)
        query.awaitTermination()
    else:
        loader.catch_up(lines)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, args)
    tables = {table.name: table for table in warehouse.tables()}
    if missing := set(args.tables) - tables.keys():
        raise FileNotFoundError(
            f"no table {', '.join(sorted(missing))} in {warehouse.root.uri}"
        )
    for name in args.tables or tables:
        maintenance.compact(warehouse, tables[name], args.file_bytes)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in maintenance.erase_users(
        _warehouse(spark, args), spark.read.parquet(args.users)
    ):
        print(folder)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, args)
    for table in warehouse.tables():
        warehouse.register(table)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return REPORTS[args.name](StoredStarSchema(_warehouse(spark, args)))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    warehouse.create_views(
        filter(warehouse.exists, (*CREATE_ORDER, *QUARANTINE_TABLES))
    )
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.extract)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in _warehouse(spark, args).superseded():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_args.add_argument(
        "--decimals", type=int, help="digits of lengths and coordinates after the point"
    )
    warehouse_args.add_argument(
        "--layout",
        choices=LAYOUTS,
        help="how the fact and the time dimension are stored",
    )
    warehouse_args.add_argument(
        "--buckets", type=int, help="the number of buckets in the distributed layout"
    )
    warehouse_args.add_argument(
        "--database",
        help="keep the tables under their names in this database of Spark's catalog",
    )

    ingest_args = argparse.ArgumentParser(add_help=False)
    ingest_args.add_argument(
        "--logs",
        required=True,
        help="a folder of JSON-lines files, or a Parquet archive of them",
    )
    ingest_args.add_argument(
        "--strict",
        action="store_true",
        help="abort on a bad record instead of setting it aside",
    )
    mapping_group = ingest_args.add_mutually_exclusive_group()
    mapping_group.add_argument(
        "--field-map", help="a Parquet table that maps log keys to columns"
    )
    mapping_group.add_argument(
        "--json-paths", help="a JSON paths file with one path for each column"
    )
    ingest_args.add_argument(
        "--narrow-ids",
        action="store_true",
        help="reject user and session ids beyond 16 bits",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    output_args.add_argument("--rows", type=int, default=30, help="rows to print")

    parser = argparse.ArgumentParser(
        prog="tunehouse", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(**defaults)
        return subparser

    add_command(
        "reset", "drop all tables and create them empty", warehouse_args, run=_reset
    )
    for name, job, help_text in [
        (
            "load",
            refresh.load_delivery,
            "append a delivery to staging and fill the star schema",
        ),
        ("refresh", refresh.rebuild, "reset, then load"),
        (
            "apply",
            incremental.apply_delivery,
            "bring a filled warehouse up to date with a delivery, without a rebuild",
        ),
    ]:
        load_parser = add_command(
            name,
            help_text,
            warehouse_args,
            ingest_args,
            output_args,
            run=_load,
            job=job,
        )
        load_parser.add_argument(
            "--songs",
            required=True,
            help="a folder of JSON song files, or a Parquet archive of them",
        )
        load_parser.add_argument(
            "--event-per-file", action="store_true", help="each log file is one event"
        )
        load_parser.add_argument(
            "--song-per-line", action="store_true", help="the song files are JSON lines"
        )
        load_parser.add_argument(
            "--run-id",
            help="a name for this run; give it again to carry on after a stop",
        )

    watch_parser = add_command(
        "watch",
        "load log files into staging as they arrive",
        warehouse_args,
        ingest_args,
        run=_watch,
    )
    watch_parser.add_argument(
        "--every",
        help="keep running and look this often, like '1 minute'; otherwise catch up and stop",
    )
    watch_parser.add_argument(
        "--batch-bytes", type=int, default=64 << 30, help="the size of a micro-batch"
    )

    compact_parser = add_command(
        "compact",
        "merge the small files that appends have left",
        warehouse_args,
        run=_compact,
    )
    compact_parser.add_argument(
        "tables", nargs="*", metavar="TABLE", help="the tables; all if none is named"
    )
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
        help="the size of a merged file",
    )

    erase_parser = add_command(
        "erase",
        "erase users, and list the old folders that must be deleted too",
        warehouse_args,
        run=_erase,
    )
    erase_parser.add_argument(
        "--users", required=True, help="a Parquet table with the column user_id"
    )
    add_command(
        "publish",
        "enter all existing tables in the warehouse's database",
        warehouse_args,
        run=_publish,
    )

    report_parser = add_command(
        "report",
        "run a report or an audit on the warehouse",
        warehouse_args,
        output_args,
        run=_report,
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    add_command(
        "sql",
        "query the warehouse's tables in Spark SQL",
        warehouse_args,
        output_args,
        run=_sql,
    ).add_argument("statement")
    add_command(
        "superseded",
        "list the folders that no table needs any more",
        warehouse_args,
        run=_superseded,
    )

    query_parser = add_command(
        "query", "run any job on an extract", output_args, run=_query
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--extract",
        required=True,
        help="a folder with one Parquet file or folder per input table",
    )
    return parser
