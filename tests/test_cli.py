"""End-to-end CLI tests, from synthetic JSON input to printed reports."""

import pytest

from tests import made_up
from tunehouse import cli
from tunehouse.plans.star import StoredStarSchema
from tunehouse.schema import SONGPLAYS, STAGING_EVENTS
from tunehouse.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory with raw files, an argument file pointing to them, and a warehouse refreshed from them."""
    base_dir = tmp_path_factory.mktemp("cli")
    for name, text in [
        ("logs", f"{made_up.make_log_line()}\n{made_up.make_log_line()}\n{{bad"),
        ("songs", made_up.make_song_file()),
    ]:
        (base_dir / name / "2025").mkdir(parents=True)
        (base_dir / name / "2025" / "one.json").write_text(text)
    (base_dir / "places").write_text(
        "".join(
            f"--{name}={base_dir / name}\n" for name in ("warehouse", "logs", "songs")
        )
    )
    assert cli.main(["refresh", f"@{base_dir}/places"]) == 0
    return base_dir


def test_report_and_sql_commands_print_results(folder, capsys):
    assert cli.main(["report", "top_songs", f"--warehouse={folder}/warehouse"]) == 0
    assert (
        cli.main(
            [
                "sql",
                "select line_no, reason from event_rejects",
                f"--warehouse={folder}/warehouse",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|S1|Rain|Ana|2|" in stdout and "|3|malformed|" in stdout


def test_all_reports_resolve_against_warehouse(spark, folder):
    star = StoredStarSchema(Warehouse(spark, f"{folder}/warehouse"))
    assert all(report(star).columns for report in cli.REPORTS.values())


def test_strict_load_fails_on_malformed_input_and_preserves_tables(spark, folder):
    assert cli.main(["load", f"@{folder}/places", "--strict"]) == 1
    assert Warehouse(spark, f"{folder}/warehouse").read(SONGPLAYS).count() == 2


def test_watch_is_idempotent_and_superseded_paths_are_listed_after_reset(
    spark, folder, tmp_path, capsys, new_run
):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        assert (
            cli.main(["watch", f"--warehouse={tmp_path}", f"--logs={folder}/logs"]) == 0
        )
    assert warehouse.read(STAGING_EVENTS).count() == 2
    previous_path = warehouse.path(STAGING_EVENTS)
    new_run()
    assert (
        cli.main(["reset", f"--warehouse={tmp_path}"])
        == cli.main(["superseded", f"--warehouse={tmp_path}"])
        == 0
    )
    assert (
        warehouse.read(STAGING_EVENTS).isEmpty()
        and previous_path in capsys.readouterr().out.splitlines()
    )


def test_query_command_writes_parquet_output(spark, odd_extract, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "top_songs",
                f"--extract={odd_extract}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_apply_compact_publish_and_erase_workflow(spark, folder, tmp_path):
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (
        cli.main(["reset", warehouse_arg])
        == cli.main(["apply", f"@{folder}/places", warehouse_arg])
        == 0
    )
    assert (
        cli.main(["compact", "songplays", warehouse_arg]) == 0
        and warehouse.files(SONGPLAYS).count() == 1
    )
    assert cli.main(["publish", warehouse_arg, "--database=from_cli"]) == 0
    assert spark.table("from_cli.songplays").count() == 2
    warehouse.read(SONGPLAYS).write.parquet(f"{tmp_path}/users")
    assert cli.main(["erase", warehouse_arg, f"--users={tmp_path}/users"]) == 0
    assert spark.table("from_cli.songplays").isEmpty()
    assert (
        cli.main(["reset", warehouse_arg, "--decimals=3"])
        == cli.main(["compact", "mistyped", warehouse_arg])
        == 1
    )
