"""End-to-end tests for every CLI subcommand, using synthetic input files."""

import json
import re

import pytest

from centwise import cli, schemas
from centwise.cli.streams import read_line_stream
from centwise.sources.versioned import VersionedTable
from tests.comparison import collect_rows
from tests.frames import (
    minutes_after_noon,
    collect_column,
    write_parquet_file,
    write_text_file,
)

EVENTS_HEADER = "id,event_time,group_no,weight"
TIME = "2025-03-03T12:00:00+00:00"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and asserts the exit status."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str, status: int = 0) -> None:
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    def read_output(name: str):
        table = VersionedTable(spark, f"{tmp_path}/{name}")
        return table.read() if table.version else spark.read.parquet(table.path)

    return read_output


@pytest.fixture(autouse=True)
def deliveries(tmp_path):
    write_text_file(
        tmp_path / "events.csv",
        EVENTS_HEADER,
        f"1,{TIME},1,1",
        f"2,{TIME},1,2",
        "3,,1,",
    )
    write_text_file(tmp_path / "groups.csv", "group_no,total_value", "1,10")


def test_generated_input_is_fully_allocated(run, tmp_path):
    run("generate @trial --groups 3 --events-per-group 20")
    run("allocate @trial/events @trial/groups @out")
    report = json.loads((tmp_path / "out" / "report.json").read_text())
    assert report["n_output_events"] == 60
    assert report["allocated_value"] == report["total_groups_value"]


def test_publish_and_export(run, tmp_path):
    run("publish @events.csv @groups.csv @published")
    run("export-csv @published @export --files 1")
    (csv_path,) = tmp_path.glob("export/*.csv")
    assert csv_path.read_text().splitlines() == [
        f"{EVENTS_HEADER},value",
        "3,,1,,",
        f"1,{TIME},1,1.0000,3.33",
        f"2,{TIME},1,2.0000,6.67",
    ]


def test_load_and_quarantine_commands(run, read):
    run("load-events @events.csv @typed")
    run("load-groups @groups.csv @listed")
    run("quarantine @events.csv @checked")
    run("load-raw-events @events.csv @raw")
    assert collect_column(read("raw/events"), "weight") == ["1.0000", "2.0000", None]
    assert collect_column(read("typed"), "weight") == ["1.0000", "2.0000", None]
    assert collect_rows(read("listed/groups")) == [(1, 10, 1)]
    assert collect_column(read("checked/quarantine"), "row_no") == [3]


def test_malformed_record_fails_job_without_quarantine(run, tmp_path):
    write_text_file(tmp_path / "totals.csv", "group_no,total_value", "1,12,5")
    with pytest.raises(Exception, match="has a damaged line: 1,12,5"):
        run("publish @events.csv @totals.csv @published")


def test_bonuses(run, read, tmp_path):
    write_parquet_file(
        tmp_path / "staff.parquet", [(1, "Ana", "post", 50_000)], schemas.EMPLOYEES
    )
    write_text_file(tmp_path / "rates.csv", "dept,rate", "default,2.5")
    run("bonuses @staff.parquet @rates.csv @coarse")
    run("bonuses @staff.parquet @rates.csv @exact --to-cent")
    assert collect_rows(read("coarse").union(read("exact"))) == [
        (1, "Ana", 1200),
        (1, "Ana", 1250),
    ]


def test_store_commands_show_rows_and_reject_existing_output(run, tmp_path, capsys):
    write_text_file(tmp_path / "languages.csv", "language,num_users", "Forth,12")
    run("store-table @languages.csv @table --format versioned-parquet")
    run("store-files @languages.csv @files --show 5")
    assert capsys.readouterr().out.count("Forth") == 2
    run("store-files @languages.csv @files", status=1)
    assert "exists already" in capsys.readouterr().err


def test_batch_and_streaming_word_counts_match(run, read, tmp_path):
    write_text_file(tmp_path / "lines" / "1.txt", "Öl, oil & OIL")
    run("count-words @lines @ascii")
    run("count-words @lines @unicode --unicode")
    run("stream-words @lines --output @stream --drain")
    assert sorted(collect_rows(read("stream/counts"))) == [("l", 1), ("oil", 2)]
    assert collect_column(read("ascii"), "word", "position") == ["oil", "l"]
    assert collect_column(read("unicode"), "word", "position") == ["oil", "öl"]


@pytest.mark.parametrize(
    "job", ["count-words @in @out", "stream-words @in --output @out --drain"]
)
@pytest.mark.usefixtures("many_slices")
def test_shows_most_frequent_words_first(run, tmp_path, capsys, job):
    write_text_file(tmp_path / "in" / "1.txt", "To be, or NOT to be")
    run(f"{job} --show 3")
    assert re.findall(r"([a-z]+)\| *\d", capsys.readouterr().out) == ["be", "to", "not"]


def test_socket_source_returns_streaming_df(spark):
    lines = read_line_stream(spark, "socket://feed.invalid:9999")
    assert (lines.isStreaming, lines.dtypes) == (True, [("value", "string")])


def test_streaming_ingestion_and_allocation(run, read, tmp_path):
    write_text_file(
        tmp_path / "landed" / "1.csv", EVENTS_HEADER, f"1,{TIME},1,1", "2,,1,1"
    )
    write_parquet_file(
        tmp_path / "typed" / "1.parquet",
        [(1, minutes_after_noon(0), 1, 1)],
        schemas.EVENTS,
    )
    run("stream-ingest @landed @ingest --drain")
    run("stream-allocate @typed @groups.csv @live --drain --files-per-batch 1")
    assert collect_rows(read("ingest/accepted")) == [(1, minutes_after_noon(0), 1, 1)]
    assert collect_column(read("live/allocation"), "value") == ["10.00"]


def test_incremental_table_updates(run, read, tmp_path, capsys):
    write_parquet_file(
        tmp_path / "first.parquet",
        [(9, minutes_after_noon(0), 2, 1, 1)],
        schemas.DELIVERED_EVENTS,
    )
    write_parquet_file(tmp_path / "totals.parquet", [(1, 10)], schemas.GROUP_TOTALS)
    write_text_file(
        tmp_path / "revisions.csv", "change_no,group_no,total_value", "1,1,30"
    )
    write_text_file(
        tmp_path / "corrections.csv", f"change_no,{EVENTS_HEADER}", f"1,3,{TIME},1,3"
    )
    run("create-table @first.parquet @events")
    run("append-delivery @events.csv @events")
    run("create-table @totals.parquet @totals --key group_no --mergeable")
    run("create-allocation @events @totals @ledger")
    run("merge @revisions.csv @totals")
    run("reallocate @corrections.csv @revisions.csv @ledger")
    run("show-table @totals")
    assert collect_column(read("ledger/allocation"), "value") == [
        "5.00",
        "10.00",
        "15.00",
    ]
    assert "30.00" in capsys.readouterr().out


def test_runs_named_query(run, read, data_dir):
    run(f"query top_languages {data_dir} --output @top")
    assert read("top").count() == 20


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.name)
def test_every_subcommand_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.name, "--help"])
    assert command.purpose.split()[0] in capsys.readouterr().out
