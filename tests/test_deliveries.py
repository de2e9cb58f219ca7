"""Raw CSV delivery parsing and line count reconciliation. Malformed records are synthetic."""

import pytest

from centwise.errors import DataQualityError, SchemaMismatchError
from centwise.jobs import ingest
from centwise.schemas import EVENTS, GROUP_TOTALS
from centwise.sources import deliveries
from tests.comparison import collect_rows
from tests.conftest import changed_settings
from tests.frames import minutes_after_noon, create_df, write_text_file

HEADER = "row_no,group_no,total_value"
TIME = "2025-03-03T12:00:00Z"


@pytest.fixture
def small_splits(spark):
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        yield


def test_parses_each_line_independently(spark, tmp_path):
    valid = {
        "7,12.5": ("7", "12.5"),
        '"7","12,5"': ("7", "12,5"),
        ',""': (None, ""),
        '"a ""b""", c\\': ('a "b"', " c\\"),
        "\x00\x1f,#": ("\x00\x1f", "#"),
        '"' + 'x""' * 50_000 + '",1': ('x"' * 50_000, "1"),
    }
    malformed = dict.fromkeys(["7,12,5", "7", "7,1,"], "fields")
    malformed |= dict.fromkeys(
        ['"7,12', '7,1"2', '"7"x,1', ' "7",1', '"7,1,2,3'], "quotes"
    )
    lines = [f"{row_no},{line}" for row_no, line in enumerate([*valid, *malformed])]
    path = write_text_file(tmp_path / "groups.csv", HEADER, *lines)
    actual = sorted(collect_rows(deliveries.read_delivery(spark, path, GROUP_TOTALS)))
    assert [row[1:] for row in actual] == [
        (*fields, None, None) for fields in valid.values()
    ] + [
        (None, None, reason, line)
        for reason, line in zip(malformed.values(), lines[len(valid) :])
    ]


@pytest.mark.usefixtures("small_splits")
def test_splits_file_across_tasks_and_quarantines_only_malformed_rows(spark, tmp_path):
    malformed = {2: f'2,2,"{TIME},1,1', 500: f"500,500,{TIME},1,12,5"}
    lines = [malformed.get(n, f"{n},{n},{TIME},1,1") for n in range(1, 1001)]
    path = write_text_file(
        tmp_path / "events.csv", "row_no,id,event_time,group_no,weight", *lines
    )
    partition_ids_df = deliveries.read_delivery(spark, path, EVENTS).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(collect_rows(partition_ids_df))) > 4
    result = ingest.load_raw_events(spark, path, f"{tmp_path}/out")
    assert result.report == {"n_accepted": 998, "n_quarantined": 2}
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"))) == [
        (2, "quotes", malformed[2]),
        (500, "fields", malformed[500]),
    ]
    assert min(collect_rows(spark.read.parquet(f"{tmp_path}/out/events"))) == (
        1,
        1,
        minutes_after_noon(0),
        1,
        1,
    )


def test_line_count_check_detects_lines_merged_by_parser(spark, tmp_path):
    lines = "id,event_time,group_no,weight", f'1,"{TIME},1,1', f"2,{TIME},1,1"
    path = write_text_file(tmp_path / "events.csv", *lines)
    delivery_df = deliveries.read_delivery(
        spark, path, EVENTS, numbered=False, multiline=True
    )
    n_lines = deliveries.count_data_lines(spark, path)
    with pytest.raises(DataQualityError, match="of 2 lines, 0 were accepted and 1 not"):
        ingest.quarantine_events(delivery_df, f"{tmp_path}/out", n_lines)


def test_skips_only_first_header_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"\ufeff{HEADER}\r\n1,1,1\r\n\r\n  \r\n{HEADER}\r\n2,2,2"
    )
    write_text_file(tmp_path / "b.csv", HEADER)
    write_text_file(tmp_path / "c.csv")
    delivery_df = deliveries.read_delivery(spark, str(tmp_path), GROUP_TOTALS)
    assert [row[1] for row in collect_rows(delivery_df)] == ["1", "group_no", "2"]
    assert deliveries.count_data_lines(spark, str(tmp_path)) == 3


def test_multiline_mode_parses_embedded_newlines_and_detects_extra_fields(
    spark, tmp_path
):
    path = write_text_file(tmp_path / "groups.csv", HEADER, '1,"a\nb",5', "2,7,12,5")
    delivery_df = deliveries.read_delivery(spark, path, GROUP_TOTALS, multiline=True)
    assert collect_rows(delivery_df.select("row_no", "group_no")) == [
        (1, "a\nb"),
        (2, None),
    ]


def test_write_delivery_escapes_embedded_line_breaks(spark, tmp_path):
    df = create_df(
        spark, [(1, "7\r\n", "5")], "row_no LONG, group_no STRING, total_value STRING"
    )
    deliveries.write_delivery(df, f"{tmp_path}/out")
    delivery_df = deliveries.read_delivery(spark, f"{tmp_path}/out", GROUP_TOTALS)
    assert collect_rows(delivery_df) == [(1, "7␍␊", "5", None, None)]


@pytest.mark.usefixtures("small_splits")
def test_assigns_missing_row_numbers_in_file_name_and_line_order(spark, tmp_path):
    write_text_file(
        tmp_path / "b.csv", "group_no,total_value", *[f"{n},1" for n in range(3, 4000)]
    )
    write_text_file(tmp_path / "a.csv", "group_no,total_value", "1,1", "2,1")
    delivery_df = deliveries.read_delivery(
        spark, str(tmp_path), GROUP_TOTALS, numbered=False
    )
    assert sorted(collect_rows(delivery_df)) == [
        (n, str(n), "1", None, None) for n in range(1, 4000)
    ]


def test_resolves_columns_by_header_name(spark, tmp_path):
    path = write_text_file(
        tmp_path / "groups.csv", '"total_value",a.note,group_no', "5,x,1"
    )
    assert deliveries.read_by_header(spark, path, GROUP_TOTALS).first().group_no == "1"
    with pytest.raises(SchemaMismatchError, match="total_value"):
        deliveries.read_by_header(
            spark, write_text_file(tmp_path / "b.csv", "group_no"), GROUP_TOTALS
        )


def test_rejects_mismatched_column_order(spark, tmp_path):
    path = write_text_file(
        tmp_path / "groups.csv", "row_no,total_value,group_no", "1,5,1"
    )
    with pytest.raises(SchemaMismatchError, match="CSV header does not conform"):
        deliveries.read_delivery(spark, path, GROUP_TOTALS)
    write_text_file(tmp_path / "more.csv", HEADER, "2,1,5")
    with pytest.raises(Exception, match="CSV header does not conform"):
        deliveries.read_by_header(spark, str(tmp_path), GROUP_TOTALS).collect()
