"""Test reading CSV logs from table rows, landing directories and standalone files.

The malformed lines are synthetic test data.
"""

import pytest
from pyspark.errors import PySparkException

from kerf import Inputs
from kerf.sources import csv_log
from kerf.sources.csv_log import (
    extract_bad_lines,
    delivered_lines,
    extract_events,
    parse_lines,
    validate_files,
)
from kerf.sources.landing import LandingFolder, read_event_log
from tests.support import (
    CSV_HEADER,
    FORWARD_PASS,
    assert_matches_sql,
    at,
    to_csv_text,
    make_synced_file,
    events,
    make_dataframe,
    write_landing_file,
    read_input,
    tuples,
)

EVENT_COLUMNS = ("ts", "program", "x", "y", "feed_override", "user_name", "machine")


def parse(spark, *contents: str):
    files = [
        make_synced_file(file_id, content) for file_id, content in enumerate(contents)
    ]
    return parse_lines(delivered_lines(make_dataframe(spark, "log_files", files)))


def test_resolves_columns_by_name(spark):
    standard_csv = f"{CSV_HEADER}\n{at(0)},A,1,2,90,OP,M\n"
    reordered_csv = f'\ufeffUSER,Z_POS,Y_POS,"X_POS",FRO,MACHINE,G-CODE,DATE_TIME\r\nOP,7,2,1,90,M,A,{at(0)}'
    actual = tuples(
        extract_events(parse(spark, standard_csv, reordered_csv)), *EVENT_COLUMNS
    )
    assert actual == [(at(0), "A", 1, 2, 90, "OP", "M")] * 2


def test_quoting_and_missing_values(spark):
    lines = [
        f'{at(0)},"a, 3/4"" \\",NaN,"2",fast,NA, M ',
        f'{at(1)},a"b"c,+1.,-.5e1,,"null",""',
        f"{at(2)},short",
        ",undated,1,1,1,OP,M",
    ]
    assert tuples(
        extract_events(parse(spark, "\n".join([CSV_HEADER, *lines]))), *EVENT_COLUMNS
    ) == [
        (at(0), 'a, 3/4" \\', None, 2, None, None, " M "),
        (at(1), 'a"b"c', 1, -5, None, None, None),
        (at(2), "short", None, None, None, None, None),
    ]


def test_reports_reason_and_line_number_for_malformed_lines(spark):
    lines = [
        "",
        f"{at(0)},A,1,1,1,OP,M,extra",
        f'{at(0)},"A,1',
        CSV_HEADER,
        f"{at(0)},A,1;5,1,1,OP,M",
    ]
    parsed_df = parse(
        spark, "\n".join([CSV_HEADER, *lines]), f"DATE_TIME,USER\n{at(0)},OP"
    )
    assert tuples(
        extract_bad_lines(parsed_df), "file_id", "line_no", "reason", "line"
    ) == [
        (0, 3, "shape", lines[1]),
        (0, 4, "shape", lines[2]),
        (0, 5, "time", CSV_HEADER),
        (0, 6, "position", lines[4]),
        (1, 2, "header", f"{at(0)},OP"),
    ]


def test_accepts_header_only_file_and_rejects_empty_file(spark):
    validation_df = validate_files(parse(spark, CSV_HEADER, ""))
    assert tuples(validation_df, "file_id", "missing_columns", "accepted") == [
        (0, "", True),
        (1, "DATE_TIME,G-CODE,X_POS,Y_POS,USER,MACHINE", False),
    ]


def test_chunking_preserves_line_numbers(spark, fleet, monkeypatch):
    monkeypatch.setattr(csv_log, "LINES_PER_CHUNK", 7)
    lines_df = delivered_lines(Inputs(spark, fleet).log_files)
    assert_matches_sql(extract_events(parse_lines(lines_df)), fleet, "read_event_log")


def test_landing_files_read_in_small_splits_match_log_files_table(
    spark, fleet, configure, tmp_path
):
    files = read_input(fleet, "log_files")
    for index, file in enumerate(files):
        write_landing_file(tmp_path, file | {"file_name": f"copy {index} ñ.csv"})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    parsed_df = parse_lines(LandingFolder(spark, str(tmp_path)).lines())

    assert_matches_sql(extract_events(parsed_df), fleet, "read_event_log")
    assert_matches_sql(
        extract_bad_lines(parsed_df).drop("synced_on"), fleet, "quarantine_bad_lines"
    )
    assert_matches_sql(
        validate_files(parsed_df).drop("synced_on", "file_name"),
        fleet,
        "validate_log_files",
    )


def test_invalid_landing_file_name_raises(spark, tmp_path):
    (tmp_path / "stray.csv").write_text(to_csv_text(events(FORWARD_PASS)))
    with pytest.raises(PySparkException, match="stray.csv"):
        LandingFolder(spark, str(tmp_path)).lines().collect()


def test_read_event_log_supports_custom_timestamp_format(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(f"{CSV_HEADER}\n02/01/2025 08:00,A,1,2,90,OP,M\n,A,1,2,90,OP,M\n")
    log_df = read_event_log(spark, str(path), site_id=7, time_format="dd/MM/yyyy HH:mm")
    assert tuples(log_df, "site_id", "line_no", "ts") == [(7, 2, at(0))]


def test_read_event_log_raises_on_invalid_timestamp(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(to_csv_text(events(FORWARD_PASS)) + "yesterday,A,1,2,90,OP,M\n")
    with pytest.raises(PySparkException, match="Bad time in line 7"):
        read_event_log(spark, str(path)).filter("ts IS NOT NULL").collect()
