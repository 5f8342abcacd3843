"""Tests for fleet log ingestion: arrival order, corrected files, date formats and report reissues.

Lines containing "garbage" are intentionally malformed.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from kerf.distributed.scope import KeyScope
from kerf.jobs import daily
from kerf.jobs.daily import DailyRun, run_daily_report, load_fleet_log
from kerf.jobs.fleet_log import FleetLog
from kerf.jobs.reissue import ReissueJob
from kerf.schema import SITE_DAY
from kerf.sources.csv_log import delivered_lines
from kerf.sources.inputs import Inputs
from kerf.sources.time_formats import TimeFormats
from tests.support import (
    DAY,
    CSV_HEADER,
    FORWARD_PASS,
    RETURN_PASS,
    to_csv_text,
    day,
    make_synced_file,
    events,
    get_file_mtimes,
    make_dataframe,
    make_watermark,
    site,
    tuples,
    write_inputs,
)


@pytest.fixture
def lines(spark):
    return lambda *files: delivered_lines(make_dataframe(spark, "log_files", files))


@pytest.fixture
def log(spark, tmp_path) -> FleetLog:
    return FleetLog(
        spark,
        str(tmp_path / "log"),
        make_dataframe(spark, "machine_log", events(FORWARD_PASS)),
    )


def read_ingested_rows(log: FleetLog) -> list[tuple]:
    day_scope = KeyScope.of(
        log.spark.sql(f"SELECT 1L AS site_id, DATE '{DAY}' AS report_date"), SITE_DAY
    )
    return tuples(
        log.read_days(day_scope).filter("file_id IS NOT NULL"), "file_id", "x"
    )


def test_deduplication_prefers_earlier_file_even_if_it_arrives_late(log, lines):
    log.take_in(
        lines(
            make_synced_file(
                2, to_csv_text(events([(20, 1), (21, 2), FORWARD_PASS[0]]))
            )
        )
    )
    log.take_in(lines(make_synced_file(1, to_csv_text(events([(20, 1), (20, 1)])))))
    assert read_ingested_rows(log) == [(1, 1), (1, 1), (2, 2)]


def test_rejected_and_withdrawn_files_are_excluded_from_reads_and_deduplication(
    log, lines
):
    rejected_file = make_synced_file(
        1, to_csv_text(events([(20, 1), (21, 2)])) + "garbage\n"
    )
    corrected_file = make_synced_file(1, to_csv_text(events([(20, 1), (22, 3)])))
    log.take_in(
        lines(rejected_file, make_synced_file(2, to_csv_text(events([(20, 1)]))))
    )
    assert read_ingested_rows(log) == [(2, 1)]
    assert (
        tuples(log.rejected(), "file_id")
        == tuples(log.bad_lines(), "file_id")
        == [(1,)]
    )

    log.take_in(lines(corrected_file))
    assert read_ingested_rows(log) == [(1, 1), (1, 3)]
    assert log.rejected().isEmpty() and log.bad_lines().isEmpty()

    log.withdraw(log.files().filter("file_id = 1"))
    log.take_in(lines(corrected_file))
    assert read_ingested_rows(log) == [(2, 1)]


def test_detects_best_matching_date_format_per_file(log, lines):
    dates_by_file = {
        1: ["2025-03-04", "2025-03-05", "03/06/2025"],
        2: ["03/04/2025"],
        3: ["03/04/2025", "13/04/2025"],
        4: ["2025/03/04", "2025/03/05", "2025-03-06"],
        5: ["31/31/2025"],
        6: ["03/04/2025"],
    }
    csv_by_file = {
        n: "\n".join(
            [CSV_HEADER, *(f"{date} 08:00:00,A,0,0,100,OP,M" for date in dates)]
        )
        for n, dates in dates_by_file.items()
    }
    formats = TimeFormats({6: "dd/MM/yyyy HH:mm:ss"}, detect=True)
    log.take_in(
        lines(
            *(make_synced_file(n, text, site_id=n) for n, text in csv_by_file.items())
        ),
        formats,
    )
    march_ts = datetime.datetime(2025, 3, 4, 8)
    april_ts = datetime.datetime(2025, 4, 3, 8)
    assert tuples(
        log.files(), "file_id", "date_format", "events", "bad_lines", "first_ts"
    ) == [
        (1, "yyyy-MM-dd", 2, 1, march_ts),
        (2, "MM/dd/yyyy", 1, 0, march_ts),
        (3, "dd/MM/yyyy", 2, 0, april_ts),
        (4, "yyyy/MM/dd", 2, 1, march_ts),
        (5, None, 0, 1, None),
        (6, "dd/MM/yyyy HH:mm:ss", 1, 0, april_ts),
    ]
    assert tuples(log.bad_lines(), "file_id", "line_no", "reason") == [
        (1, 4, "time"),
        (4, 4, "time"),
        (5, 2, "time"),
    ]


def test_file_with_non_default_date_format_is_scanned_once(spark, log, lines):
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    # The errors in these lines are synthetic.
    csv_lines = [
        "13/04/2025 08:00:00,A,0,0,100,OP,M",
        "14/04/2025 08:00:00,A,left,0,100,OP,M",
        "04/15/2025 08:00:00,A,0,0,100,OP,M",
        "2025-04-16 08:00:00,A,left,0,100,OP,M",
        ",A,left,0,100,OP,M",
        ",A,0,0,100,OP,M",
        "13/04/2025 08:00:00,A,0,0,100,OP,M,extra",
    ]
    lines_df = lines(make_synced_file(1, "\n".join([CSV_HEADER, *csv_lines])))
    log.take_in(
        lines_df.mapInArrow(count_lines, lines_df.schema), TimeFormats(detect=True)
    )
    assert lines_read.value == 8
    assert tuples(log.files(), "date_format", "events", "undated_lines") == [
        ("dd/MM/yyyy", 1, 1)
    ]
    reasons = {3: "position", 4: "time", 5: "time", 6: "position", 8: "shape"}
    expected = [
        (line_no, reason, csv_lines[line_no - 2]) for line_no, reason in reasons.items()
    ]
    assert tuples(log.bad_lines(), "line_no", "reason", "line") == expected


def test_daily_run_scans_history_once(spark, lines, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history_df = make_dataframe(spark, "machine_log", events(FORWARD_PASS))
    log = FleetLog(
        spark,
        str(tmp_path / "log"),
        history_df.mapInArrow(count_rows, history_df.schema),
    )
    log.take_in(
        lines(make_synced_file(1, to_csv_text(events(FORWARD_PASS + RETURN_PASS))))
    )
    job = DailyRun(spark, str(tmp_path / "output"), str(tmp_path / "state"))
    job.run(
        log,
        make_dataframe(spark, "site_settings", [site()]),
        make_dataframe(spark, "sync_marks", [make_watermark(day(1))]),
    )
    assert tuples(job.overview(), "cycles") == [(2,)]
    assert rows_read.value == len(FORWARD_PASS)


def test_site_catches_up_without_reprocessing_completed_work(
    spark, tmp_path, monkeypatch
):
    accepted_file = make_synced_file(
        1, to_csv_text(events(FORWARD_PASS + RETURN_PASS)) + f"{DAY} 09:00:00,,,,,,\n"
    )
    input_dir = write_inputs(
        tmp_path / "input",
        machine_log=events(FORWARD_PASS)
        + events(FORWARD_PASS, site_id=2)
        + events([(0, 0)], ts=None),
        log_files=[
            accepted_file,
            accepted_file,
            make_synced_file(2, f"{CSV_HEADER}\ngarbage\n", 2),
            make_synced_file(3, "", 2),
        ],
        site_settings=[site(1), site(2)],
        sync_marks=[make_watermark(day(1)), make_watermark(day(1), 2)],
    )
    dirs = (input_dir, str(tmp_path / "output"), str(tmp_path / "state"))
    run_daily_report(spark, *dirs, documents=False)
    log = load_fleet_log(Inputs(spark, input_dir), dirs[2])
    log.withdraw(log.rejected())
    processed_file_ids = []

    def spy_delivered_lines(files_df):
        processed_file_ids.extend(tuples(files_df, "file_id"))
        return delivered_lines(files_df)

    monkeypatch.setattr(daily, "delivered_lines", spy_delivered_lines)
    provenance_df = run_daily_report(
        spark, *dirs, documents=False, attempt=2
    ).provenance(log)
    assert tuples(
        provenance_df, "site_id", "cycles", "attempt", "log_rows", "messages"
    ) == [
        (1, 2, 1, 11, 1),
        (2, 1, 2, 5, 1),
    ]
    assert tuples(log.files(), "file_id") == [(1,)]
    assert processed_file_ids == [(2,), (3,)]
    assert not any("/output/detail/" in path for path in provenance_df.inputFiles())
    assert all("/state/log/" in path for path in log.files().inputFiles())


def test_changed_days_are_rebuilt_once_even_after_crash(
    spark, log, lines, crash, tmp_path
):
    settings_df = make_dataframe(spark, "site_settings", [site(1), site(2)])
    daily_run = DailyRun(spark, str(tmp_path / "output"), str(tmp_path / "state"))
    daily_run.run(
        log,
        settings_df,
        make_dataframe(
            spark, "sync_marks", [make_watermark(day(3)), make_watermark(day(1), 2)]
        ),
    )
    progress_mtimes = get_file_mtimes(tmp_path / "state/progress")
    late_events = (
        events(RETURN_PASS)
        + events(FORWARD_PASS, day(2), user_name="ADMIN")
        + events(FORWARD_PASS, day(3))
    )
    log.take_in(
        lines(
            make_synced_file(1, to_csv_text(late_events)),
            make_synced_file(2, to_csv_text(events(FORWARD_PASS)), 2),
            make_synced_file(3, "", 2),
        )
    )

    job = ReissueJob(daily_run, log, settings_df)
    with crash(before_writing=daily_run.store.outbox):
        job.changed_days()
    job.changed_days()
    columns = (
        "report_date",
        "has_report",
        "added_rows",
        "previous_cycles",
        "cycles",
        "requeued",
        "messages",
    )
    assert tuples(job.overview(), *columns) == [
        (DAY, True, 5, 1, 2, True, 1),
        (day(1), False, 0, 0, 0, False, 1),
        (day(2), True, 5, 0, 0, True, 1),
    ]
    assert tuples(
        daily_run.store.outbox.read().filter(F.col("site_id") == 2), "has_report"
    ) == [(False,)]
    mtimes_before = get_file_mtimes(tmp_path)
    job.changed_days()
    with pytest.raises(ValueError, match="has not reported"):
        job.one_day(1, day(3))
    assert get_file_mtimes(tmp_path) == mtimes_before

    job.one_day(1, day(1))
    assert daily_run.store.outbox.read().filter("requeued").count() == 3
    assert get_file_mtimes(tmp_path / "state/progress") == progress_mtimes


def test_run_without_files_and_reissue_each_scan_history_once(spark, lines, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history_rows = (
        events(FORWARD_PASS)
        + events(FORWARD_PASS, day(1))
        + events([(0, 0)], ts=None)
        + events([(1, 1)], machine=None)
    )
    history_df = make_dataframe(spark, "machine_log", history_rows)
    log = FleetLog(
        spark,
        str(tmp_path / "log"),
        history_df.mapInArrow(count_rows, history_df.schema),
    )
    settings_df = make_dataframe(spark, "site_settings", [site()])
    daily_run = DailyRun(spark, str(tmp_path / "output"), str(tmp_path / "state"))
    daily_run.run(
        log, settings_df, make_dataframe(spark, "sync_marks", [make_watermark(day(2))])
    )
    assert rows_read.value == len(history_rows)

    # The second day receives only duplicate events, so it is checked but not rebuilt.
    late_file = make_synced_file(
        1,
        to_csv_text(events(RETURN_PASS) + events(FORWARD_PASS, day(1)))
        + f"{DAY} 09:00:00,,,,,,\n",
    )
    log.take_in(lines(late_file, late_file))
    partition_mtimes = get_file_mtimes(
        tmp_path / f"output/positions/report_date={day(1)}"
    )
    job = ReissueJob(daily_run, log, settings_df)
    job.changed_days()
    assert rows_read.value == 2 * len(history_rows)
    assert tuples(
        job.overview(),
        "report_date",
        "added_rows",
        "previous_cycles",
        "cycles",
        "requeued",
    ) == [
        (DAY, 6, 1, 2, True),
        (day(1), 0, 1, 1, False),
    ]
    assert (
        partition_mtimes
        and get_file_mtimes(tmp_path / f"output/positions/report_date={day(1)}")
        == partition_mtimes
    )
