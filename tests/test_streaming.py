"""Test that streaming tables match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from itertools import count

import pyarrow.parquet as pq
import pytest

from kerf.cli import main
from kerf.jobs.fleet_log import FleetLog
from kerf.jobs.intake import IncrementalLog
from kerf.operators.schedule import build_machine_roster
from kerf.sources.landing import LandingFolder
from kerf.sources.streams import read_log_stream
from kerf.sources.table import BUCKETS_CONFIG_KEY
from kerf.streaming.base import COMPACT_CONFIG_KEY
from kerf.streaming.closed_days import ClosedDays
from kerf.streaming.distinct_events import EventDeduplicator
from kerf.streaming.intake import FileIngestion
from kerf.streaming.status_board import StatusBoard
from kerf.streaming.views import ActivityWindows, LiveSegments, LiveTotals, StopAlerts
from tests.support import (
    DAY,
    CSV_HEADER,
    NO_PROGRAM,
    FORWARD_PASS,
    RETURN_PASS,
    make_arrow_table,
    assert_matches_sql,
    at,
    to_csv_text,
    day,
    make_synced_file,
    events,
    get_file_mtimes,
    make_dataframe,
    write_landing_file,
    make_watermark,
    read_input,
    site,
    tuples,
    write_inputs,
)

SECONDS_TO_MIDNIGHT = 16 * 3600


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows as one file and runs a job from its checkpoint until caught up."""
    source_dir = tmp_path / "arrivals"
    counter = count()
    source_dir.mkdir()

    def write_and_process(job, rows=()) -> None:
        if rows:
            table = make_arrow_table(
                "machine_log", [{"seq": next(counter)} | row for row in rows]
            )
            pq.write_table(table, source_dir / f"{next(counter)}.parquet")
        job.drain(read_log_stream(spark, str(source_dir)))

    return write_and_process


def test_totals_match_sql_after_out_of_order_batches_and_crash(
    spark, fleet, root, feed, crash
):
    rows = read_input(fleet, "machine_log")
    random.Random(3).shuffle(rows)
    job = LiveTotals(spark, root)
    feed(job, rows[:5000])
    with crash(before_writing=job.table):
        feed(job, rows[5000:])
    feed(LiveTotals(spark, root))

    totals = job.table.read()
    assert_matches_sql(totals.drop("events", "last_ts"), fleet, "machine_totals")
    assert_matches_sql(totals.select(*totals.columns[:5]), fleet, "event_counts")


def test_late_events_merge_segments_and_remove_stale_rows(spark, root, feed):
    job = LiveSegments(spark, root)
    feed(job, events(FORWARD_PASS[::2]) + events(FORWARD_PASS, machine="N"))
    columns = ("machine", "segment_id", "vel")
    assert tuples(job.table.read(), *columns) == [
        ("M", 1, 0),
        ("M", 2, None),
        ("N", 1, 10),
    ]
    feed(job, events(FORWARD_PASS[1::2]))
    assert tuples(job.table.read(), *columns) == [("M", 1, 10), ("N", 1, 10)]


def test_late_event_rewrites_one_bucket_and_compacts_its_journal(
    spark, root, feed, configure, tmp_path
):
    configure({BUCKETS_CONFIG_KEY: 4, COMPACT_CONFIG_KEY: 2})
    feed(
        LiveTotals(spark, root),
        [row for n in range(20) for row in events(FORWARD_PASS, site_id=n)],
    )
    mtimes_before = get_file_mtimes(tmp_path / "job")
    feed(job := LiveTotals(spark, root), events([(15, 150)], site_id=7))

    for table in ("current", "journal"):
        files = set((tmp_path / "job" / table).rglob("*.parquet"))
        assert (len(files), len(files - mtimes_before.keys())) == (4, 1)
    assert tuples(job.table.read(), "site_id", "events") == [
        (n, 5 + (n == 7)) for n in range(20)
    ]


def test_late_events_shorten_then_retract_alert(spark, root, feed):
    job = StopAlerts(
        spark,
        root,
        build_machine_roster(make_dataframe(spark, "site_settings", [site()])),
    )
    gap_endpoints = [(0, 0), (1500, 0)]
    feed(job, events(gap_endpoints) + events(gap_endpoints, machine="unlisted"))
    assert tuples(job.table.read(), "machine", "silent_s") == [("M", 1500)]
    feed(job, events([(600, 0)]))
    assert tuples(job.table.read(), "silent_from", "resumed_at") == [
        (at(600), at(1500))
    ]
    feed(job, events([(1000, 0)]))
    assert job.table.read().isEmpty()


def test_windows_span_midnight_and_count_distinct_machines(spark, root, feed):
    job = ActivityWindows(spark, root)
    feed(job, events([(SECONDS_TO_MIDNIGHT, 0)], program=NO_PROGRAM))
    feed(
        job,
        events([(SECONDS_TO_MIDNIGHT - 1, 0)])
        + events([(SECONDS_TO_MIDNIGHT - 1, 0)], machine="N"),
    )
    assert tuples(
        job.table.read(), "window_start", "events", "machines", "unloaded_events"
    ) == [
        (at(SECONDS_TO_MIDNIGHT - 900), 2, 2, 0),
        (at(SECONDS_TO_MIDNIGHT - 600), 3, 2, 1),
        (at(SECONDS_TO_MIDNIGHT - 300), 3, 2, 1),
        (at(SECONDS_TO_MIDNIGHT), 1, 1, 1),
    ]


def test_status_board_keeps_latest_non_null_values(spark, root, feed):
    job = StatusBoard(spark, root)
    feed(job, events([(12, None, 7)], user_name=None) + events([(0, 1)], site_id=5000))
    assert tuples(job.read())[0] == (1, "M", 1, at(12), None, 7, "A.tap", None, None)

    older_rows = events(FORWARD_PASS[:4], program="B.tap")
    feed(job, older_rows)
    job.process(make_dataframe(spark, "machine_log", older_rows), batch_id=1)
    assert tuples(job.read()) == [
        (1, "M", 5, at(12), 90, 7, "A.tap", "OP 1", "MOVIMIENTO"),
        (5000, "M", 1, at(0), 1, 0, "A.tap", "OP 1", None),
    ]


def test_drops_duplicates_regardless_of_lateness(spark, root, feed):
    job = EventDeduplicator(spark, root)
    feed(job, events([(0, None), (0, None), (3, 0.0)]) + events([(0, 0)], ts=None))
    resent_rows = events([(0, float("nan")), (3, -0.0), (6, 60)], synced_on=day(300))
    feed(job, resent_rows)
    job.process(make_dataframe(spark, "machine_log", resent_rows), batch_id=1)
    assert tuples(job.clean.read(), "ts") == [(at(0),), (at(3),), (at(6),)]
    assert tuples(job.balance()) == [(1, DAY, 6, 3, 3)]


def test_reads_file_with_old_modification_time(spark, root, feed, tmp_path):
    job = EventDeduplicator(spark, root)
    feed(job, events(FORWARD_PASS))
    backlog_path = tmp_path / "arrivals" / "backlog.parquet"
    pq.write_table(make_arrow_table("machine_log", events(RETURN_PASS)), backlog_path)
    os.utime(backlog_path, (10**9, 10**9))
    feed(job)
    assert tuples(job.balance()) == [(1, DAY, 10, 10, 0)]


def test_day_is_emitted_once_after_its_closing_sync(spark, root, feed):
    job = ClosedDays(
        spark,
        root,
        make_dataframe(
            spark, "sync_marks", [make_watermark(day(1)), make_watermark(day(2))]
        ),
    )
    columns = ("site_id", "report_date", "closed_on", "events", "cycles")
    feed(job, events(FORWARD_PASS) + events(FORWARD_PASS, site_id=2))
    assert job.totals.read().isEmpty()

    late_rows = events([(500, 0)], synced_on=day(2))
    feed(
        job,
        events(RETURN_PASS)
        + late_rows
        + events(FORWARD_PASS, day(1))
        + events(FORWARD_PASS, day(2), synced_on=day(2)),
    )
    assert tuples(job.totals.read(), *columns) == [(1, DAY, day(1), 10, 2)]
    assert tuples(job.late_rows.read(), "ts") == [(at(500),)]

    job.close()
    job.close()
    expected = [(1, DAY, day(1), 10, 2), (1, day(1), day(2), 5, 1)]
    assert tuples(job.totals.read(), *columns) == expected


def test_closed_days_are_not_reread_and_cli_closes_last_day(
    spark, root, feed, tmp_path
):
    watermarks = [make_watermark(day(n)) for n in (1, 2, 3)]
    job = ClosedDays(spark, root, make_dataframe(spark, "sync_marks", watermarks))
    feed(job, events(FORWARD_PASS) + events(FORWARD_PASS, day(1)))
    closed_day_files = {
        path: path.read_bytes()
        for path in tmp_path.glob(f"job/*/report_date={DAY}/*/*.parquet")
    }
    assert len(closed_day_files) == 2
    # Corrupt the closed day's files so that any attempt to read them fails.
    for path in closed_day_files:
        path.write_bytes(b"unreadable")

    feed(job, events(FORWARD_PASS, day(2)))
    input_dir = write_inputs(tmp_path / "input", sync_marks=watermarks)
    assert (
        main(
            [
                "watch",
                "closed-days",
                f"{tmp_path}/arrivals",
                f"--input={input_dir}",
                f"--output={root}",
                "--close",
            ]
        )
        == 0
    )
    for path, content in closed_day_files.items():
        path.write_bytes(content)
    assert tuples(job.totals.read(), "report_date") == [(DAY,), (day(1),), (day(2),)]


def test_landing_files_are_ingested_exactly_once(spark, fleet, root, crash, tmp_path):
    files = read_input(fleet, "log_files")
    folder = LandingFolder(spark, str(tmp_path / "landing"))
    log = IncrementalLog(spark, root, skip_resent=False)
    for file in files[:12]:
        write_landing_file(tmp_path / "landing", file)
    with crash(before_writing=log.verdicts):
        FileIngestion(log).catch_up(folder)
    for file in files[8:]:
        write_landing_file(tmp_path / "landing", file | {"file_name": "sent again.csv"})
    FileIngestion(log).catch_up(folder)

    assert_matches_sql(log.read().drop("seq", "report_date"), fleet, "read_event_log")
    quarantined = log.bad_lines().drop("synced_on", "batch_id")
    assert_matches_sql(quarantined, fleet, "quarantine_bad_lines")
    assert_matches_sql(
        log.files().select("file_id", "accepted"), fleet, "validate_log_files"
    )


def test_batch_scans_files_once_even_if_some_are_already_ingested(
    spark, root, tmp_path
):
    lines_read = []

    class CountingIngestion(FileIngestion):
        def drain(self, source):
            query = self.start(source)
            query.awaitTermination()
            lines_read.append(
                sum(progress.numInputRows for progress in query.recentProgress)
            )

    landing_dir = tmp_path / "landing"
    log = FleetLog(spark, root, make_dataframe(spark, "machine_log", []))
    valid_file = make_synced_file(1, to_csv_text(events(FORWARD_PASS)))
    # The rows with a missing machine or timestamp are synthetic test data.
    sparse_file = make_synced_file(
        2, f"{CSV_HEADER}\r\n{at(0)},,,,,,\r\n\r\n,A,0,0,100,OP,M"
    )
    resent_name = {"file_name": "sent again.csv"}
    for batch in (
        [valid_file],
        [
            valid_file | resent_name,
            sparse_file,
            sparse_file | resent_name,
            make_synced_file(3, ""),
        ],
    ):
        for file in batch:
            write_landing_file(landing_dir, file)
        CountingIngestion(log).catch_up(LandingFolder(spark, str(landing_dir)))

    assert lines_read == [6, 6 + 4 + 4]
    validation_results = tuples(
        log.files(), "file_id", "events", "undated_lines", "accepted"
    )
    assert validation_results == [(1, 5, 0, True), (2, 1, 1, True), (3, 0, 0, False)]
    assert tuples(log.files().filter("file_name LIKE 'sent%'")) == []
    assert tuples(log.read().filter("file_id = 2"), "line_no", "machine") == [(2, None)]
