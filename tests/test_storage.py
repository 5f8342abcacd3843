"""Test output tables and the jobs that load, backfill and restate them."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from kerf.distributed.paths import Folder
from kerf.distributed.scope import KeyScope
from kerf.jobs.activity import ActivityStore
from kerf.jobs.intake import IncrementalLog, CsvStagingStore, accepted_events
from kerf.jobs.reports import ReportStore, reissue_last_report
from kerf.operators.events import filter_valid_events
from kerf.operators.schedule import build_machine_roster
from kerf.schema import SITE_DAY
from kerf.sources import publishing
from kerf.sources.csv_log import delivered_lines
from kerf.sources.table import BUCKETS_CONFIG_KEY, Table
from tests.support import (
    DAY,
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
)

NOTES_SCHEMA = "site_id bigint, report_date date, note string"


@pytest.fixture
def lines(spark):
    return lambda *files: delivered_lines(make_dataframe(spark, "log_files", files))


def test_replace_rewrites_only_its_scope_and_removes_stale_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    old_rows = [
        (1, DAY, "old"),
        (2, DAY, "other site"),
        (1, day(1), "old"),
        (1, day(2), "other day"),
    ]
    table.write_partitions(spark.createDataFrame(old_rows, NOTES_SCHEMA))
    mtimes_before = get_file_mtimes(tmp_path / f"report_date={day(2)}")

    scope = KeyScope.touched_by(table.read().filter("note = 'old'"), SITE_DAY)
    for _ in range(2):
        table.replace(spark.createDataFrame([(1, DAY, "new")], NOTES_SCHEMA), scope)
        assert tuples(table.read()) == [(1, DAY, "new"), old_rows[3], old_rows[1]]
    assert get_file_mtimes(tmp_path / f"report_date={day(2)}") == mtimes_before
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_new_site_day_does_not_rewrite_other_sites(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.write_partitions(
        spark.createDataFrame([(2, DAY, "other site")], NOTES_SCHEMA)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    new_df = spark.createDataFrame([(1, DAY, "catching up")], NOTES_SCHEMA)
    table.replace(new_df, KeyScope.touched_by(new_df, SITE_DAY))
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert table.read().count() == 2


def test_crash_at_any_rename_causes_no_data_loss(spark, tmp_path, monkeypatch):
    old_rows = [(1, DAY, "old"), (1, day(1), "old"), (2, DAY, "other site")]
    new_rows = [(1, DAY, "new"), (1, day(2), "new")]
    old_df, new_df = (
        spark.createDataFrame(rows, NOTES_SCHEMA) for rows in (old_rows, new_rows)
    )
    scope = KeyScope.touched_by(old_df.union(new_df).filter("site_id = 1"), SITE_DAY)
    original_move = Folder.move
    for fail_at in count():
        table, move_counter = (
            Table(spark, str(tmp_path / str(fail_at)), NOTES_SCHEMA),
            count(),
        )
        table.append(old_df)

        def move_or_fail(*args):
            if next(move_counter) == fail_at:
                raise ConnectionError("made-up failure")
            original_move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", move_or_fail)
            try:
                table.replace(new_df, scope)
                break
            except ConnectionError:
                expected = [*new_rows, old_rows[2]] if fail_at else old_rows
        assert tuples(table.read()) == expected
        table.append(new_df.limit(0))
        assert tuples(spark.read.parquet(table.path), *old_df.columns) == expected
    assert fail_at > 4


def test_compaction_merges_small_files_and_deletes_only_own_writes(
    spark, tmp_path, monkeypatch, configure
):
    configure({BUCKETS_CONFIG_KEY: 2})
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.append(
        spark.createDataFrame(
            [(1, DAY, "a"), (1, None, "a"), (1, day(1), "alone")], NOTES_SCHEMA
        )
    )
    monkeypatch.setattr(publishing, "_own_writes", set())
    table.append(spark.createDataFrame([(1, DAY, "a"), (1, None, None)], NOTES_SCHEMA))
    rows = tuples(table.read())
    mtimes_before = get_file_mtimes(tmp_path / f"report_date={day(1)}")

    assert table.compact() == 2
    assert tuples(table.read()) == rows
    assert tuples(table.file_sizes(), "report_date", "files") == [
        (DAY, 1),
        (day(1), 1),
        (None, 1),
    ]
    assert get_file_mtimes(tmp_path / f"report_date={day(1)}") == mtimes_before
    assert len(list((tmp_path / publishing.REPLACED).rglob("*.parquet"))) == 2
    compacted_mtimes = get_file_mtimes(tmp_path)
    assert table.compact() == 0
    assert get_file_mtimes(tmp_path) == compacted_mtimes


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    assert table.read().isEmpty()
    for rows in ([(None, DAY, "first")], [(None, DAY, "again"), (2, DAY, "second")]):
        table.append_new(spark.createDataFrame(rows, NOTES_SCHEMA), SITE_DAY)
    assert tuples(table.read(), "note") == [("first",), ("second",)]


def test_staging_corrected_file_replaces_only_its_rows(spark, lines, tmp_path):
    staging = CsvStagingStore(spark, str(tmp_path))
    # The last line is corrupted on purpose.
    misdated_csv = to_csv_text(events(FORWARD_PASS, day(5))) + "garbage\n"
    staging.stage(
        lines(
            make_synced_file(1, misdated_csv),
            make_synced_file(2, to_csv_text(events(RETURN_PASS))),
        )
    )
    assert tuples(staging.quarantine.read(), "file_id", "line") == [(1, "garbage")]

    staging.stage(lines(make_synced_file(1, to_csv_text(events(FORWARD_PASS)))))
    assert tuples(staging.overview(), "report_date", "events", "files") == [
        (DAY, 10, 2)
    ]
    assert staging.quarantine.read().isEmpty()


def test_ingestion_skips_resent_events_but_keeps_duplicates_within_a_file(
    spark, lines, tmp_path
):
    history = make_dataframe(
        spark, "machine_log", events([(0, float("nan")), (3, 0.0)])
    )
    log = IncrementalLog(spark, str(tmp_path), history)
    first_file = make_synced_file(
        2, to_csv_text(events([(0, None), (3, -0.0), (6, 60), (6, 60)])), on=day(2)
    )
    second_file = make_synced_file(
        1, to_csv_text(events([(6, 60), (9, 90)])), on=day(3)
    )
    log.take_in(lines(first_file, second_file))
    log.take_in(
        lines(
            second_file,
            make_synced_file(3, to_csv_text(events([(9, 90), (12, 120)])), on=day(4)),
        )
    )

    assert tuples(log.events.read(), "x", "file_id") == [
        (60, 2),
        (60, 2),
        (90, 1),
        (120, 3),
    ]
    counts = [row[2:] for row in tuples(log.balance())]
    assert counts == [(2, 0, 0, 2), (0, 2, 2, 2), (0, 1, 1, 1), (0, 1, 1, 1)]


def test_failed_ingestion_is_invisible_to_readers_and_can_be_retried(
    spark, lines, crash, tmp_path
):
    log = IncrementalLog(spark, str(tmp_path))
    first_file = make_synced_file(1, to_csv_text(events(FORWARD_PASS)))
    with crash(before_writing=log.verdicts):
        log.take_in(lines(first_file))
    assert log.events.read().count() == 5
    assert log.read().isEmpty()

    log.take_in(
        lines(first_file, make_synced_file(2, to_csv_text(events(RETURN_PASS))))
    )
    assert tuples(log.file_overview(), "file_id", "events") == [(1, 5), (2, 5)]


def test_rejected_file_is_recorded_and_yields_no_events(spark, lines, tmp_path):
    valid_csv = to_csv_text(events(FORWARD_PASS))
    # The last line of the second file is corrupted on purpose.
    lines_df = lines(
        make_synced_file(1, valid_csv), make_synced_file(2, valid_csv + "garbage\n")
    )
    assert set(tuples(accepted_events(lines_df, str(tmp_path)), "file_id")) == {(1,)}
    assert tuples(spark.read.parquet(str(tmp_path)), "file_id", "bad_lines") == [(2, 1)]


def test_backfill_replaces_only_selected_machine_day(spark, tmp_path):
    def make_log(points):
        machine_days = [
            (date, machine)
            for date in (DAY, day(1))
            for machine in ("M", "N", "unlisted")
        ]
        rows = [
            row
            for date, machine in machine_days
            for row in events(points, date, machine=machine)
        ]
        return make_dataframe(spark, "machine_log", rows)

    roster = build_machine_roster(
        make_dataframe(spark, "site_settings", [site(machine_names=["M", "N", "M"])])
    )
    site_days = filter_valid_events(make_log(FORWARD_PASS)).select(*SITE_DAY).distinct()
    store = ActivityStore(spark, str(tmp_path))
    store.backfill(make_log(FORWARD_PASS + RETURN_PASS), site_days, roster)
    store.backfill(make_log(FORWARD_PASS), site_days, roster, day=day(1), machine="M")

    for table, expected in (
        (store.segments, [3, 1, 3, 3]),
        (store.steps, [10, 5, 10, 10]),
    ):
        counts = tuples(table.read().groupBy("machine", "report_date").count())
        assert [row_count for *_, row_count in counts] == expected


def test_late_events_restate_only_affected_machine_days(spark, tmp_path):
    on_time_rows = events(FORWARD_PASS[::2]) + events(FORWARD_PASS, machine="punctual")
    late_rows = events(FORWARD_PASS[1::2], synced_on=day(3)) + events(
        FORWARD_PASS, machine="new", synced_on=day(3)
    )
    watermarks = make_dataframe(
        spark, "sync_marks", [make_watermark(day(1)), make_watermark(day(3))]
    )
    store = ActivityStore(spark, str(tmp_path))
    initial_log = make_dataframe(spark, "machine_log", on_time_rows)
    store.refresh(
        initial_log, KeyScope.touched_by(filter_valid_events(initial_log), SITE_DAY)
    )

    log = make_dataframe(spark, "machine_log", on_time_rows + late_rows)
    result = store.restate_late_days(log, watermarks)
    assert tuples(result, "machine", "action", "previous_motion_min", "motion_min") == [
        ("M", "updated", 0.0, 0.2),
        ("new", "inserted", None, 0.2),
        ("punctual", "kept", 0.2, 0.2),
    ]
    totals = tuples(store.totals.read())
    store.restate_late_days(log, watermarks)
    assert tuples(store.totals.read()) == totals
    assert tuples(store.segments.read(), "segment_id", "vel") == [(1, 10)] * 3
    assert store.steps.read().count() == 15
    assert (
        tuples(store.restate_late_days(log, watermarks, since=day(4)), "action")
        == [("kept",)] * 3
    )


def test_reissue_rebuilds_last_report_date_per_site(spark, tmp_path):
    rows = [
        row
        for n in (1, 2)
        for date in (DAY, day(1))
        for row in events(FORWARD_PASS, date, site_id=n)
    ]
    sites = [site(1, last_report_date=str(DAY)), site(2, last_report_date="unreadable")]
    log = make_dataframe(spark, "machine_log", rows)
    settings = make_dataframe(spark, "site_settings", sites)
    store = ReportStore(spark, str(tmp_path))
    store.rebuild(
        log,
        KeyScope.touched_by(filter_valid_events(log), SITE_DAY),
        build_machine_roster(settings),
    )
    inventory = tuples(store.inventory())

    reissue_last_report(store, log.withColumn("program", F.lit("B.tap")), settings)
    labels = tuples(store.sections["programs"].read(), *SITE_DAY, "label")
    assert labels == [(1, DAY, "B"), (1, day(1), "A"), (2, DAY, "A"), (2, day(1), "A")]
    assert tuples(store.inventory()) == inventory
