"""Tests for report scheduling and the daily report job."""

import datetime
import json

import pytest

from kerf import Inputs
from kerf.cli import EXIT_SITES_SKIPPED, main
from kerf.jobs.daily import DailyRun, run_daily_report
from kerf.jobs.progress import ProgressStore
from kerf.operators.schedule import with_control_dates, get_pending_dates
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
    write_landing_file,
    make_watermark,
    site,
    tuples,
    write_inputs,
)

# (last report date, watermark text, status, pending days in January 2025). Sundays are not reported.
CALENDAR_CASES = [
    ("2024-12-31", "2025-01-08", "due", [1, 2, 3, 4, 6, 7]),
    ("2025-01-02", " 2025-1-3\r\n", "up_to_date", []),
    ("2025-01-04", "2025-01-06", "due", []),
    ("2025-01-20", "2025-01-08", "up_to_date", []),
    ("2024-12-31", "2025", "bad_sync_date", []),
    ("31/12/2024", None, "bad_report_date", []),
]


@pytest.fixture
def calendar(spark):
    cases = list(enumerate(CALENDAR_CASES))
    sites = [
        site(n, last_report_date=case[0], report_days=list(range(6)))
        for n, case in cases
    ]
    stale_watermarks = [
        make_watermark(day(30), n, written_at=datetime.datetime(2024, 1, 1))
        for n, _ in cases
    ]
    latest_watermarks = [make_watermark(DAY, n, mark_text=case[1]) for n, case in cases]
    return make_dataframe(spark, "site_settings", sites), make_dataframe(
        spark, "sync_marks", latest_watermarks + stale_watermarks
    )


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    """Write four days for site 1: active, empty, excluded events only, and not yet ingested."""
    log = [
        *events(FORWARD_PASS + RETURN_PASS),
        *events(FORWARD_PASS, day(2), machine="unlisted"),
        *events(FORWARD_PASS, day(2), user_name="ADMIN"),
        *events(FORWARD_PASS, site_id=2),
    ]
    input_dir = write_inputs(
        tmp_path / "input",
        machine_log=log,
        log_files=[
            make_synced_file(1, to_csv_text(events(FORWARD_PASS, day(3))), on=day(4)),
            make_synced_file(2, "", 2),
        ],
        site_settings=[site(1, machine_names=["idle", "M", "M"]), site(2), site(3)],
        sync_marks=[make_watermark(day(4), 1), make_watermark(day(1), 2)],
    )
    return Inputs(spark, input_dir)


def test_status_and_pending_days(calendar):
    control_df = with_control_dates(*calendar)
    statuses = dict(tuples(control_df, "site_id", "status"))
    pending = tuples(get_pending_dates(control_df), "site_id", "report_date")
    for case_id, (*_, expected_status, expected_days) in enumerate(CALENDAR_CASES):
        assert statuses[case_id] == expected_status
        assert [
            date.day for site_id, date in pending if site_id == case_id
        ] == expected_days


def test_progress_commit_is_idempotent(spark, calendar, tmp_path):
    settings_df, watermarks_df = calendar
    progress = ProgressStore(spark, str(tmp_path))
    for _ in range(2):
        progress.commit(
            get_pending_dates(with_control_dates(settings_df, watermarks_df)),
            settings_df,
        )

    assert progress.ledger.read().count() == 6
    stored_df = progress.settings.read().drop("shard")
    assert tuples(stored_df.exceptAll(settings_df), "site_id", "last_report_date") == [
        (0, "2025-01-07")
    ]
    assert get_pending_dates(with_control_dates(stored_df, watermarks_df)).isEmpty()


def test_daily_run_reports_healthy_sites_and_rerun_is_noop(spark, inputs, tmp_path):
    dirs = (inputs.folder, str(tmp_path / "output"), str(tmp_path / "state"))
    job = run_daily_report(spark, *dirs)

    columns = (
        "report_date",
        "attachment",
        "active_machines",
        "motion_min",
        "last_report",
    )
    assert tuples(job.overview(), "site_id", *columns) == [
        (1, DAY, "reporte_(02-01-2025).pdf", 1, 0.4, day(3)),
        (1, day(1), None, 0, 0, day(3)),
        (1, day(2), "reporte_(04-01-2025).pdf", 0, 0, day(3)),
        (1, day(3), "reporte_(05-01-2025).pdf", 1, 0.2, day(3)),
    ]
    assert tuples(job.failures.read(), "site_id", "reason", "file_id") == [
        (2, "rejected_file", 2),
        (3, "bad_sync_date", None),
    ]
    assert tuples(job.store.checked_links(), "has_report", "document_found") == [
        (False, False),
        *[(True, True)] * 3,
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_daily_report(spark, *dirs).failed_sites == 2
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("stage", ["section", "outbox", "ledger"])
def test_retry_completes_crashed_run(spark, inputs, crash, tmp_path, stage):
    tables = (inputs.machine_log, inputs.site_settings, inputs.sync_marks)
    job = DailyRun(spark, str(tmp_path / "output"), str(tmp_path / "state"))
    table_by_stage = {
        "section": job.store.sections["velocity"],
        "outbox": job.store.outbox,
        "ledger": job.progress.ledger,
    }
    with crash(before_writing=table_by_stage[stage]):
        job.run(*tables, attempt=1)
    assert job.progress.ledger.read().isEmpty()
    assert job.store.outbox.read().isEmpty() == (stage != "ledger")

    job.run(*tables, attempt=2)
    assert tuples(job.audit()) == [
        (1, DAY, 2, 1, 1, True, 3),
        (1, day(1), 2, 1, 1, False, 0),
        (1, day(2), 2, 1, 1, True, 0),
        (1, day(3), 2, 1, 1, False, 0),
        (2, DAY, 2, 1, 1, True, 1),
    ]
    assert job.store.sections["velocity"].read().count() == 4


def test_site_recovers_when_rejected_file_is_removed(spark, inputs, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        make_synced_file(1, to_csv_text(events(FORWARD_PASS, day(3))), on=day(4)),
    )
    empty_file = write_landing_file(landing_dir, make_synced_file(2, "", site_id=2))
    dirs = (
        inputs.folder,
        str(tmp_path / "output"),
        str(tmp_path / "state"),
        str(landing_dir),
    )

    job = run_daily_report(spark, *dirs, documents=False)
    assert tuples(job.active_machines(), "site_id", "report_date") == [
        (1, DAY),
        (1, day(3)),
    ]
    empty_file.unlink()
    job = run_daily_report(spark, *dirs, documents=False)
    assert tuples(job.active_machines(), "site_id", "cycles") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_plant_command_reports_single_site(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        to_csv_text(events(FORWARD_PASS + RETURN_PASS) + events(FORWARD_PASS, day(1)))
    )
    (tmp_path / "plant.json").write_text(json.dumps(site(), indent=2))
    (tmp_path / "rules.json").write_text('{"label_strip": ["A."]}')
    command = [
        *("plant", f"{tmp_path}/log.csv", f"--settings={tmp_path}/plant.json"),
        *(f"--sync-file={tmp_path}/sync.txt", f"--rules={tmp_path}/rules.json"),
        *(f"--output={tmp_path}/output", f"--state={tmp_path}/state"),
    ]
    assert main(command) == EXIT_SITES_SKIPPED
    assert not (tmp_path / "output").exists()

    (tmp_path / "sync.txt").write_text(f"{day(1)}\n")
    assert main(command) == 0
    assert (tmp_path / f"output/documents/1/{DAY}/reporte_(02-01-2025).pdf").is_file()
    programs_df = spark.read.parquet(f"{tmp_path}/output/programs")
    assert tuples(programs_df, "report_date", "label", "cycles") == [(DAY, "tap", 2)]


def test_reissue_regenerates_latest_document_without_changing_state_or_outbox(
    spark, tmp_path
):
    tables = {"site_settings": [site()], "sync_marks": [make_watermark(day(1))]}
    write_inputs(tmp_path / "input", machine_log=events(FORWARD_PASS), **tables)
    dir_args = [f"--{name}={tmp_path / name}" for name in ("input", "output", "state")]
    assert main(["daily", *dir_args]) == 0
    pdf_path = tmp_path / f"output/documents/1/{DAY}/reporte_(02-01-2025).pdf"
    original_pdf = pdf_path.read_bytes()
    mtimes_before = get_file_mtimes(tmp_path / "state"), get_file_mtimes(
        tmp_path / "output/outbox"
    )

    write_inputs(
        tmp_path / "input", machine_log=events(FORWARD_PASS + RETURN_PASS), **tables
    )
    assert main(["reissue", *dir_args]) == 0
    assert tuples(spark.read.parquet(f"{tmp_path}/output/totals"), "cycles") == [(2,)]
    assert pdf_path.read_bytes() != original_pdf
    assert mtimes_before == (
        get_file_mtimes(tmp_path / "state"),
        get_file_mtimes(tmp_path / "output/outbox"),
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("query machine_roster --input {input} --save {output}/roster", "roster", 5),
        (
            "backfill --input {input} --output {output} --day 2025-01-02 --machine M",
            "segments",
            4,
        ),
        (
            "watch totals {input}/machine_log.* --input {input} --output {output}",
            "current",
            3,
        ),
        ("stage {landing} --output {output}", "events", 5),
    ],
)
def test_cli_commands_write_expected_row_counts(
    spark, inputs, tmp_path, command, table, rows
):
    write_landing_file(
        tmp_path / "landing", make_synced_file(1, to_csv_text(events(FORWARD_PASS)))
    )
    dirs = {name: tmp_path / name for name in ("input", "output", "landing")}
    assert main([arg.format(**dirs) for arg in command.split()]) == 0
    assert spark.read.parquet(f"{tmp_path}/output/{table}").count() == rows
