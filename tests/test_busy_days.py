"""Test that skewed days get a dedicated task, or one per slice if oversized, without changing results."""

import re

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from kerf import Inputs, Timeline
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import MEAN_TASK_ROWS_KEY, MAX_GROUP_ROWS_KEY, spread
from kerf.jobs.activity import ActivityStore
from kerf.operators.events import filter_report_date
from kerf.operators.schedule import (
    with_control_dates,
    build_machine_roster,
    get_pending_dates,
)
from kerf.plans.catalog import QUERIES
from tests.support import (
    FORWARD_PASS,
    RETURN_PASS,
    assert_same_rows,
    day,
    events,
    make_watermark,
    site,
    write_inputs,
)

ANALYSES = [
    "cycle_time_model",
    "write_daily_report",
    "report_order",
    "backfill_pending_days",
    "activity_segments",
    "cycle_summary",
    "machine_effectiveness",
    "machine_pace_factors",
    "program_benchmarks",
    "slow_cycles",
]


@pytest.fixture
def busy_plant(tmp_path) -> str:
    """Write a low-volume day and a pending day with 600 events in nine short passes and one slow pass."""
    short_passes = [(n + n // 50 * 30, 5 * abs(n % 100 - 50)) for n in range(450)]
    slow_pass = [(1000 + n, 2 * n) for n in range(150)]
    return write_inputs(
        tmp_path,
        machine_log=events(FORWARD_PASS + RETURN_PASS, on=day(-10))
        + events(short_passes + slow_pass),
        site_settings=[site()],
        sync_marks=[make_watermark(day(1))],
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_each_slice_runs_in_a_separate_task(
    spark, busy_plant, configure, monkeypatch, capsys, name
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    expected = QUERIES[name](spark, busy_plant).toArrow()
    configure({MAX_GROUP_ROWS_KEY: 200, MEAN_TASK_ROWS_KEY: 60})
    monkeypatch.setattr(
        "kerf.distributed.sequences.materialize", explain_and_materialize
    )
    actual = QUERIES[name](spark, busy_plant).toArrow()
    assert re.search(
        r"Exchange shufflepartitionidpassthrough\(.*_slice#.*, 10\)",
        capsys.readouterr().out,
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.fixture
def busy_machines(tmp_path) -> str:
    """For six machines, write a low-volume day and a 600-event pending day ending in a slow pass."""
    points = [(n + n // 50 * 30, 5 * abs(n % 100 - 50)) for n in range(450)]
    points += [(1000 + n, 2 * n) for n in range(150)]
    machine_names = [f"M{n}" for n in range(6)]
    low_volume_rows = [
        row
        for name in machine_names
        for row in events(FORWARD_PASS + RETURN_PASS, on=day(-10), machine=name)
    ]
    return write_inputs(
        tmp_path,
        machine_log=low_volume_rows
        + [row for name in machine_names for row in events(points, machine=name)],
        site_settings=[site(machine_names=machine_names)],
        sync_marks=[make_watermark(day(1))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "cycle_time_model",
        "write_daily_report",
        "report_order",
        "backfill_pending_days",
        "activity_segments",
        "cycle_summary",
        "machine_pace_factors",
        "program_benchmarks",
        "slow_cycles",
        "machine_effectiveness",
    ],
)
def test_days_near_target_task_size_run_in_separate_tasks(
    spark, busy_machines, configure, monkeypatch, name
):
    partition_sizes = []

    def repartition_and_count(df, keys, tasks):
        repartitioned_df = spread(df, keys, tasks)
        partition_sizes.extend(
            row["count"]
            for row in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return repartitioned_df

    expected = QUERIES[name](spark, busy_machines).toArrow()
    configure({MEAN_TASK_ROWS_KEY: 700})
    monkeypatch.setattr("kerf.distributed.sequences.spread", repartition_and_count)
    actual = QUERIES[name](spark, busy_machines).toArrow()
    assert 600 <= max(partition_sizes) <= 700
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "machines", [[None], [None, "M3"]], ids=["all at once", "one machine again"]
)
def test_step_write_tasks_are_sized_by_row_count(
    spark, busy_machines, configure, tmp_path, machines
):
    configure({MEAN_TASK_ROWS_KEY: 200})
    inputs = Inputs(spark, busy_machines)
    store = ActivityStore(spark, str(tmp_path / "activity"))
    pending_dates_df = get_pending_dates(
        with_control_dates(inputs.site_settings, inputs.sync_marks)
    )
    for machine in machines:
        store.backfill(
            inputs.machine_log,
            pending_dates_df,
            build_machine_roster(inputs.site_settings),
            machine=machine,
        )
    # All steps are written to one partition directory, so each file holds the rows of one task.
    assert (
        max(
            file.count_rows()
            for file in pyarrow.dataset.dataset(store.steps.path).get_fragments()
        )
        <= 300
    )
    stored_df = store.steps.read()
    expected_df = Timeline.of(filter_report_date(inputs.machine_log, day(0))).steps
    assert stored_df.count() == 3600
    assert_same_rows(stored_df, expected_df.select(stored_df.columns))
