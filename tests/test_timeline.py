"""Test single-day timeline analysis against hand-calculated results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerf import Inputs, Rules, Timeline
from kerf.operators import report
from kerf.operators.cycles import program_summary
from kerf.operators.events import filter_machine, filter_report_date
from tests.support import (
    DAY,
    NO_PROGRAM,
    FORWARD_PASS,
    RETURN_PASS,
    assert_matches_sql,
    at,
    day,
    events,
    make_dataframe,
    tuples,
    write_inputs,
)

A, B = "A (ala 2.5).tap", "B.tap"

# A pass that starts with no program loaded, a stop containing a service-account event and a short
# move, a diagonal return pass, a position jump, and a pass of exactly ten seconds along Y.
FULL_DAY = [
    *events(FORWARD_PASS[:1], program=NO_PROGRAM),
    *events(FORWARD_PASS[1:], program=A),
    *events([(40, 999, 999)], program=A, user_name="ADMIN"),
    *events([(72, 120), (74, 130)], program=A),
    *events(
        [(120 + 3 * n, 130 - 9 * n, 12 * n) for n in range(5)],
        program=B,
        user_name="OP 2",
    ),
    *events(
        [(133 + n, 500, 48 + 2 * n) for n in (0, 3, 6, 9, 10)],
        program=B,
        user_name="OP 2",
    ),
]

# Each case: (events, expected segment velocities, (operation_min, motion_min, stopped_min, cycles)).
MOTION_CASES = {
    "day ends after a stop": (
        [*FORWARD_PASS, (72, 120)],
        [10, 0, None],
        (1.2, 0.2, 1.0, 1),
    ),
    "single event": ([(0, 5)], [None], (0, 0, 0, 1)),
    "same time, new position": (
        [*FORWARD_PASS, (12, 125), (15, 95), (18, 65), (21, 35), (24, 5)],
        [10, None, -10],
        (0.4, 0.4, 0, 2),
    ),
    "repeated row hides a reversal": (
        [*FORWARD_PASS, (40, 120), (40, 120), *RETURN_PASS],
        [10, 0, None, 0, -10],
        (1.4, 0.4, 1.0, 1),
    ),
    "out and back": (
        [(0, 0), (3, 30), (6, 60), (9, 30), (12, 0)],
        [0],
        (0.2, 0, 0.2, 1),
    ),
    "exactly on all thresholds": (
        [(0, 0), (3, 150), (6, 300), (9, 450), (10, 500)],
        [50],
        (0.17, 0.17, 0, 1),
    ),
    "missing x hides a jump": (
        [(0, 0, 0), (3, 30, 3), (6, None, 6), (9, 2000, 9), (12, 2030, 12)],
        [1],
        (0.2, 0.2, 0, 1),
    ),
    "same direction after a stop": (
        [*FORWARD_PASS, (72, 120), (75, 150), (78, 180), (81, 210), (84, 240)],
        [10, 0, 10],
        (1.4, 0.4, 1.0, 1),
    ),
    "move of nine seconds": (FORWARD_PASS[:4], [0], (0.15, 0, 0.15, 1)),
    "stop of three and a half seconds": (
        [*FORWARD_PASS, (15.5, 120), (18.5, 90), (21.5, 60), (24.5, 30), (27.5, 0)],
        [10, 0, -10],
        (0.46, 0.4, 0.06, 2),
    ),
}

# Each case: (program of each step in a run, expected program for the run).
PROGRAM_CASES = {
    "first wins": (["A", "B", "B"], "A"),
    "most frequent if unloaded": ([NO_PROGRAM, "B", "B"], "B"),
    "placeholder can win": ([NO_PROGRAM, NO_PROGRAM, "B"], NO_PROGRAM),
    "smallest wins a tie": ([NO_PROGRAM, "B", "A"], "A"),
    "null stays null": ([None, "B", "B"], None),
    "nulls have no vote": ([NO_PROGRAM, None, None, None, "Z", "Z"], "Z"),
    "votes add up across operators": ([NO_PROGRAM, "Z", "B", "Z", "B", None, "Z"], "Z"),
}


@pytest.fixture(scope="module")
def full_day(spark):
    return Timeline.of(make_dataframe(spark, "machine_log", FULL_DAY))


@pytest.fixture(scope="module")
def motion_results(spark):
    rows = [
        row
        for name, case in MOTION_CASES.items()
        for row in events(case[0], machine=name)
    ]
    timeline = Timeline.of(make_dataframe(spark, "machine_log", rows))
    metric_columns = ("operation_min", "motion_min", "stopped_min", "cycles")
    return (
        tuples(timeline.segments, "machine", "segment_id", "vel"),
        tuples(timeline.totals, "machine", *metric_columns),
    )


def test_full_day_segments(full_day):
    assert (full_day.steps.count(), full_day.runs.count()) == (17, 7)
    columns = "segment_id start_ts end_ts x_start y_start x_end y_end vel duration_min cycle_id"
    assert tuples(full_day.segments, *columns.split(), "program", "user_name") == [
        (1, at(0), at(12), 0, 0, 120, 0, 10, 0.2, 0, A, "OP 1"),
        (2, at(12), at(120), 0, 0, 0, 0, 0, 1.8, 0, A, "OP 1"),
        (3, at(120), at(132), 130, 0, 94, 48, -5, 0.2, 1, B, "OP 2"),
        (4, at(132), at(133), 0, 0, 0, 0, 0, 0.017, 1, B, "OP 2"),
        (5, at(133), at(143), 500, 48, 500, 68, 2, 0.167, 2, B, "OP 2"),
    ]


def test_full_day_totals_cycles_and_programs(full_day):
    metric_columns = (
        "operation_min motion_min stopped_min cycles operation_hr motion_hr stopped_hr"
    )
    assert tuples(full_day.totals, *metric_columns.split()) == [
        (2.38, 0.57, 1.82, 3, 0.04, 0.01, 0.03)
    ]
    assert tuples(
        full_day.cycles, "cycle_id", "duration_min", "motion_min", "stopped_min"
    ) == [
        (0, 2.0, 0.2, 1.8),
        (1, 0.217, 0.2, 0.017),
        (2, 0.167, 0.167, 0),
    ]
    assert [row[4:] for row in tuples(program_summary(full_day.cycles))] == [
        ("A", 1, 2.0, 0.2, 1.8),
        ("B", 2, 0.19, 0.18, 0.01),
    ]


def test_full_day_report_sections(full_day):
    detail = [row[4:] for row in tuples(report.build_cycle_detail(full_day.segments))]
    assert detail[0] == (1, "08:00", "08:00", 0.2, "MOVIMIENTO", "OP 1", "A")
    assert [(row[0], row[3]) for row in detail[1:]] == [
        (1, 1.8),
        (2, 0.2),
        (2, 0.02),
        (3, 0.17),
    ]
    assert tuples(report.turning_points(full_day.segments), "start_ts") == [
        (at(120),),
        (at(133),),
    ]


@pytest.mark.parametrize("name", MOTION_CASES)
def test_motion_edge_case(motion_results, name):
    segments, totals = motion_results
    _, expected_velocities, expected_totals = MOTION_CASES[name]
    assert [
        vel for machine, _, vel in segments if machine == name
    ] == expected_velocities
    assert (name, *expected_totals) in totals


def test_run_program_selection(spark):
    rows = [
        row
        for name, (programs, _) in PROGRAM_CASES.items()
        for n, program in enumerate(programs)
        for row in events(
            [(n, n)], machine=name, program=program, user_name=f"OP {n // 3}"
        )
    ]
    runs_df = Timeline.of(make_dataframe(spark, "machine_log", rows)).runs
    expected = {name: program for name, (_, program) in PROGRAM_CASES.items()}
    assert dict(tuples(runs_df, "machine", "program")) == expected


def test_segment_program_frequency_counts_runs_not_steps(spark):
    rows = [
        *events([(0, 0)], program=NO_PROGRAM),
        *events([(20, 0), (21, 1), (22, 2), (23, 3)], program="A"),
        *events([(24, 4), (50, 4), (51, 5)], program="Z"),
    ]
    assert tuples(
        Timeline.of(make_dataframe(spark, "machine_log", rows)).segments, "program"
    ) == [("Z",)]


def test_programs_with_same_label_are_aggregated_separately(spark):
    rows = events(FORWARD_PASS, program="A.tap") + events(RETURN_PASS, program=A)
    summary_df = program_summary(
        Timeline.of(make_dataframe(spark, "machine_log", rows)).cycles
    )
    assert tuples(summary_df, "program", "label") == [(A, "A"), ("A.tap", "A")]


def test_service_account_filter_requires_exact_match(spark):
    users = ["ADMIN", "Pc-Corte-1", "admin", "ADMIN ", None]
    log_df = make_dataframe(
        spark, "machine_log", [events([(0, 0)], user_name=user)[0] for user in users]
    )
    assert tuples(Timeline.of(log_df).events, "user_name") == [
        ("ADMIN ",),
        ("admin",),
        (None,),
    ]


def test_no_step_crosses_midnight(spark):
    log_df = make_dataframe(
        spark, "machine_log", events([(16 * 3600 - 1, 0), (16 * 3600 + 1, 5)])
    )
    assert tuples(Timeline.of(log_df).steps, "report_date", "dt") == [
        (DAY, None),
        (day(1), None),
    ]
    assert tuples(filter_report_date(log_df, day(1)), "x") == [(5,)]
    assert filter_machine(log_df, "m").isEmpty()


def test_custom_rules_override_defaults(spark):
    slow_pass = [(2 * second, x) for second, x in FORWARD_PASS]
    log_df = make_dataframe(spark, "machine_log", events(slow_pass, user_name="ADMIN"))
    rules = Rules(max_gap_s=6, excluded_users=())
    assert tuples(Timeline.of(log_df, rules).passes, "vel") == [(5,)]


def test_missing_tiebreaker_column_raises(spark):
    with pytest.raises(ValueError, match="seq"):
        Timeline.of(
            make_dataframe(spark, "machine_log", FULL_DAY).drop("seq")
        ).steps.count()


STEP_STRATEGY = st.tuples(
    st.sampled_from([3, 2.5, 1, 0, 3.001, 45]),
    st.sampled_from([20, -20, 0, 150, 0.0004, None]),
)
DAY_STRATEGY = st.lists(
    st.tuples(STEP_STRATEGY, st.integers(1, 6)), min_size=1, max_size=12
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    machines=st.lists(DAY_STRATEGY, min_size=15, max_size=25),
    shuffler=st.randoms(use_true_random=True),
)
def test_segment_invariants_hold_for_generated_logs(
    spark, tmp_path_factory, machines, shuffler
):
    rows = []
    for machine_id, moves in enumerate(machines):
        second = x = 0
        for dt, dx in (step for step, repeats in moves for _ in range(repeats)):
            second, x = second + dt, x + (dx or 0)
            rows += events(
                [(second, None if dx is None else x)],
                machine=str(machine_id),
                seq=len(rows),
            )
    shuffler.shuffle(rows)
    input_dir = write_inputs(tmp_path_factory.mktemp("log"), machine_log=rows)
    columns = ["machine", "segment_id", "start_ts", "end_ts", "vel", "cycle_id"]
    segments_df = Timeline.of(
        Inputs(spark, input_dir).machine_log
    ).unnamed.segments.select(columns)

    assert_matches_sql(segments_df, input_dir, "cycled_segments")
    for machine, machine_segments in (
        segments_df.toArrow().to_pandas().sort_values("segment_id").groupby("machine")
    ):
        event_times = [row["ts"] for row in rows if row["machine"] == machine]
        end_times = machine_segments.end_ts.fillna(machine_segments.start_ts)
        assert [*machine_segments.start_ts, max(event_times)] == [
            min(event_times),
            *end_times,
        ]
        assert (
            (end_times - machine_segments.start_ts)[
                machine_segments.vel.abs() > 0
            ].dt.total_seconds()
            >= 10
        ).all()
        assert set(machine_segments.cycle_id) == set(
            range(machine_segments.cycle_id.max() + 1)
        )
