"""Test audit and analytics queries against small hand-calculated examples, mostly boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from kerf.plans.catalog import QUERIES
from tests.support import (
    DAY,
    NO_PROGRAM,
    FORWARD_PASS,
    RETURN_PASS,
    at,
    day,
    events,
    make_watermark,
    site,
    tuples,
    write_inputs,
)

MONDAY = day(-3)


@dataclass
class QueryExample:
    """A query test case: input log, result columns to check, and expected rows in ascending order."""

    log: list[dict]
    columns: str
    expected: list[tuple]
    settings: dict = field(default_factory=site)
    marks: list[dict] = field(default_factory=lambda: [make_watermark(day(1))])


def make_cutting_pass(
    start_s: float, duration_s: int = 12, speed: float = 10
) -> list[tuple]:
    """Return the (second, x) points of a cutting pass, sampled every three seconds."""
    return [
        (start_s + second, speed * second) for second in range(0, duration_s + 1, 3)
    ]


def cycles(*passes: tuple[str, int], **fields) -> list[dict]:
    """Build events for (program, duration_s) passes in alternating directions, one minute apart."""
    rows, start_s = [], 0
    for index, (program, duration_s) in enumerate(passes):
        rows += events(
            make_cutting_pass(start_s, duration_s, 10 * (-1) ** index),
            program=program,
            **fields
        )
        start_s += duration_s + 60
    return rows


def make_short_cycles(programs: str | list[str], **fields) -> list[dict]:
    return cycles(*((program, 12) for program in programs), **fields)


def make_single_event(second: float = 0, event_date=DAY, **fields) -> list[dict]:
    return events([(second, 0)], event_date, **fields)


OVERLAPPING_PASS_EVENTS = [
    row
    for name, start_s in zip("ABCD", (0, 12, 9, 30))
    for row in events(make_cutting_pass(start_s), machine=name)
]
ENTRY_LINES = [
    ("totals", None, None),
    *(("programs", p, None) for p in "ab"),
    *(("detail", None, n) for n in (1, 2, 3)),
]

EXAMPLES = {
    "axis_odometer": QueryExample(
        events([(0, 4000), (3, 4030), (603, 0), (606, 30)])
        + events([*FORWARD_PASS, (13, 0)], day(1)),
        "report_date x_mm x_unlogged_mm x_total_mm y_total_mm",
        [(DAY, 60, 4030, 60, 0), (day(1), 120, 0, 180, 0)],
    ),
    "machine_reliability": QueryExample(
        events(
            make_cutting_pass(0)
            + make_cutting_pass(12 + 300)
            + make_cutting_pass(324 + 299.4)
        )
        + events(FORWARD_PASS, machine="N"),
        "machine interruptions running_min down_min mean_between_min mean_resume_min",
        [("M", 1, 0.6 + 4.99, 5, 0.6 + 4.99, 5), ("N", 0, 0.2, 0, None, None)],
    ),
    "machine_effectiveness": QueryExample(
        events(FORWARD_PASS + RETURN_PASS)
        + events(make_cutting_pass(0, 48), machine="N")
        + events(FORWARD_PASS, machine="O", program=None),
        "machine production_cycles availability performance effectiveness",
        [
            ("M", 2, 0.4 / 1.4, 2, 0.8 / 1.4),
            ("N", 1, 1, 0.5, 0.5),
            ("O", 0, 1, None, None),
        ],
    ),
    "velocity_steps": QueryExample(
        events(FORWARD_PASS + RETURN_PASS),
        "start_ts valid_to vel",
        [(at(0), at(12), 10), (at(12), at(72), 0), (at(72), None, -10)],
    ),
    "events_with_cycles": QueryExample(
        make_short_cycles("ab"),
        "seq segment_id cycle_id state cycle_program",
        [
            *((seq, 1, 0, "MOVIMIENTO", "a") for seq in range(4)),
            (4, 2, 0, "DETENIDO", "a"),
            *((seq, 3, 1, "MOVIMIENTO", "b") for seq in range(5, 10)),
        ],
    ),
    "idle_days": QueryExample(
        make_single_event(16 * 3600 - 0.001, machine=None, user_name="ADMIN")
        + make_single_event(ts=None)
        + make_single_event(-8 * 3600, day(2)),
        "report_date weekday",
        [(day(1), 4)],
        marks=[make_watermark(day(3))],
    ),
    "idle_machines": QueryExample(
        make_single_event(machine="A", user_name="ADMIN") * 2
        + make_single_event(machine="B"),
        "machine report_date position service_rows",
        [("A", DAY, 1, 2), ("C", DAY, 4, 0)],
        site(machine_names=["A", "B", "A", "C"]),
        [make_watermark(day(2))],
    ),
    "report_order": QueryExample(
        make_short_cycles("ba"),
        "line_no section program segment_id",
        [
            (n, *line)
            for n, line in enumerate(
                [*ENTRY_LINES, ("totals", None, None), *ENTRY_LINES], 1
            )
        ],
        site(machine_names=["M", "idle", "M"]),
    ),
    "machine_families": QueryExample(
        make_short_cycles("ppppq", machine="B")
        + make_short_cycles("qr", machine="A", site_id=2)
        + make_short_cycles("r", machine="C")
        + make_short_cycles("sssssp", machine="D"),
        "machine regular_programs family_site_id family_machine family_size family_sites",
        [
            ("A", 2, 2, "A", 3, 2),
            ("B", 2, 2, "A", 3, 2),
            ("C", 1, 2, "A", 3, 2),
            ("D", 1, 1, "D", 1, 1),
        ],
    ),
    "late_rows_audit": QueryExample(
        events(FORWARD_PASS)
        + make_single_event(synced_on=day(2))
        + make_single_event(synced_on=day(4))
        + make_single_event(0, day(5), synced_on=day(9)),
        "report_date closed_on events late_events max_days_late",
        [(DAY, day(1), 7, 2, 3)],
        marks=[make_watermark(DAY), make_watermark(day(1)), make_watermark(day(5))],
    ),
    "sync_outages": QueryExample(
        [row for n in (1, 2, 4, 4, 5) for row in make_single_event(synced_on=day(n))],
        "first_missed resumed_on missed_days backlog_rows",
        [(day(2), day(4), 2, 3)],
        marks=[
            *(make_watermark(day(n)) for n in (0, 1, 1, 4)),
            make_watermark(day(2), mark_text="no date"),
        ],
    ),
    "log_quality_profile": QueryExample(
        events([(0, 4500), (0, 4500), (5, 4500.1), (4, float("nan")), (4, None)])
        + make_single_event(ts=None, machine=None)
        + events([(6, 0), (7, 0), (8, 0)], user_name="ADMIN", program=NO_PROGRAM)
        + make_single_event(9, user_name=None, program=None),
        "row_count no_time no_machine no_user no_position unloaded service_rows "
        "out_of_range repeats out_of_order",
        [(10, 1, 1, 1, 2, 3, 3, 1, 2, 2)],
    ),
    "report_coverage": QueryExample(
        events(FORWARD_PASS)
        + make_single_event(ts=None)
        + make_single_event(0, day(1), machine="X")
        + make_single_event(machine="X", user_name="ADMIN")
        + make_single_event(user_name="ADMIN", synced_on=day(2))
        + make_single_event(synced_on=day(2)),
        "share outcome",
        [
            *(
                (0.1, reason)
                for reason in (
                    "late",
                    "no_time",
                    "service_user",
                    "skipped_weekday",
                    "unlisted_machine",
                )
            ),
            (0.5, "reportable"),
        ],
        site(report_days=[DAY.weekday()]),
    ),
    "unlisted_machines": QueryExample(
        make_single_event()
        + make_single_event(machine=" m")
        + make_single_event(0, day(1), machine=" m")
        + make_single_event(machine="X", ts=None),
        "machine row_count active_days first_ts last_ts likely_machine",
        [(" m", 2, 2, at(0), at(0, day(1)), "m "), ("X", 1, 0, None, None, None)],
        site(machine_names=["m ", "M"]),
    ),
    "coordinate_resets": QueryExample(
        events(
            [(0, 0, 0), (1, 50, 0), (2, 101, 0), (2, 101, 5), (3, 150, 54), (4, 0, 0)]
        ),
        "step_no from_x to_x axis to_origin",
        [
            (2, 50, 101, "x", False),
            (3, 101, 101, "y", False),
            (5, 150, 0, "both", True),
        ],
    ),
    "repeated_rows_impact": QueryExample(
        events([*FORWARD_PASS, (40, 120), (40, 120), *RETURN_PASS])
        + events(FORWARD_PASS, machine="N"),
        "repeats segments motion_min cycles clean_segments clean_motion_min clean_cycles",
        [(1, 5, 0.4, 1, 3, 0.4, 2)],
    ),
    "threshold_sensitivity": QueryExample(
        events(make_cutting_pass(0, 12, speed=40)),
        "max_gap_s max_axis_speed min_run_s segments motion_min stopped_min",
        [
            (2, 50, 10, 2, 0, 0.2),
            (3, 30, 10, 2, 0, 0.2),
            (3, 50, 5, 1, 0.2, 0),
            (3, 50, 10, 1, 0.2, 0),
            (3, 50, 20, 1, 0, 0.2),
            (3, 100, 10, 1, 0.2, 0),
            (5, 50, 10, 1, 0.2, 0),
        ],
    ),
    "fleet_rollup": QueryExample(
        events(FORWARD_PASS + RETURN_PASS)
        + events(FORWARD_PASS, day(3))
        + events(FORWARD_PASS, site_id=2)
        + make_single_event(0, day(4)),
        "week_start level site_id machine_days cycles utilization",
        [
            (MONDAY, "fleet", None, 3, 4, 0.8 / 1.8),
            *(
                (MONDAY, level, *row)
                for level in ("machine", "site")
                for row in ((1, 2, 3, 0.375), (2, 1, 1, 1))
            ),
            *(
                (day(4), level, n, 1, 1, None)
                for level, n in (("fleet", None), ("machine", 1), ("site", 1))
            ),
        ],
    ),
    "hourly_activity": QueryExample(
        events([*make_cutting_pass(3594), (3 * 3600, 0)]),
        "hour_ts motion_s stopped_s",
        [(at(0), 6, 0), (at(3600), 6, 3594), (at(7200), 0, 3600)],
    ),
    "utilization_trend": QueryExample(
        events(FORWARD_PASS + RETURN_PASS)
        + events(FORWARD_PASS, day(7))
        + make_single_event(0, day(8)),
        "report_date utilization baseline_days baseline_utilization ratio",
        [
            (DAY, 2 / 7, 0, None, None),
            (day(7), 1, 1, 2 / 7, 3.5),
            (day(8), None, 1, 1, None),
        ],
    ),
    "idle_streaks": QueryExample(
        [
            row
            for n in (0, 1, 3, 5)
            for row in make_single_event(0, day(n), user_name="ADMIN")
        ]
        + make_single_event(0, day(4)),
        "first_day last_day idle_days ongoing",
        [(DAY, day(3), 3, False), (day(5), day(5), 1, True)],
    ),
    "site_concurrency": QueryExample(
        OVERLAPPING_PASS_EVENTS,
        "machines_moving seconds first_ts",
        [(0, 6, at(24)), (1, 24, at(0)), (2, 12, at(9))],
    ),
    "operator_overlaps": QueryExample(
        OVERLAPPING_PASS_EVENTS + events(FORWARD_PASS, machine="E", user_name="op 1"),
        "machine_a machine_b pass_pairs overlap_s first_ts",
        [("A", "C", 1, 3, at(9)), ("B", "C", 1, 9, at(12))],
    ),
    "work_session_totals": QueryExample(
        events([(15 * 3600, 0), (17 * 3600, 0), (19 * 3600 + 0.001, 0)]),
        "session_no events operation_min stopped_min cycles",
        [(1, 2, 120, 120, 1), (2, 1, 0, 0, 1)],
    ),
    "longest_stops": QueryExample(
        [row for name in "fedcba" for row in events([(0, 0), (600, 0)], machine=name)]
        + events([(0, 0), (601, 0)], machine="longer")
        + events([(-1, 0), (599, 0)], machine="sooner"),
        "stop_rank machine duration_min",
        [
            (1, "longer", 10.017),
            (2, "sooner", 10),
            (3, "a", 10),
            (4, "b", 10),
            (5, "c", 10),
        ],
    ),
    "stop_causes": QueryExample(
        events(
            [
                (0, 0),
                (10, 0),
                (11, 100),
                (14, 130),
                (20, 130),
                (23, 160),
                (26, 190),
                (29, 160),
                (32, 130),
            ]
        ),
        "cause steps seconds share",
        [
            ("gap", 2, 16, 0.5),
            ("jump", 1, 1, 1 / 32),
            ("no_net_motion", 4, 12, 0.375),
            ("short_move", 1, 3, 3 / 32),
        ],
    ),
    "program_benchmarks": QueryExample(
        [row for n in (12, 24, 60) for row in cycles(("b", n), site_id=n)]
        + cycles(("a", 96)),
        "program machines median_min p90_min motion_min motion_rank cumulative_share",
        [("a", 1, 1.6, 1.6, 1.6, 1, 0.5), ("b", 3, 0.4, 0.88, 1.6, 2, 1)],
    ),
    # A single outlier among ten values is exactly three standard deviations from the mean; among eleven, it is further.
    "standard_cycle_times": QueryExample(
        cycles(*[("a", 12)] * 9, ("a", 72), *[("b", 12)] * 10, ("b", 72)),
        "program cycles kept rounds standard_min high_min",
        [("a", 10, 10, 0, 0.3, 1.2), ("b", 11, 10, 1, 0.2, 0.2)],
    ),
    "program_changeovers": QueryExample(
        make_short_cycles(["a", NO_PROGRAM, "b", "a", "b"]),
        "from_program to_program changeovers total_s min_s max_s",
        [("a", "b", 2, 192, 60, 132), ("b", "a", 1, 60, 60, 60)],
    ),
    "slow_cycles": QueryExample(
        cycles(*(("a", n) for n in (12, 12, 12, 24, 27)))
        + cycles(*[("a", 12)] * 3, ("a", 60), machine="N"),
        "machine cycle_id motion_min peers median_min ratio",
        [("M", 4, 0.45, 5, 0.2, 2.25)],
    ),
    "cycle_time_drift": QueryExample(
        cycles(("a", 12), ("b", 12))
        + cycles(("a", 12), ("a", 24), ("b", 12), on=day(1))
        + cycles(("a", 24), ("b", 12), on=day(2))
        + cycles(("a", 36), on=day(4)),
        "program days mean_min fitted_first_min fitted_last_min",
        [("a", 4, 0.375, 0.2, 0.6)],
    ),
    "operator_summary": QueryExample(
        events(FORWARD_PASS) + events(RETURN_PASS, user_name=None),
        "user_name week_start passes motion_min stopped_min utilization",
        [("OP 1", MONDAY, 1, 0.2, 1, 1 / 6), (None, MONDAY, 1, 0.2, 0, 1)],
    ),
    "cycle_geometry": QueryExample(
        events(
            [
                (0, 0, 0),
                (3, 30, 40),
                (6, 60, 80),
                (9, 90, 40),
                (12, 120, 0),
                (13, 4000, 0),
            ]
        ),
        "steps path_mm path_s path_speed width_mm height_mm",
        [(4, 200, 12, 200 / 12, 120, 80)],
    ),
    "feed_override_effect": QueryExample(
        events(FORWARD_PASS)
        + events(make_cutting_pass(0, speed=6), machine="N", feed_override=50)
        + events(FORWARD_PASS, machine="O", program="B", feed_override=80),
        "program feed_override steps seconds speed relative_speed",
        [
            ("A.tap", 50, 4, 12, 6, 0.6),
            ("A.tap", 100, 4, 12, 10, 1),
            ("B", 80, 4, 12, 10, None),
        ],
    ),
    "position_heatmap": QueryExample(
        events(
            [(0, -0.1, 0), (2, 0, 0), (3, 99.9, 0), (9, 4500, -4500), (20, 4500.1, 0)]
        ),
        "cell_x cell_y events moving_s",
        [(-1, 0, 1, 2), (0, 0, 2, 0), (45, -45, 1, 0)],
    ),
    "chart_minute_series": QueryExample(
        events(
            [(0, None, 1), (1, 5, None), (2, 9, 3), (59.999, 2, None), (60, None, None)]
        ),
        "minute_ts events x_first x_last x_min x_max y_first y_last",
        [(at(0), 4, 5, 2, 2, 9, 1, 3), (at(60), 1, *[None] * 6)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and return futures for their rows, keyed by query name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    root_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        tables = {
            "machine_log": example.log,
            "site_settings": [example.settings],
            "sync_marks": example.marks,
        }
        return tuples(
            QUERIES[name](spark, write_inputs(root_dir / name, **tables)),
            *example.columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_example, name) for name in query_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        )
        for row in EXAMPLES[name].expected
    ]
    assert results[name].result() == expected
