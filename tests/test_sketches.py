"""Test that sketch estimates match exact results within their stated error bounds."""

import math

from kerf import Timeline
from kerf.analytics.sketches import StopSketchStore
from kerf.plans import analytics
from tests.support import (
    FORWARD_PASS,
    RETURN_PASS,
    day,
    events,
    make_dataframe,
    run_sql,
    tuples,
)

WEEK_START_SQL = "date_trunc('week', report_date)::DATE"


def index_by_key(table, num_key_cols: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in table.to_pylist())
    return {row[:num_key_cols]: row[num_key_cols:] for row in rows}


def within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> bool:
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)), len(sorted_values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_step_quantiles(spark, larger_fleet):
    exact_sql = """
        SELECT site_id, machine, measure, list(value ORDER BY value)
        FROM (SELECT *, unnest(['gap_s', 'axis_speed']) AS measure,
                     unnest([dt, CASE WHEN dt > 0 AND x_vel + y_vel IS NOT NULL
                                      THEN greatest(abs(x_vel), abs(y_vel)) END]) AS value
              FROM ${motion_steps})
        WHERE value IS NOT NULL
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(larger_fleet, exact_sql), 3)
    actual = index_by_key(
        analytics.approx_step_quantiles(spark, larger_fleet).toArrow(), 3
    )
    assert actual.keys() == expected.keys()
    for key, (n, *estimates) in actual.items():
        [values] = expected[key]
        assert n == len(values)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert within_rank_error(estimate, values, quantile, 0.005)


def test_stop_quantiles(spark, larger_fleet):
    exact_sql = f"""
        SELECT if(site_id IS NULL, 'fleet', 'site'), week, site_id,
               list(duration_min ORDER BY duration_min)
        FROM (SELECT *, {WEEK_START_SQL} AS week FROM ${{cycled_segments}})
        WHERE state = 'DETENIDO' AND end_ts IS NOT NULL
        GROUP BY week, ROLLUP (site_id)
    """
    expected = index_by_key(run_sql(larger_fleet, exact_sql), 3)
    actual = index_by_key(
        analytics.approx_stop_quantiles(spark, larger_fleet).toArrow(), 3
    )
    assert actual.keys() == expected.keys()
    for key, (stop_count, max_duration, median, p90) in actual.items():
        [values] = expected[key]
        assert (stop_count, max_duration) == (len(values), values[-1])
        assert within_rank_error(median, values, 0.5, 0.02)
        assert within_rank_error(p90, values, 0.9, 0.02)


def test_sketch_update_replaces_only_affected_days(spark, tmp_path):
    store = StopSketchStore(spark, str(tmp_path))
    for rows in (
        events(FORWARD_PASS + RETURN_PASS) + events([(0, 0), (120, 0)], day(1)),
        events(FORWARD_PASS),
    ):
        store.update(
            Timeline.of(make_dataframe(spark, "machine_log", rows)).unnamed.segments
        )
    actual = tuples(store.weekly_quantiles(), "level", "stops", "p50_min")
    assert actual == [("fleet", 1, 2.0), ("site", 1, 2.0)]


def test_bed_coverage(spark, larger_fleet):
    exact_sql = f"""
        SELECT site_id, machine, if(week IS NULL, 'all', 'week'), week, count(*),
               count(DISTINCT (floor(x), floor(y)))
        FROM (SELECT *, {WEEK_START_SQL} AS week FROM ${{kept_events}})
        WHERE x IS NOT NULL AND y IS NOT NULL
        GROUP BY site_id, machine, ROLLUP (week)
    """
    expected = index_by_key(run_sql(larger_fleet, exact_sql), 4)
    actual = index_by_key(
        analytics.approx_bed_coverage(spark, larger_fleet).toArrow(), 4
    )
    assert actual.keys() == expected.keys()
    for key, (count, distinct_cells) in expected.items():
        assert actual[key][0] == count
        assert abs(actual[key][1] - distinct_cells) <= max(0.05 * distinct_cells, 2)


def test_frequent_programs(spark, larger_fleet):
    exact_sql = f"""
        SELECT {WEEK_START_SQL} AS week, program, sum(count(*)) OVER (PARTITION BY week)::BIGINT, count(*)
        FROM ${{kept_events}}
        WHERE program <> 'No File Loaded.'
        GROUP BY week, program
    """
    expected = index_by_key(run_sql(larger_fleet, exact_sql), 2)
    actual = index_by_key(
        analytics.approx_frequent_programs(spark, larger_fleet).toArrow(), 2
    )
    assert {
        key for key, (total, count) in expected.items() if count >= total / 100
    } <= actual.keys()
    for key, (week_events, estimate) in actual.items():
        total, count = expected[key]
        assert week_events == total and count >= 0.005 * total
        assert abs(estimate - count) <= 0.0025 * total
