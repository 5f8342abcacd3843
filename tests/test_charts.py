"""Test chart sampling and toolpath simplification against brute-force implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from kerf import Timeline
from kerf.analytics import charts
from kerf.analytics.polyline import simplify_distributed, simplify_local
from kerf.distributed.skew import MAX_GROUP_ROWS_KEY
from kerf.operators.events import filter_valid_events
from kerf.plans import analytics
from kerf.schema import MACHINE_DAY
from tests.support import (
    assert_same_rows,
    events,
    make_dataframe,
    run_sql,
    run_sql_to_pandas,
    tuples,
)

PASS_POINTS_SQL = """
    WITH passes AS (
        SELECT site_id, machine, report_date, segment_id, min(step_no) AS low, max(step_no) AS high
        FROM ${motion_steps} s JOIN ${run_velocities} r USING (site_id, machine, report_date, run_id)
        WHERE vel <> 0
        GROUP BY ALL
    )
    SELECT site_id, machine, report_date, segment_id, step_no, ts, x, y
    FROM passes JOIN ${position_series} p USING (site_id, machine, report_date)
    WHERE step_no BETWEEN low AND high + 1 AND x IS NOT NULL AND y IS NOT NULL
    ORDER BY ALL
"""


def distance_to_segment(point, start, end) -> float:
    chord = end - start
    projection = (
        np.dot(point - start, chord) / np.dot(chord, chord) if chord.any() else 0
    )
    return math.dist(point, start + min(max(projection, 0), 1) * chord)


def count_douglas_peucker_points(path: np.ndarray) -> int:
    """Count the points retained by recursive Douglas-Peucker simplification."""
    distances = [distance_to_segment(point, path[0], path[-1]) for point in path[1:-1]]
    if max(distances, default=0) <= 1:
        return min(len(path), 2)
    split_idx = 1 + int(np.argmax(distances))
    return (
        count_douglas_peucker_points(path[: split_idx + 1])
        + count_douglas_peucker_points(path[split_idx:])
        - 1
    )


def assert_shapes_preserved(retained_pdf, points_pdf) -> None:
    flagged_pdf = points_pdf.merge(retained_pdf.assign(kept=1), how="left")
    assert flagged_pdf.kept.sum() == len(retained_pdf)
    for _, pass_pdf in flagged_pdf.groupby([*MACHINE_DAY, "segment_id"]):
        path, retained_indices = pass_pdf[["x", "y"]].to_numpy(), np.flatnonzero(
            pass_pdf.kept == 1
        )
        assert (retained_indices[0], retained_indices[-1]) == (0, len(path) - 1)
        for start, end in zip(retained_indices, retained_indices[1:], strict=False):
            assert all(
                distance_to_segment(p, path[start], path[end]) <= 1.000001
                for p in path[start:end]
            )


@pytest.fixture(scope="module")
def pass_points(fleet):
    return run_sql_to_pandas(fleet, PASS_POINTS_SQL)


def test_simplification_preserves_shape_and_matches_douglas_peucker_count(
    spark, fleet, pass_points
):
    retained_pdf = analytics.simplify_toolpaths(spark, fleet).toArrow().to_pandas()
    assert_shapes_preserved(retained_pdf, pass_points)
    passes = pass_points.groupby([*MACHINE_DAY, "segment_id"])
    expected_count = sum(
        count_douglas_peucker_points(pass_pdf[["x", "y"]].to_numpy())
        for _, pass_pdf in passes
    )
    assert len(retained_pdf) == pytest.approx(expected_count, rel=0.01)


def test_straight_pass_exceeding_task_size_simplifies_to_endpoints(spark, configure):
    configure({MAX_GROUP_ROWS_KEY: 100_000})
    log_df = spark.range(250_001).selectExpr(
        "id AS seq",
        "TIMESTAMP_NTZ '2025-01-02 08:00:00' + id * INTERVAL 0.1 SECOND AS ts",
        "id * 0.5D AS x",
        "0D AS y",
        "100D AS feed_override",
        "'A' AS program",
        "'OP' AS user_name",
        "'M' AS machine",
        "1L AS site_id",
    )
    retained_df = charts.simplify_toolpaths(
        Timeline.of(log_df).unnamed.ordered_pass_steps
    )
    assert tuples(retained_df, "step_no") == [(1,), (250_001,)]


def test_retained_points_are_independent_of_task_size(spark, configure, monkeypatch):
    configure({MAX_GROUP_ROWS_KEY: 1300})
    monkeypatch.setattr("kerf.analytics.polyline.MANY_SPLITS", 2)
    monkeypatch.setattr("kerf.analytics.polyline.HALVE_EVERY", 2)
    shapes_expr = (
        "explode(map('wave', 40 * sin(id / 300), 'zigzag', id % 2 * 9)) AS (shape, y)"
    )
    points_df = spark.range(1, 2400).selectExpr(
        "id AS step_no", "id AS ts", "id * 2D AS x", shapes_expr
    )
    expected_df = simplify_local(points_df, ["shape"], 1.0)
    assert tuples(simplify_distributed(points_df, ["shape"], 1.0)) == tuples(
        expected_df
    )
    assert expected_df.where("shape = 'wave'").count() < 40


def test_sample_contains_one_source_event_per_stratum(spark, fleet):
    strata = run_sql(
        fleet,
        """
        SELECT *, count(*) OVER (PARTITION BY site_id, machine, report_date, stratum) AS weight
        FROM (SELECT *, count(*) OVER (PARTITION BY site_id, machine, report_date) AS n,
                     (step_no - 1) * least(n, 100) // n AS stratum
              FROM ${position_series})
        """,
    )
    sample_df = analytics.sample_chart_points(spark, fleet)
    sampled_rows = tuples(sample_df)
    candidate_rows = set(tuples(strata, *sample_df.columns))
    assert set(sampled_rows) < candidate_rows
    assert [row[:4] for row in sampled_rows] == sorted(
        {row[:4] for row in candidate_rows}
    )


def test_sampling_is_uniform_and_deterministic(spark):
    rows = [
        row for n in range(600) for row in events([(0, 0), (1, 1), (2, 2)], site_id=n)
    ]
    log_df = filter_valid_events(make_dataframe(spark, "machine_log", rows))
    sample_df = charts.sample_chart_points(log_df, points=1)
    sample_counts = Counter(tuples(sample_df, "x"))
    assert len(sample_counts) == 3 and min(sample_counts.values()) > 160
    assert_same_rows(
        sample_df, charts.sample_chart_points(log_df.repartition(5), points=1)
    )
