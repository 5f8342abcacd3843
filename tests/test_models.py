"""Test models against exact solutions, or against simple baselines on held-out days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerf import Timeline
from kerf.distributed.execution import run_concurrently
from kerf.distributed.scratch import materialize
from kerf.models import (
    cycle_time,
    day_profiles,
    forecast,
    program_inference,
    stop_risk,
    toolpaths,
)
from kerf.plans import models
from kerf.plans.activity import load_timeline
from kerf.plans.catalog import discover_queries
from kerf.schema import MACHINE_DAY
from tests.support import (
    NO_PROGRAM,
    FORWARD_PASS,
    day,
    events,
    make_dataframe,
    run_sql_to_pandas,
    tuples,
)

MACHINE_KEY = ["site_id", "machine"]
CYCLE_KEY = [*MACHINE_DAY, "cycle_id"]
FEATURES = list(day_profiles.FEATURES)
TEST_SPLIT_SQL = (
    "report_date > (SELECT max(report_date) - 7 FROM ${kept_events}) AS tested"
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def held_out(actual: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Assert that the actual and expected rows match one-to-one, and return their join."""
    joined = actual.merge(expected, validate="one_to_one")
    assert len(joined) == len(actual) == len(expected)
    return joined


def make_straight_pass(
    start: float, seconds: int, length: float, sway: float = 0
) -> list[tuple]:
    return [
        (start + n, length * n / seconds, sway * (n & 1)) for n in range(seconds + 1)
    ]


@pytest.fixture(scope="module")
def results(spark, larger_fleet) -> dict[str, pd.DataFrame]:
    queries = discover_queries(models)
    tasks = [
        lambda query=query: to_pandas(query(spark, larger_fleet))
        for query in queries.values()
    ]
    return dict(zip(queries, run_concurrently(spark, tasks), strict=True))


@pytest.fixture(scope="module")
def cycles(larger_fleet):
    return run_sql_to_pandas(
        larger_fleet, f"SELECT *, {TEST_SPLIT_SQL} FROM ${{production_cycles}}"
    )


@pytest.fixture(scope="module")
def totals(larger_fleet):
    return run_sql_to_pandas(larger_fleet, "FROM ${machine_totals}")


@pytest.fixture(scope="module")
def day_features(totals):
    active_days = totals[totals.operation_min > 0]
    return active_days.assign(
        utilization=active_days.motion_min / active_days.operation_min,
        log_operation=np.log1p(active_days.operation_min),
        log_cycles=np.log(active_days.cycles),
    )


def test_cycle_time_model_beats_program_median_baseline(results, cycles):
    predictions = held_out(results["cycle_time_model"], cycles[cycles.tested])
    train_df = cycles[~cycles.tested]
    medians = predictions.program.map(train_df.groupby("program").motion_min.median())
    baseline = medians.fillna(train_df.motion_min.median())
    assert predictions.predicted_min.between(0, np.inf, inclusive="neither").all()
    mae = (predictions.predicted_min - predictions.motion_min).abs().mean()
    assert mae < (baseline - predictions.motion_min).abs().mean()


def test_cycle_time_model_fits_on_training_days_only(spark):
    test_rows = [
        *events(make_straight_pass(0, 60, 600), day(7)),
        *events(
            FORWARD_PASS,
            day(1),
            machine="new",
            program="new",
            feed_override=None,
            user_name=None,
        ),
    ]
    for train_rows, expected in (
        (events(FORWARD_PASS), pytest.approx(0.2)),
        ([], None),
    ):
        predictions = cycle_time.backtest_cycle_times(
            make_dataframe(spark, "machine_log", train_rows + test_rows)
        )
        assert tuples(predictions, "motion_min", "predicted_min") == [
            (0.2, expected),
            (1, expected),
        ]


def test_forecast_is_comparable_to_machine_mean_baseline(results, totals):
    predictions = results["motion_forecast"]
    start = totals.report_date.max() - pd.Timedelta(days=7)
    history = totals[totals.report_date < start]
    means = (
        history.groupby(MACHINE_KEY).motion_min.sum()
        / (start - totals.report_date.min()).days
    )
    predictions = predictions.join(means.rename("guess"), on=MACHINE_KEY).merge(
        totals, how="left"
    )

    assert len(predictions) == 7 * len(means) and predictions.report_date.min() == start
    assert predictions.actual_min.equals(predictions.motion_min.fillna(0))
    assert predictions.forecast_min.between(0, 1440).all()
    error = np.linalg.norm(predictions.forecast_min - predictions.actual_min)
    assert error <= 1.02 * np.linalg.norm(predictions.guess - predictions.actual_min)


def test_forecast_learns_weekend_seasonality_per_machine(spark):
    dates = [day(n) for n in range(21)]
    rows = [
        (n, "weekdays", date, 100.0)
        for n in range(9)
        for date in dates
        if date.weekday() < 5
    ]
    rows += [(0, "always", date, 100.0) for date in dates]
    history = spark.createDataFrame(rows, [*MACHINE_DAY, "motion_min"])
    for _, machine, date, minutes in tuples(forecast.forecast_motion(history, day(21))):
        is_active = machine == "always" or date.weekday() < 5
        assert minutes == pytest.approx(100 if is_active else 0, abs=5)


def test_program_inference_beats_most_frequent_program_baseline(
    results, larger_fleet, cycles
):
    predictions = results["infer_missing_program"]
    train_df = cycles[~cycles.tested]
    most_frequent = train_df.groupby(MACHINE_KEY).program.agg(
        lambda names: names.mode()[0]
    )
    test_df = held_out(predictions[predictions.role == "test"], cycles[cycles.tested])
    test_df = test_df.join(most_frequent.rename("guess"), on=MACHINE_KEY)
    moving_cycles = run_sql_to_pandas(
        larger_fleet, "FROM ${cycle_summary} WHERE motion_min > 0"
    )

    assert (predictions.role == "unnamed").sum() == len(moving_cycles) - len(cycles)
    assert predictions.predicted_program.isin(train_df.program).all()
    accuracy = (test_df.predicted_program == test_df.program).mean()
    assert accuracy > max(0.8, (test_df.guess == test_df.program).mean())


def test_infers_missing_program_from_path_length(spark):
    cycle_specs = [
        (0, "short", 120),
        (1, "short", 120),
        (2, "long", 300),
        (3, "long", 300),
    ]
    cycle_specs += [
        (4, "short", 120),
        (5, NO_PROGRAM, 300),
        (6, None, 120),
        (20, "unseen", 300),
    ]
    rows = [
        row
        for offset, program, length in cycle_specs
        for row in events(
            make_straight_pass(0, 12, length), day(offset), program=program
        )
    ]
    predictions = program_inference.infer_missing_programs(
        make_dataframe(spark, "machine_log", rows)
    )
    assert tuples(predictions, "report_date", "role", "predicted_program") == [
        (day(5), "unnamed", "long"),
        (day(6), "unnamed", "short"),
        (day(20), "test", "long"),
    ]


def test_stop_risk_auc_is_comparable_to_machine_rate_baseline(results, larger_fleet):
    stops = run_sql_to_pandas(
        larger_fleet,
        f"SELECT *, duration_min >= 5 AS is_long, {TEST_SPLIT_SQL} FROM ${{cycled_segments}} "
        "WHERE state = 'DETENIDO' AND end_ts IS NOT NULL",
    )
    scored = held_out(results["long_stop_risk"], stops[stops.tested])
    train_df = stops[~stops.tested]
    base_rate = scored.join(
        train_df.groupby(MACHINE_KEY).is_long.mean().rename("share"), on=MACHINE_KEY
    ).share

    def compute_auc(score: pd.Series) -> float:
        num_positives = scored.is_long.sum()
        return (score.rank()[scored.is_long].mean() - (num_positives + 1) / 2) / (
            len(scored) - num_positives
        )

    assert scored.risk.between(0, 1).all()
    baseline_auc = compute_auc(base_rate.fillna(train_df.is_long.mean()))
    assert compute_auc(scored.risk) >= baseline_auc - 0.03


def test_stop_risk_does_not_leak_future_data(spark, fleet):
    segments = materialize(load_timeline(spark, fleet).unnamed.segments)
    original_scores = stop_risk.backtest_stop_risk(segments)
    first_day = original_scores.agg(F.min("report_date")).first()[0]
    is_future = (F.col("report_date") >= first_day) & (F.col("segment_id") >= 4)
    perturbed = segments.withColumn(
        "duration_min", F.when(is_future, 99.0).otherwise(F.col("duration_min"))
    )

    join_keys = [*MACHINE_DAY, "segment_id"]
    joined = to_pandas(original_scores).merge(
        to_pandas(stop_risk.backtest_stop_risk(perturbed)), on=join_keys
    )
    is_unchanged = np.isclose(joined.risk_x, joined.risk_y, atol=1e-6)
    assert is_unchanged[joined.segment_id <= 4].all() and not is_unchanged.all()


@pytest.mark.parametrize(
    ("pauses", "risk"), [([], None), ([20], 0), ([400], 1), ([20, 400], 0.5)]
)
def test_stop_risk_with_sparse_history(spark, pauses, risk):
    rows = [
        row
        for n, pause in enumerate(pauses)
        for row in events([(0, 0), (pause, 0)], day(n))
    ]
    rows += events([(0, 0), (60, 0)], day(30), machine="new")
    segments = Timeline.of(make_dataframe(spark, "machine_log", rows)).unnamed.segments
    assert tuples(stop_risk.backtest_stop_risk(segments), "risk") == [
        (pytest.approx(risk, abs=1e-4),)
    ]


def test_clusters_are_tighter_than_operating_time_quartiles(results, day_features):
    clustered = results["machine_day_clusters"]
    joined = held_out(
        clustered, day_features.rename(columns={name: f"_{name}" for name in FEATURES})
    )
    joined = joined.sort_values(["operation_min", *MACHINE_DAY])
    points = joined[FEATURES].to_numpy()
    np.testing.assert_allclose(points, joined[[f"_{name}" for name in FEATURES]])
    points = (points - points.mean(0)) / points.std(0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array([points[labels == label].mean(0) for label in range(4)])
        return ((points[:, None] - centroids) ** 2).sum(2)

    indices = np.arange(len(points))
    labels = joined.cluster_id.to_numpy()
    quartiles = indices * 4 // len(points)
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances(labels)[indices, labels].sum()
        <= squared_distances(quartiles)[indices, quartiles].sum()
    )


def test_day_anomaly_scores_match_squared_mahalanobis_distance(results, day_features):
    days = day_features[day_features.groupby(MACHINE_KEY).cycles.transform("size") >= 5]
    residuals = (
        days[FEATURES] - days.groupby(MACHINE_KEY)[FEATURES].transform("mean")
    ).to_numpy()
    inverse_covariance = np.linalg.inv(residuals.T @ residuals / len(days))
    days = days.assign(expected=((residuals @ inverse_covariance) * residuals).sum(1))
    joined = held_out(results["unusual_machine_days"], days)
    np.testing.assert_allclose(joined.score, joined.expected, atol=1e-8)
    assert joined.unusual.equals(joined.expected > 11.345)


def test_identical_days_are_not_anomalous_and_share_a_cluster(spark):
    rows = [(1, "M", day(n), 7.3, 2.1, 3) for n in range(6)]
    totals = spark.createDataFrame(
        rows, [*MACHINE_DAY, "operation_min", "motion_min", "cycles"]
    )
    assert (
        tuples(day_profiles.score_day_anomalies(totals), "score", "unusual")
        == [(0, False)] * 6
    )
    assert tuples(day_profiles.cluster_days(totals), "cluster_id") == [(0,)] * 6


def test_pace_factors_match_dense_ridge_solution(results, cycles):
    pairs = (
        cycles.groupby([*MACHINE_KEY, "program"])
        .motion_min.agg(["size", "median"])
        .reset_index()
    )
    pairs = pairs[pairs["size"] >= 3]
    machines = pairs.groupby(MACHINE_KEY)
    design_matrix = (
        np.hstack([pd.get_dummies(machines.ngroup()), pd.get_dummies(pairs.program)])
        * 1.0
    )
    log_medians = np.log(pairs["median"])
    normal_matrix = design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (log_medians - log_medians.mean())
    )
    expected = machines.size().rename("programs").reset_index()
    expected["expected"] = np.exp(effects[: len(expected)])

    joined = held_out(results["machine_pace_factors"], expected)
    np.testing.assert_allclose(joined.pace_factor, joined.expected, rtol=1e-8)


def test_detects_and_classifies_injected_toolpath_faults(spark):
    passes = {
        f"usual {n}": make_straight_pass(0, 20 + n, (-1) ** n * (400 + n / 4))
        for n in range(12)
    }
    passes["turned on the bed"] = [
        (second, 50, x) for second, x, _ in make_straight_pass(0, 20, 400)
    ]
    faults = {
        "cut_short": make_straight_pass(0, 12, 150),
        "overrun": make_straight_pass(0, 40, 900),
        "off_line": [
            (second, x, x / 8) for second, x, _ in make_straight_pass(0, 20, 400)
        ],
        "wandering": make_straight_pass(0, 40, 400, sway=10),
    }
    rows = [
        row
        for name, path in (passes | faults).items()
        for row in events(path, machine=name)
    ]
    rows += events(FORWARD_PASS, machine="rare", program="rare")
    shapes = toolpaths.compute_pass_shapes(make_dataframe(spark, "machine_log", rows))
    findings = dict(
        tuples(toolpaths.score_toolpath_anomalies(shapes), "machine", "finding")
    )
    assert findings == dict.fromkeys([*passes, "rare"]) | {
        name: name for name in faults
    }


def make_polyline_path(
    *vertices: tuple[int, int], pause_at: int | None = None
) -> list[tuple]:
    """Return (second, x, y) samples along a polyline at 10 mm/s, optionally pausing 60 s at step `pause_at`."""
    points = [vertices[0]]
    for start, end in zip(vertices, vertices[1:], strict=False):
        points += np.linspace(
            start, end, round(np.hypot(*np.subtract(end, start)) / 10) + 1
        )[1:].tolist()
    samples = [(second, *point) for second, point in enumerate(points)]
    if pause_at is None:
        return samples
    return samples[: pause_at + 1] + [
        (second + 60, x, y) for second, x, y in samples[pause_at:]
    ]


def test_flags_wrong_shape_of_normal_size_but_not_resumed_cut(spark):
    l_shape = [(0, 0), (500, 0), (500, 300)]
    cuts = {
        f"usual {n}": make_polyline_path(*((x + 7 * n, y) for x, y in l_shape))
        for n in range(9)
    } | {
        "backwards": make_polyline_path(*l_shape[::-1]),
        "mirrored": make_polyline_path(*((x, -y) for x, y in l_shape)),
        "resumed": make_polyline_path(*l_shape, pause_at=30),
        "aborted": make_polyline_path(*l_shape)[:30],
        "staircase": make_polyline_path(
            *(((n + 1) // 2 * 100, n // 2 * 60) for n in range(11))
        ),
    }
    rows = [row for name, path in cuts.items() for row in events(path, machine=name)]
    scored = toolpaths.score_toolpath_anomalies(
        toolpaths.compute_pass_shapes(make_dataframe(spark, "machine_log", rows))
    )
    assert tuples(
        scored.where("anomalous OR passes > 1"), "machine", "passes", "finding"
    ) == [
        ("aborted", 1, "cut_short"),
        ("resumed", 2, None),
        ("staircase", 1, "other_shape"),
    ]
