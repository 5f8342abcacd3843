"""Tests for column expressions: rounding, time arithmetic, velocities and labels."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerf import Rules
from kerf.functions import clock, kinematics, labels, numeric


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def timestamp_lit(text: str):
    return F.lit(text).cast("timestamp_ntz")


def double_lit(value: float | None):
    return F.lit(value).cast("double")


@pytest.mark.parametrize("cycles", [1, 3, 8])
def test_round_scaled_matches_numpy_and_round_display_matches_python(spark, cycles):
    means_df = spark.range(-5000, 50_000).select(
        (F.col("id") / 1000 / cycles).alias("value")
    )
    rounded = means_df.select(
        "value",
        numeric.round_scaled("value", 2).alias("scaled"),
        numeric.round_display("value").alias("display"),
    ).toArrow()
    values = rounded["value"].to_pylist()
    assert rounded["scaled"].to_pylist() == np.round(values, 2).tolist()
    assert rounded["display"].to_pylist() == [round(value, 2) for value in values]


def test_rounding_normalizes_negative_zero(evaluate):
    [zero] = evaluate(numeric.round_scaled(double_lit(-0.0001), 3))
    assert math.copysign(1, zero) == 1


def test_exact_sum_does_not_depend_on_partitioning(spark):
    for num_partitions in (1, 7):
        df = spark.range(10_001, numPartitions=num_partitions)
        assert df.agg(numeric.exact_sum(F.lit(0.017), 3)).first()[0] == 170.017


def test_non_finite_values_become_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(
        *(numeric.finite_or_null(double_lit(value)) for value in values)
    ) == [1.5, *[None] * 4]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    before_gap = timestamp_lit("2025-03-09 01:59:59.5")
    in_gap = timestamp_lit("2025-03-09 02:07:03")
    assert evaluate(
        clock.elapsed_seconds(before_gap, in_gap),
        clock.floor_time(in_gap, 5),
        labels.clock_label(in_gap),
        clock.week_start(clock.event_date(in_gap)),
    ) == [
        423.5,
        datetime.datetime(2025, 3, 9, 2, 5),
        "02:07",
        datetime.date(2025, 3, 3),
    ]


def test_parse_control_date_requires_complete_valid_date(evaluate):
    valid_dates = ["2025-03-04", "2025-3-4"]
    invalid_dates = [
        "2025",
        "2025-03",
        "2025-03-04 05:00",
        "2025-02-30",
        "25-3-4",
        "2025-03-04\n",
        "",
    ]
    parsed = evaluate(
        *(clock.parse_control_date(F.lit(text)) for text in valid_dates + invalid_dates)
    )
    assert parsed == [datetime.date(2025, 3, 4)] * 2 + [None] * len(invalid_dates)


def test_parse_event_time_supports_custom_format(evaluate):
    raw_timestamps = (
        "09/03/2025 02:30:00",
        "2025-03-09 02:30:00",
        "31/02/2025 08:00:00",
    )
    parsed = evaluate(
        *(
            clock.parse_event_time(F.lit(t), "dd/MM/yyyy HH:mm:ss")
            for t in raw_timestamps
        )
    )
    assert parsed == [datetime.datetime(2025, 3, 9, 2, 30), None, None]


def test_velocity_with_zero_duration_is_infinite_or_null(evaluate):
    cases = {
        (10, 3): 3.333,
        (5, 0): math.inf,
        (-5, 0): -math.inf,
        (0, 0): None,
        (None, 0): None,
    }
    actual = evaluate(
        *(kinematics.axis_velocity(double_lit(d), double_lit(dt)) for d, dt in cases)
    )
    assert actual == list(cases.values())


def test_signed_speed_uses_sign_of_x_and_falls_back_to_y(evaluate):
    cases = {(-3, 4): -5.0, (3, -4): 5.0, (0, -2): -2.0, (0, 0): 0.0, (0, None): None}
    actual = evaluate(
        *(kinematics.signed_speed(double_lit(x), double_lit(y)) for x, y in cases)
    )
    assert actual == list(cases.values())


def test_program_label_strips_literal_suffixes(evaluate):
    cases = {
        "A (ala 2.5).tap": "A",
        "A (ala 225)xtap.TAP": "A (ala 225)xtap.TAP",
        "No File Loaded.": "-",
    }
    actual = evaluate(*(labels.program_label(F.lit(name), "-") for name in cases))
    assert actual == list(cases.values())


def test_file_name_and_number_formatting(evaluate):
    report_date = F.lit(datetime.date(2025, 1, 2))
    assert evaluate(
        labels.report_name(F.lit("Date_update_date.pdf"), report_date),
        labels.chart_name(F.lit("MAQUINA  1"), report_date),
        *(labels.number_label(double_lit(value)) for value in (0, 2.4, 1302.38)),
    ) == [
        "Date_up02-01-2025_02-01-2025.pdf",
        "grafico_MAQUINA__1_02-01-2025.png",
        *("0.0", "2.4", "1302.38"),
    ]


def test_rules_reject_invalid_thresholds():
    with pytest.raises(ValueError, match="min_run_s"):
        Rules(min_run_s=0)
