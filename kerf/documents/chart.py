"""Machine-day charts: positions as dots, reversals as dashed lines and velocity as a step curve.

Mark coordinates are rounded to whole points and deduplicated. Every event is therefore shown,
while the size of a chart is bounded by its area rather than by the number of events.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf import wording
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join, spread
from kerf.documents import drawing as draw
from kerf.functions.clock import second_of_day
from kerf.functions.numeric import clamp
from kerf.operators.report import Report
from kerf.schema import MACHINE_DAY

LEFT, BOTTOM, WIDTH, HEIGHT = 70, 470, 456, 192
GRID_LINES = 6

# Axis limits, symmetric around zero. Out-of-range values are clamped to the frame.
POSITION_LIMIT_MM = 4500
VELOCITY_LIMIT = 30

# Grid spacing on the time axis is a multiple of this many seconds.
TIME_STEP_S = 60


def draw_chart_marks(report: Report, num_tasks: int | None = None) -> DataFrame:
    """Return the `drawing` commands for each machine-day's chart, with `layer` as their z-order.

    Marks are repartitioned across `num_tasks` by machine-day and x coordinate, which also prevents
    skew from a busy day.
    """
    start_second = second_of_day("start_ts")
    series_dfs = [
        report.positions.withColumn("second", second_of_day("ts"))
        .unpivot([*MACHINE_DAY, "second"], ["x", "y"], "series", "value")
        .filter(F.isnotnull("value")),
        report.turning_points.select(
            *MACHINE_DAY, start_second.alias("second"), F.lit("turn").alias("series")
        ),
        report.velocity.filter(F.isnotnull("vel")).select(
            *MACHINE_DAY,
            start_second.alias("second"),
            second_of_day("valid_to").alias("until"),
            F.lit("velocity").alias("series"),
            F.col("vel").alias("value"),
        ),
    ]
    points_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), series_dfs
    )
    axes_df = materialize(_time_axes(report.totals))
    series = F.col("series")
    axis_limit = F.when(series == "velocity", VELOCITY_LIMIT).otherwise(
        POSITION_LIMIT_MM
    )
    end_second = F.when(series == "velocity", F.coalesce("until", "last_second"))
    marks_df = lookup_join(points_df, axes_df, MACHINE_DAY, "inner").select(
        *MACHINE_DAY,
        "series",
        _time_to_x(F.col("second")).alias("left"),
        _time_to_x(end_second).alias("right"),
        F.rint(
            BOTTOM + HEIGHT * (clamp(F.col("value") / axis_limit, -1, 1) + 1) / 2
        ).alias("height"),
    )
    layer = F.when(series == "turn", 1).when(series == "velocity", 2).otherwise(3)
    deduplicated_df = spread(marks_df, [*MACHINE_DAY, "left"], num_tasks).distinct()
    drawings_df = deduplicated_df.select(
        *MACHINE_DAY, layer.alias("layer"), _draw_mark().alias("drawing")
    )
    frames_df = axes_df.select(
        *MACHINE_DAY, F.lit(0).alias("layer"), _draw_frame().alias("drawing")
    )
    return frames_df.unionByName(drawings_df)


def _time_axes(totals_df: DataFrame) -> DataFrame:
    """Compute each chart's time axis: its start as a second of the day, and its span in seconds."""
    start = F.floor(second_of_day("first_ts") / TIME_STEP_S) * TIME_STEP_S
    last_second = second_of_day("last_ts")
    min_span = TIME_STEP_S * GRID_LINES
    span = (F.floor((last_second - start) / min_span) + 1) * min_span
    active_df = totals_df.filter("has_activity")
    return active_df.select(
        *MACHINE_DAY,
        start.alias("axis_start"),
        span.alias("axis_span"),
        last_second.alias("last_second"),
    ).distinct()


def _time_to_x(second: Column) -> Column:
    return F.rint(LEFT + WIDTH * (second - F.col("axis_start")) / F.col("axis_span"))


def _draw_mark() -> Column:
    series, left, right, height = map(F.col, ("series", "left", "right", "height"))
    zero_y = BOTTOM + HEIGHT / 2
    velocity_points = ((left, zero_y), (left, height), (right, height), (right, zero_y))
    marker_points = ((left, BOTTOM), (left, BOTTOM + HEIGHT))
    return (
        F.when(series == "x", draw.box(left, height, 1.2, -1.2, draw.BLUE))
        .when(series == "y", draw.box(left, height, 1.2, -1.2, draw.ORANGE))
        .when(
            series == "turn", draw.line(*marker_points, colour=draw.GREEN, dashed=True)
        )
        .otherwise(draw.line(*velocity_points, colour=draw.RED))
    )


def _draw_frame() -> Column:
    """Draw the grid, the three axes and the legend."""
    top, right = BOTTOM + HEIGHT, LEFT + WIDTH

    def draw_grid_lines(tick: Column) -> Column:
        x = LEFT + WIDTH * tick / GRID_LINES
        y = BOTTOM + HEIGHT * tick / GRID_LINES
        minute = (F.col("axis_start") + F.col("axis_span") * tick / GRID_LINES) / 60
        time_label = F.format_string(
            "%02d:%02d", F.floor(minute / 60), F.pmod(F.floor(minute), 60)
        )
        position, velocity = (
            F.round(axis_limit * (2 * tick / GRID_LINES - 1)).cast("int")
            for axis_limit in (POSITION_LIMIT_MM, VELOCITY_LIMIT)
        )
        return draw.concat_commands(
            draw.line((x, BOTTOM), (x, top)),
            draw.line((LEFT, y), (right, y)),
            draw.text(time_label, x - 9, BOTTOM - 12, 7),
            draw.text(position, LEFT - 24, y - 2, 7),
            draw.text(velocity, right + 5, y - 2, 7),
        )

    legend = [
        draw.text(name, LEFT + 160 + 50 * index, top + 8, colour=colour, bold=True)
        for index, (name, colour) in enumerate(
            (("X_POS", draw.BLUE), ("Y_POS", draw.ORANGE), ("VEL", draw.RED))
        )
    ]
    return draw.concat_commands(
        F.transform(F.sequence(F.lit(0), F.lit(GRID_LINES)), draw_grid_lines),
        draw.text(wording.POSITION_AXIS, LEFT - 30, top + 8),
        draw.text(wording.VELOCITY_AXIS, right - 36, top + 8),
        draw.text(wording.TIME_AXIS, LEFT + WIDTH / 2 - 9, BOTTOM - 24),
        *legend,
    )
