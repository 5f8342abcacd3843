"""Line simplification after Douglas and Peucker (1973), for paths of any length.

A stretch of a path is split at its farthest point for as long as that is out of tolerance. Stretches
that fit a task are finished there, a whole batch at once. Longer ones are split by aggregations
first. Both do the same arithmetic, so the retained points do not depend on the size of a task.

On a zigzag every such split would peel off just one point. So where a stretch is still long after
many splits, every eighth one is made in the middle instead.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.execution import register_module_by_value
from kerf.distributed.scratch import materialize_with_metrics
from kerf.distributed.skew import (
    LookupTable,
    max_group_rows,
    spread,
    estimate_num_tasks,
)

register_module_by_value(__name__)

POINT = ("step_no", "ts", "x", "y")
LONG_STEPS, MANY_SPLITS, HALVE_EVERY = 1024, 16, 8


def simplify_local(
    points: DataFrame, keys: Sequence[str], tolerance: float, depth: int = 0
) -> DataFrame:
    """The retained points of paths, named by `keys`, that each fit a task."""

    @F.arrow_udf("array<int>")
    def choose(step_no: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(x.value_lengths().to_numpy())])
        values = (column.flatten().to_numpy() for column in (step_no, x, y))
        kept = np.flatnonzero(_douglas_peucker_mask(*values, bounds, tolerance, depth))
        offsets = np.searchsorted(kept, bounds)
        within_path = kept - np.repeat(bounds[:-1], np.diff(offsets))
        return pa.ListArray.from_arrays(
            offsets.astype("int32"), within_path.astype("int32")
        )

    paths = points.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*POINT))).alias("path")
    )
    chosen = paths.withColumn("chosen", choose("path.step_no", "path.x", "path.y"))
    return chosen.select(
        *keys, F.inline(F.transform("chosen", lambda index: F.col("path")[index]))
    )


def simplify_distributed(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """The same for paths that may be longer than a task can hold."""
    stretch = [*keys, "from_step"]
    fits = F.col("points") <= max_group_rows(points.sparkSession)
    step_no = F.col("step_no")
    first = F.col("first")
    last = F.col("last")
    points = points.withColumn("from_step", F.lit(0).cast("long"))
    retained = []
    for depth in count():
        points, found = materialize_with_metrics(
            points.select(*stretch, *POINT), {"count": F.count(F.lit(1))}
        )
        ends = LookupTable.of(
            points.groupBy(stretch).agg(
                F.count("*").alias("points"),
                F.min(F.struct(*POINT)).alias("first"),
                F.max(F.struct(*POINT)).alias("last"),
            )
        )
        if not ends:
            retained.append(points)
            return reduce(
                DataFrame.union, (part.select(*keys, *POINT) for part in retained)
            ).distinct()
        placed = ends.join_to(points, *stretch)
        short = spread(
            placed.filter(fits),
            stretch,
            estimate_num_tasks(points.sparkSession, found["count"]),
        )
        retained.append(simplify_local(short, stretch, tolerance, depth))
        retained.append(ends.rows.select(*keys, F.inline(F.array(first, last))))

        gap = _squared_segment_distance(
            F.col("x"),
            F.col("y"),
            first.x,
            first.y,
            last.x,
            last.y,
            _clamped_ratio_column,
        )
        gap = F.nanvl(gap, F.lit(np.inf))
        halved = F.lit(_should_bisect(depth)) & (
            last.step_no - first.step_no > LONG_STEPS
        )
        merit = F.when(
            halved, -F.abs(2 * step_no - first.step_no - last.step_no)
        ).otherwise(gap)
        inner = placed.filter(
            ~fits & (step_no > first.step_no) & (step_no < last.step_no)
        )
        best = inner.groupBy(stretch).agg(
            F.max(gap).alias("gap"),
            F.max_by(step_no, F.struct(merit, -step_no)).alias("split"),
        )
        split = F.col("split")
        sides = F.array(
            F.when(step_no <= split, F.col("from_step")),
            F.when(step_no >= split, split),
        )
        points = LookupTable.of(best.filter(F.col("gap") > tolerance**2)).join_to(
            points, *stretch
        )
        points = points.withColumn("from_step", F.explode(F.array_compact(sides)))


def _douglas_peucker_mask(
    step_no: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    bounds: np.ndarray,
    tolerance: float,
    depth: int,
) -> np.ndarray:
    """Which points to keep of the stretches between `bounds`, which have been split `depth` times."""
    keep = np.zeros(len(x), dtype=bool)
    first = bounds[:-1]
    last = bounds[1:] - 1
    keep[first] = keep[last] = True
    while (has_inner := last - first > 1).any():
        first, last = first[has_inner], last[has_inner]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.arange(sizes.sum()) + (first + 1 - starts)[stretch]
        a = first[stretch]
        b = last[stretch]

        with np.errstate(all="ignore"):
            merit = gap = _squared_segment_distance(
                x[inner], y[inner], x[a], y[a], x[b], y[b], _clamped_ratio_array
            )
        gap[np.isnan(gap)] = np.inf
        if _should_bisect(depth):
            off_centre = np.abs(2 * step_no[inner] - step_no[a] - step_no[b])
            merit = np.where(step_no[b] - step_no[a] > LONG_STEPS, -off_centre, gap)
        beaten = merit < np.maximum.reduceat(merit, starts)[stretch]
        best = np.minimum.reduceat(np.where(beaten, len(x), inner), starts)

        split = np.maximum.reduceat(gap, starts) > tolerance**2
        keep[best[split]] = True
        first = np.append(first[split], best[split])
        last = np.append(best[split], last[split])
        depth += 1
    return keep


def _should_bisect(depth: int) -> bool:
    return depth >= MANY_SPLITS and depth % HALVE_EVERY == 0


def _squared_segment_distance(x, y, start_x, start_y, end_x, end_y, share):
    """The squared distance of points from a line segment, for columns and for arrays alike."""
    chord_x = end_x - start_x
    chord_y = end_y - start_y
    x = x - start_x
    y = y - start_y
    along = share(x * chord_x + y * chord_y, chord_x * chord_x + chord_y * chord_y)
    x, y = x - along * chord_x, y - along * chord_y
    return x * x + y * y


def _clamped_ratio_column(part: Column, whole: Column) -> Column:
    return F.least(
        F.greatest(F.nanvl(F.try_divide(part, whole), F.lit(0.0)), F.lit(0.0)),
        F.lit(1.0),
    )


def _clamped_ratio_array(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.minimum(np.fmax(np.where(whole == 0, 0, part / whole), 0), 1)
