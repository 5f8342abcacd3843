"""Traces: paths resampled at equal arc-length intervals so that they can be compared.

A trace is an array of interleaved x and y values. It is centred on the midpoint of its endpoints,
which lie on the x axis, making it invariant to the part's position and rotation on the bed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.execution import register_module_by_value
from kerf.distributed.skew import LookupTable

register_module_by_value(__name__)

TRACE_POINTS = 25


def path_to_trace(xs: Column, ys: Column) -> Column:
    """Convert a path, given as two non-empty coordinate arrays, to a trace."""

    def resample(path: np.ndarray) -> np.ndarray:
        arc_lengths = np.append(0, np.cumsum(np.abs(np.diff(path))))
        points = np.interp(
            np.linspace(0, arc_lengths[-1], TRACE_POINTS), arc_lengths, path
        )
        return (points - (path[0] + path[-1]) / 2) * np.exp(
            -1j * np.angle(path[-1] - path[0])
        )

    @F.arrow_udf("array<double>")
    def resample_batch(x: pa.Array, y: pa.Array) -> pa.Array:
        points = x.flatten().to_numpy() + 1j * y.flatten().to_numpy()
        paths = np.split(points, np.cumsum(x.value_lengths().to_numpy()))[:-1]
        return _to_arrow(np.array([resample(path) for path in paths], complex))

    return resample_batch(xs, ys)


def align_trace(trace: Column | str, reference: Column | str) -> Column:
    """Return the variant of a trace (original, mirrored, reversed or both) closest to `reference`."""

    @F.arrow_udf("array<double>")
    def align_batch(traces: pa.Array, references: pa.Array) -> pa.Array:
        source = _from_arrow(traces)
        target = _from_arrow(references)
        variants = np.stack(
            [source, source.conj(), -source[:, ::-1], -source[:, ::-1].conj()]
        )
        best_indices = (np.abs(variants - target) ** 2).sum(axis=2).argmin(axis=0)
        return _to_arrow(variants[best_indices, np.arange(len(source))])

    return align_batch(trace, reference)


def trace_distance(trace: Column | str, reference: Column | str) -> Column:
    """Return the root mean square distance between the corresponding points of two traces."""
    squared_diffs = F.zip_with(trace, reference, lambda a, b: (a - b) * (a - b))
    return F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x) / TRACE_POINTS
    )


def compute_median_traces(
    paths: DataFrame, keys: Sequence[str], reference_order: Column
) -> LookupTable:
    """Compute each group's `usual_trace`, the pointwise median of its `trace` values.

    Traces are first aligned to a reference: the trace with the smallest `reference_order`.
    """
    references = paths.groupBy(*keys).agg(
        F.min(F.struct(reference_order, "trace"))["trace"].alias("example")
    )
    aligned = (
        LookupTable.of(references)
        .join_to(paths, *keys)
        .withColumn("trace", align_trace("trace", "example"))
    )
    exploded = aligned.select(*keys, F.posexplode("trace").alias("place", "value"))
    medians = exploded.groupBy(*keys, "place").agg(
        F.percentile_approx("value", 0.5, 1000).alias("value")
    )
    ordered_medians = F.sort_array(F.collect_list(F.struct("place", "value")))
    return LookupTable.of(
        medians.groupBy(*keys).agg(ordered_medians["value"].alias("usual_trace"))
    )


def _from_arrow(traces: pa.Array) -> np.ndarray:
    """Convert Arrow traces to a NumPy array of complex points, with one row per trace."""
    return traces.flatten().to_numpy().view(complex).reshape(-1, TRACE_POINTS)


def _to_arrow(traces: np.ndarray) -> pa.Array:
    offsets = np.arange(len(traces) + 1, dtype=np.int32) * 2 * TRACE_POINTS
    return pa.ListArray.from_arrays(offsets, traces.ravel().view(np.float64))
