"""Iterative outlier removal (sigma clipping) on cycle time histograms, run within a task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from kerf.distributed.execution import register_module_by_value

register_module_by_value(__name__)

TRIMMED_STATS_SCHEMA = (
    "program string, cycles bigint, kept bigint, rounds int, "
    "standard_min double, low_min double, high_min double"
)

# Prevents floating-point error from dropping a value that lies exactly on the threshold.
TOLERANCE_MINUTES = 1e-6


def trim_histograms(
    batches: Iterator[pd.DataFrame], num_stddevs: float
) -> Iterator[pd.DataFrame]:
    """Trim (program, ascending times in thousandths, counts) histograms into `TRIMMED_STATS_SCHEMA` rows."""
    for batch in batches:
        yield pd.DataFrame(
            (program, counts.sum(), *_trim_outliers(times / 1000, counts, num_stddevs))
            for program, times, counts in batch.itertuples(index=False)
        )


def _trim_outliers(
    minutes: np.ndarray, counts: np.ndarray, num_stddevs: float
) -> tuple:
    iterations = 0
    while True:
        mean = np.average(minutes, weights=counts)
        stddev = np.sqrt(np.average((minutes - mean) ** 2, weights=counts))
        is_inlier = np.abs(minutes - mean) <= num_stddevs * stddev + TOLERANCE_MINUTES
        if is_inlier.all():
            return counts.sum(), iterations, mean, minutes[0], minutes[-1]
        minutes = minutes[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1
