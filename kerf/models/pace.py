"""Estimate how fast each machine cuts, controlling for its program mix.

The logarithm of a machine's median time for a program is modelled as the fleet's mean plus a
machine effect plus a program effect, by least squares with a unit ridge penalty on all effects.
Program effects have a closed form given the machine effects. Eliminating them leaves a symmetric
positive definite system with one equation per machine, which is solved by conjugate gradients.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.skew import fits_broadcast, lookup_join
from kerf.schema import MACHINE

logger = logging.getLogger(__name__)


def machine_pace_factors(
    cycles: DataFrame,
    min_cycles: int = 3,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit each machine's `pace_factor`; above 1 means slower than the fleet on the same programs.

    Only machine-program pairs with at least `min_cycles` production cycles are used. Every effect is
    accurate to `tolerance`; failure to converge within `max_iterations` raises `ArithmeticError`.
    """
    pairs = materialize(
        cycles.groupBy(*MACHINE, "program")
        .agg(
            F.count("*").alias("cycles"), F.log(F.median("motion_min")).alias("log_min")
        )
        .filter(F.col("cycles") >= min_cycles)
    )
    program_stats = pairs.groupBy("program").agg(
        F.sum("log_min").alias("total"), F.count("*").alias("n")
    )
    fleet_mean, broadcast = program_stats.agg(
        F.sum("total") / F.sum("n"),
        fits_broadcast(cycles.sparkSession, program_stats.columns),
    ).first()

    centred = pairs.withColumn("value", F.col("log_min") - F.lit(fleet_mean))
    system = (
        _subtract_program_effects(centred, broadcast)
        .groupBy(*MACHINE)
        .agg(
            F.collect_list("program").alias("programs"),
            F.sum("value").alias("residual"),
        )
    )
    solution = _solve_conjugate_gradient(
        materialize(system), broadcast, tolerance, max_iterations
    )
    return solution.select(
        *MACHINE,
        F.size("programs").cast("long").alias("programs"),
        F.exp("effect").alias("pace_factor"),
    )


def _subtract_program_effects(pairs: DataFrame, broadcast: bool) -> DataFrame:
    """Subtract the program's ridge-penalized mean from each machine-program pair's `value`."""
    effects = pairs.groupBy("program").agg(
        (F.sum("value") / (F.count("*") + 1)).alias("shared")
    )
    joined = lookup_join(pairs, effects, ["program"], "inner", broadcast)
    return joined.withColumn("value", F.col("value") - F.col("shared"))


def _solve_conjugate_gradient(
    system: DataFrame, broadcast: bool, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve the system by preconditioned conjugate gradients (Chronopoulos and Gear, 1989).

    This variant needs a single pass per iteration. All vectors are columns of a DataFrame with one row
    per machine, and only three scalars per iteration are collected to the driver. The matrix is
    diagonally dominant by a margin of at least 1, so the largest residual bounds the largest error.
    """
    residual = F.col("residual")
    effect = F.col("effect")
    preconditioned = residual / (F.size("programs") + 1)
    vectors = ["residual", "effect", "direction", "direction_image"]
    df = system.withColumns(dict.fromkeys(vectors[1:], F.lit(0.0)))
    alpha = prev_rho = None
    for iteration in range(max_iterations):
        df = materialize(
            _with_matrix_product(
                df.withColumn("trial", preconditioned), [*vectors, "trial"], broadcast
            )
        )
        rho, curvature, max_residual = df.agg(
            _dot("residual", "trial"),
            _dot("trial_image", "trial"),
            F.max(F.abs(residual)),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            logger.info("Pace factors converged after %d iterations", iteration)
            return df
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if alpha else 0.0))
        prev_rho = rho
        direction = F.col("trial") + beta * F.col("direction")
        direction_image = F.col("trial_image") + beta * F.col("direction_image")
        updates = [
            residual - alpha * direction_image,
            effect + alpha * direction,
            direction,
            direction_image,
        ]
        df = df.withColumns(dict(zip(vectors, updates, strict=True)))
    raise ArithmeticError(
        f"Pace factors did not converge in {max_iterations} iterations"
    )


def _with_matrix_product(
    df: DataFrame, vectors: list[str], broadcast: bool
) -> DataFrame:
    """Add `trial_image`, the product of the system matrix and the `trial` vector."""
    pairs = df.select(
        *MACHINE,
        *vectors,
        F.col("trial").alias("value"),
        F.explode("programs").alias("program"),
    )
    return (
        _subtract_program_effects(pairs, broadcast)
        .groupBy(*MACHINE, *vectors)
        .agg(
            F.collect_list("program").alias("programs"),
            (F.col("trial") + F.sum("value")).alias("trial_image"),
        )
    )


def _dot(left: str, right: str) -> Column:
    return F.sum(F.col(left) * F.col(right))
