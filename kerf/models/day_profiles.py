"""Cluster machine-days and detect days that deviate from their machine's baseline."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.functions.numeric import safe_divide
from kerf.schema import MACHINE, MACHINE_DAY

FEATURES = ("utilization", "log_operation", "log_cycles")

# The 99th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 11.345
# Variances and scores below these are floating-point noise.
MIN_VARIANCE = 1e-12
MIN_SCORE = 1e-9


def build_day_features(totals: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each machine-day with any operating time."""
    return totals.filter(F.col("operation_min") > 0).select(
        *MACHINE_DAY,
        safe_divide("motion_min", "operation_min").alias("utilization"),
        F.log1p("operation_min").alias("log_operation"),
        F.log("cycles").alias("log_cycles"),
    )


def cluster_days(totals: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Assign each machine-day a `cluster_id` using k-means on its standardized features."""
    days = materialize(build_day_features(totals))
    if days.isEmpty():
        return days.withColumn("cluster_id", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=0.005,
            predictionCol="cluster_id",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(days)
        .transform(days)
        .select(*days.columns, "cluster_id")
    )


def score_day_anomalies(totals: DataFrame, min_days: int = 5) -> DataFrame:
    """Score each machine-day by its squared Mahalanobis distance from its machine's feature means.

    The covariance is pooled over the fleet. The matrix is only 3 x 3, so one aggregation computes it.
    """
    machine_window = Window.partitionBy(*MACHINE)
    deviations = {
        name: F.col(name) - F.avg(name).over(machine_window) for name in FEATURES
    }
    residuals = materialize(
        build_day_features(totals)
        .withColumns({"days": F.count("*").over(machine_window), **deviations})
        .filter(F.col("days") >= min_days)
    )
    covariances = [
        F.coalesce(F.avg(F.col(a) * F.col(b)), F.lit(0.0))
        for a in FEATURES
        for b in FEATURES
    ]
    variances, eigenvectors = np.linalg.eigh(
        np.reshape(residuals.agg(*covariances).first(), (3, 3))
    )

    score = F.lit(0.0)
    for variance, eigenvector in zip(
        variances.tolist(), eigenvectors.T.tolist(), strict=True
    ):
        if variance >= MIN_VARIANCE:
            projection = sum(
                weight * F.col(name)
                for weight, name in zip(eigenvector, FEATURES, strict=True)
            )
            score += projection * projection / variance
    return residuals.select(
        *MACHINE_DAY,
        F.when(score < MIN_SCORE, 0.0).otherwise(score).alias("score"),
        (score > ANOMALY_THRESHOLD).alias("unusual"),
    )
