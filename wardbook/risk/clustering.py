"""Cluster the patient dimension by utilization, to complement the fixed volume segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import with_group_totals
from wardbook.storage.scratch import stash

MEASURES = (
    "avg_length_of_stay_days",
    "avg_num_medications",
    "avg_num_lab_procedures",
    "max_inpatient_prior_year",
)


def cluster_by_utilization(
    patients: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return the k-means ``cluster_no`` and centroid ``distance`` for each patient with no missing ``MEASURES``.

    Measures are standardized, and constant ones have no effect. Patients with identical measures are aggregated
    into one weighted point, which keeps iterations fast and assigns them to the same cluster.
    """
    patient_measures = stash(
        patients.select(
            "patient_id", *(F.col(name).cast("double") for name in MEASURES)
        ).dropna()
    )
    points = _standardize(patient_measures)
    distinct_points = stash(
        points.groupBy(*MEASURES).agg(F.count("*").alias("patients"))
    )
    num_clusters = len(distinct_points.take(num_clusters))
    if num_clusters < 2:
        return patient_measures.select(
            "patient_id", F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )

    features = array_to_vector(F.array(*MEASURES))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="patients",
        predictionCol="cluster_no",
        maxIter=50,
        tol=0.01,
        seed=seed,
    )
    model = kmeans.fit(distinct_points.withColumn("features", features))

    assignments = model.transform(points.withColumn("features", features)).drop(
        "features"
    )
    with_centroids = with_group_totals(
        assignments,
        ["cluster_no"],
        **{f"centre_{name}": F.avg(name) for name in MEASURES},
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"centre_{name}")) ** 2 for name in MEASURES)
    )
    return with_centroids.select("patient_id", "cluster_no", distance.alias("distance"))


def _standardize(df: DataFrame) -> DataFrame:
    def compute_stats(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("spread")).alias(name)

    stats = df.agg(*map(compute_stats, MEASURES)).first().asDict()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in stats.items()
        }
    )
