"""Grouping meters by when they use energy, whatever their size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTERS = 6
#: K-means only finds a local optimum, so it starts this often and the cheapest result counts.
RESTARTS = 10


def _mean_profile(column: str, slots: int) -> Column:
    return F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(slots)])


def load_shapes(profiles: DataFrame, slots: int = 48) -> DataFrame:
    """Per meter, its mean daily profile as shares of the day's sum; meters with no positive sum are left out."""
    means = profiles.groupBy("unique_id").agg(_mean_profile("v", slots).alias("mean"))
    totals = means.withColumn("total", F.aggregate("mean", F.lit(0.0), lambda a, x: a + x))
    shape = F.transform("mean", lambda x: x / F.col("total"))
    return totals.where("total > 0").select("unique_id", shape.alias("shape"))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def _learned_centres(shapes: DataFrame, k: int, restarts: int) -> list[list[float]]:
    """Centres of at most ``k`` clusters; with no more than ``k`` different shapes, these themselves."""
    different = shapes.select("shape").distinct().limit(k + 1).collect()
    if len(different) <= k:
        return sorted(row["shape"] for row in different)
    vectors = shapes.select(array_to_vector("shape").alias("features")).persist()
    models = [KMeans(k=k, seed=seed, initSteps=5, maxIter=300, tol=1e-9).fit(vectors) for seed in range(restarts)]
    vectors.unpersist()
    best = min(models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
    return sorted(centre.tolist() for centre in best.clusterCenters())


def cluster_shapes(shapes: DataFrame, k: int = CLUSTERS, restarts: int = RESTARTS) -> DataFrame:
    """``shapes`` with the number of each meter's cluster, from 1.

    ``shapes`` is read several times and should be a stored table.
    """
    centres = _learned_centres(shapes, k, restarts)
    distances = [F.struct(_distance(F.col("shape"), F.lit(c)), F.lit(i)) for i, c in enumerate(centres, 1)]
    nearest = F.array_min(F.array(*distances).cast("array<struct<distance:double,cluster:int>>"))
    return shapes.withColumn("cluster", nearest["cluster"])


def cluster_centres(clustered: DataFrame, slots: int = 48) -> DataFrame:
    """``cluster``, ``meters`` and ``centre``, the mean of its shapes."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("meters"), _mean_profile("shape", slots).alias("centre"))


def with_centre_distance(clustered: DataFrame, centres: DataFrame) -> DataFrame:
    """Each meter with its cluster and the distance of its shape from the cluster's centre."""
    # one row per cluster, a number that the caller chose
    joined = clustered.join(F.broadcast(centres), "cluster")
    return joined.select("unique_id", "cluster", _distance(F.col("shape"), F.col("centre")).alias("distance"), "shape")
