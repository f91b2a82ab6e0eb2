"""Find usage patterns by k-means clustering of the fleet's daily load profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from wattloom.functions.aggregates import array_sum
from wattloom.functions.clock import utc_day
from wattloom.operators.readings import hourly_loads
from wattloom.schemas import METER
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink
from wattloom.sources.tables import read_table
from wattloom.workspace import cut_lineage, resolve_output_folder

DEFAULT_NUM_CLUSTERS = 4
_HOURS_PER_DAY = 24
_NEGLIGIBLE_GAIN = 1e-9
_MAX_REASSIGNED_FRACTION = 0.01


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build an hourly profile per meter and complete UTC day, normalized to ignore home size."""
    sorted_hours = sort_array(collect_list(struct("hour_start", "mean_va")))
    profile = transform("hours.mean_va", lambda va: va / col("total"))
    return (
        hourly_loads(readings.where(col("apparent_power") > 0))
        .groupBy(METER, utc_day("hour_start").alias("day"))
        .agg(sorted_hours.alias("hours"))
        .where(size("hours") == _HOURS_PER_DAY)
        .withColumn("total", array_sum("hours.mean_va"))
        .select(METER, "day", profile.alias("shape"))
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Add `cluster`. A fixed seed, partitioning and sort order make the result reproducible."""
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    profiles = cut_lineage(
        profiles.repartition(num_partitions, METER, "day").sortWithinPartitions(
            METER, "day"
        )
    )
    num_clusters = min(
        num_clusters, profiles.select(xxhash64("shape")).distinct().count()
    )
    if num_clusters <= 1:
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("shape")))
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=300,
        tol=1e-5,
        predictionCol="cluster",
    )
    return refine_clusters(
        kmeans.setSeed(0).fit(vectors).transform(vectors).drop("features"), num_clusters
    )


def refine_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Iterate k-means from any assignment until no cluster is empty and few rows would change.

    An empty cluster is reseeded with the profile farthest from its nearest centroid. Each iteration
    lowers the total distance, so this terminates given at least `num_clusters` distinct profiles.
    """
    while True:
        centroids = {
            row.cluster: row.centre for row in compute_centroids(assignments).collect()
        }
        if len(centroids) < num_clusters:
            farthest = F.max(
                struct(array_min(_centroid_distances(centroids)), "shape")
            )["shape"]
            centroids[min(set(range(num_clusters)) - set(centroids))] = assignments.agg(
                farthest
            ).first()[0]
        else:
            distances = col("distances")
            should_reassign = (
                distances[col("cluster")] - array_min(distances) > _NEGLIGIBLE_GAIN
            )
            with_distances = assignments.withColumn(
                "distances", _centroid_distances(centroids)["distance"]
            )
            if (
                with_distances.agg(avg(should_reassign.cast("int"))).first()[0]
                <= _MAX_REASSIGNED_FRACTION
            ):
                return assignments
        nearest = array_min(_centroid_distances(centroids))["cluster"]
        assignments = cut_lineage(assignments.withColumn("cluster", nearest))


def compute_centroids(assignments: DataFrame) -> DataFrame:
    hourly_means = [avg(col("shape")[hour]) for hour in range(_HOURS_PER_DAY)]
    return assignments.groupBy("cluster").agg(
        array(*hourly_means).alias("centre"), count("*").alias("days")
    )


def load_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster daily profiles, write the centroids and return each day's cluster and distance."""
    sink = FolderSink(
        f"{resolve_output_folder(spark, 'load_profile_clusters', output_dir)}/centres"
    )
    profiles = build_daily_profiles(read_table(spark, data_dir, "meter_readings"))
    assignments = assign_clusters(profiles, num_clusters)
    load_name = resolve_load_name()
    sink.append(compute_centroids(assignments), load_name)
    return assignments.join(
        broadcast(sink.read_load(spark, load_name)), "cluster"
    ).select(METER, "day", "cluster", _distance_to(col("centre")).alias("distance"))


def _distance_to(centroid: Column) -> Column:
    return array_sum(
        zip_with("shape", centroid, lambda share, mean: (share - mean) ** 2)
    )


def _centroid_distances(centroids: dict[int, list[float]]) -> Column:
    """Return an array of (`distance`, `cluster`) structs, one per centroid, in cluster ID order."""
    return array(
        *[
            struct(
                _distance_to(lit(centroid)).alias("distance"),
                lit(cluster_id).alias("cluster"),
            )
            for cluster_id, centroid in sorted(centroids.items())
        ]
    )
