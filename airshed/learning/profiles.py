"""Clustering of cities by their seasonal PM2.5 profile."""

from __future__ import annotations

import json
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    explode,
    from_json,
    lit,
    log,
    months_between,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airshed.functions import exact
from airshed.operators.readings import (
    filter_plausible_pm25,
    reading_month,
    sum_readings,
)
from airshed.sources.scratch import materialize
from airshed.sources.tables import Table

# k-means can converge to a local minimum, so run it from several seeds and keep the lowest cost.
SEEDS = (1, 2, 3, 4)

_CITY_KEY = ["state", "city"]

# Decimal sums don't depend on row order.
_DECIMAL_TYPE = "decimal(26,14)"

Centroids = list[list[float]]


def seasonal_profiles(
    measurements: DataFrame, locations: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Return each city's monthly means divided by their average, for cities with every month."""
    in_period = reading_month().between(
        first_month, add_months(lit(first_month), months - 1)
    )
    readings = filter_plausible_pm25(measurements).filter(in_period)
    station_sums = sum_readings(readings, ["location_id", reading_month()])
    month_index = months_between("month_start", lit(first_month))
    mean = exact.mean().cast("double")
    means = [F.max(when(col("month") == month, col("mean"))) for month in range(months)]
    average = aggregate("means", lit(0.0), lambda acc, x: acc + x) / months
    return (
        station_sums.join(
            locations.select("location_id", *_CITY_KEY).dropna(), "location_id"
        )
        .groupBy(*_CITY_KEY, "month_start")
        .agg(*exact.merge_sums())
        .withColumns({"month": month_index, "mean": mean})
        .groupBy(*_CITY_KEY)
        .agg(array(*means).alias("means"))
        .withColumn("average", average)
        .filter(col("average") > 0)
        .select(
            *_CITY_KEY,
            transform("means", lambda m: m / col("average")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, months: int, means_table: Table, num_clusters: int = 4
) -> DataFrame:
    """Add each city's ``cluster`` and its ``distance`` from that cluster's mean profile.

    Runs k-means to convergence and writes the cluster means to ``means_table``. Assignments do not
    depend on how the profiles are partitioned or ordered.
    """
    profiles = materialize(profiles)
    centroids = _fit_centroids(profiles, num_clusters) or [[0.0] * months]
    assigned = profiles.withColumn(
        "cluster", _nearest_centroid(lit(centroids))["cluster"]
    )
    mean_profile = array(*[avg(col("profile")[month]) for month in range(months)])
    means = means_table.overwrite(
        assigned.groupBy("cluster").agg(
            mean_profile.alias("mean_profile"), count("*").alias("city_count")
        )
    )
    distance = sqrt(_squared_distance(col("mean_profile"))).alias("distance")
    # There is one mean per cluster, so the broadcast is tiny.
    with_mean = assigned.join(broadcast(means), "cluster")
    return with_mean.select(*_CITY_KEY, "profile", "cluster", distance)


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Run Lloyd's algorithm for all seeds at once until no cost decreases; return the best fit."""
    fits = _init_centroids(profiles, num_clusters)
    if not fits:
        return []
    costs, active_seeds = {}, set(fits)
    while active_seeds:
        dimensions = range(len(fits[SEEDS[0]][0]))
        cluster_stats = (
            _assign_clusters(profiles, {seed: fits[seed] for seed in active_seeds})
            .groupBy("seed", "cluster")
            .agg(
                array(
                    *[avg(col("profile")[n].cast(_DECIMAL_TYPE)) for n in dimensions]
                ),
                F.sum(col("gap").cast(_DECIMAL_TYPE)),
            )
            .collect()
        )
        for seed, seed_stats in groupby(sorted(cluster_stats), itemgetter(0)):
            _, _, means, cluster_costs = zip(*seed_stats, strict=True)
            fits[seed] = [[float(value) for value in mean] for mean in means]
            if seed in costs and sum(cluster_costs) >= costs[seed]:
                active_seeds.remove(seed)
            costs[seed] = sum(cluster_costs)
    return _fill_empty_clusters(profiles, fits[min(SEEDS, key=costs.get)], num_clusters)


def _init_centroids(profiles: DataFrame, num_clusters: int) -> dict[int, Centroids]:
    """Initialise the centroids for each seed with k-means++.

    Sampling is weighted by squared distance and made deterministic by hashing the city key.
    """
    fits: dict[int, Centroids] = {}
    uniform = (
        shiftrightunsigned(xxhash64(*_CITY_KEY, "seed", "turn"), 12) + 0.5
    ) / 2.0**52
    weighted = profiles.withColumns(
        {"seed": explode(lit(list(SEEDS))), "gap": lit(1.0)}
    )
    for iteration in range(num_clusters):
        candidates = weighted.filter(col("gap") > 0).withColumn("turn", lit(iteration))
        sampled_profile = F.min(struct(-log(uniform) / col("gap"), "profile"))[
            "profile"
        ]
        for seed, profile in candidates.groupBy("seed").agg(sampled_profile).collect():
            fits.setdefault(seed, []).append(profile)
        if not fits:
            break
        weighted = _assign_clusters(profiles, fits)
    return fits


def _assign_clusters(profiles: DataFrame, fits: dict[int, Centroids]) -> DataFrame:
    """Return each profile once per ``seed``, with its ``cluster`` and squared distance ``gap``."""
    centroid_map = from_json(lit(json.dumps(fits)), "map<string, array<array<double>>>")
    exploded = profiles.select("*", explode(centroid_map).alias("seed", "centres"))
    nearest = _nearest_centroid(col("centres")).alias("nearest")
    return exploded.select(*profiles.columns, col("seed").cast("int"), nearest).select(
        "*", "nearest.*"
    )


def _fill_empty_clusters(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reinitialise each empty cluster with the profile farthest from its nearest centroid."""
    while True:
        farthest_members = (
            profiles.withColumn("nearest", _nearest_centroid(lit(centroids)))
            .groupBy("nearest.cluster")
            .agg(F.max(struct("nearest.gap", "profile")).alias("worst"))
            .collect()
        )
        centroids = [centroids[cluster] for cluster, _ in sorted(farthest_members)]
        squared_distance, profile = max(member for _, member in farthest_members)
        if len(centroids) == num_clusters or squared_distance == 0:
            return centroids
        centroids.append(profile)


def _nearest_centroid(centroids: Column) -> Column:
    def score_centroid(centroid: Column, index: Column) -> Column:
        return struct(_squared_distance(centroid).alias("gap"), index.alias("cluster"))

    return array_min(transform(centroids, score_centroid))


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
