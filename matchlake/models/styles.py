"""Player style clustering and similarity, based on six standardised event-type and location features."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from matchlake.functions import pitch
from matchlake.functions.football import CARRY, PASS, PRESSURE, SHOT, is_type
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import exact_ratio
from matchlake.operators.neighbours import nearest_neighbours
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.sources.store import Store

MIN_EVENTS = 50
CONVERGENCE_THRESHOLD = 0.99

_SHARE_FEATURES = {
    "pass_share": PASS,
    "carry_share": CARRY,
    "pressure_share": PRESSURE,
    "shot_share": SHOT,
}
_MEAN_FEATURES = {"mean_x": "location_x", "mean_y": "location_y"}
FEATURES = [*_SHARE_FEATURES, *_MEAN_FEATURES]

_SEED = 7
_DISTANCE_TOLERANCE = 1e-9

Scaling = dict[str, dict[str, float]]
Centroids = list[list[float]]


def style_vectors(
    events: DataFrame, min_events: int = MIN_EVENTS
) -> tuple[DataFrame, Scaling]:
    """Return each qualifying player's ``event_count`` and standardised ``vector``, plus the scaling parameters."""
    event_count = count("*")
    players = checkpoint_to_shared_dir(
        events.filter(all_not_null("player_id") & pitch.is_on_pitch())
        .groupBy("player_id")
        .agg(
            event_count.alias("event_count"),
            *(
                (count_if(is_type(event_type)) / event_count).alias(name)
                for name, event_type in _SHARE_FEATURES.items()
            ),
            *(
                exact_ratio(F.sum(axis), event_count).cast("double").alias(name)
                for name, axis in _MEAN_FEATURES.items()
            ),
        )
        .filter(col("event_count") >= min_events)
    )

    def feature_stats(name: str) -> Column:
        stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
        return struct(avg(name).alias("mean"), stddev.alias("deviation")).alias(name)

    def standardise(name: str, mean: float, deviation: float) -> Column:
        return (col(name) - mean) / deviation if deviation else lit(0.0)

    scaling = players.agg(*map(feature_stats, FEATURES)).first().asDict(recursive=True)
    vector = array(*(standardise(name, **scaling[name]) for name in FEATURES))
    return players.select("player_id", "event_count", vector.alias("vector")), scaling


def _centroid_distances(centroids: Centroids) -> Column:
    """Return an array of Euclidean distances from ``vector`` to each centroid."""

    def distance_to(centroid: list[float]) -> Column:
        return sqrt(
            reduce(
                add,
                (
                    expr(f"pow(vector[{axis}] - {value!r}D, 2)")
                    for axis, value in enumerate(centroid)
                ),
            )
        )

    return array(*map(distance_to, centroids))


def _assign_clusters(players: DataFrame, centroids: Centroids) -> DataFrame:
    with_distances = players.withColumn(
        "distances", _centroid_distances(centroids)
    ).withColumn("distance", array_min("distances"))
    return with_distances.withColumn(
        "cluster", array_position("distances", col("distance")).cast("int") - 1
    )


def _has_converged(assignments: DataFrame, means: Centroids) -> bool:
    """Check whether the fraction of players assigned to their nearest cluster mean meets the threshold."""
    is_nearest = get("distances", col("cluster")) <= array_min("distances")
    stable_fraction = (
        assignments.withColumn("distances", _centroid_distances(means))
        .agg(avg(is_nearest.cast("int")))
        .first()[0]
    )
    return stable_fraction >= CONVERGENCE_THRESHOLD


def _refine_clusters(
    players: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[DataFrame, Centroids]:
    """Iterate k-means until it converges with no empty clusters. Return the assignments and their cluster means."""
    mean = array(*(avg(col("vector")[axis]) for axis in range(len(FEATURES)))).alias(
        "mean"
    )
    farthest = F.max(struct("distance", "vector")).alias("farthest")
    seen_centroids = []
    # Each iteration lowers the cost, so centroids can only repeat because of rounding error.
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        assignments = _assign_clusters(players, centroids)
        clusters = sorted(assignments.groupBy("cluster").agg(mean, farthest).collect())
        means = [cluster["mean"] for cluster in clusters]
        outlier = max(cluster["farthest"] for cluster in clusters)
        if len(means) < num_clusters and outlier["distance"] > _DISTANCE_TOLERANCE:
            centroids = [*means, outlier["vector"]]
        elif len(means) == len(centroids) and _has_converged(assignments, means):
            return assignments, means
        else:
            centroids = means
    raise RuntimeError("The playing styles do not settle.")


def _initial_centroids(players: DataFrame, num_clusters: int) -> Centroids:
    """Return initial centroids, or the distinct vectors themselves if there are at most ``num_clusters``."""
    distinct_rows = (
        players.select("vector").distinct().orderBy("vector").take(num_clusters + 1)
    )
    if len(distinct_rows) <= num_clusters:
        return [row["vector"] for row in distinct_rows]
    # Each initialisation step finds at least one new centroid, even if a single outlier accounts for all the cost.
    kmeans = KMeans(k=num_clusters, initSteps=num_clusters, seed=_SEED)
    model = kmeans.fit(players.select(array_to_vector("vector").alias("features")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def player_style_clusters(
    events: DataFrame, store: Store, num_clusters: int = 6
) -> DataFrame:
    """Return each qualifying player's ``cluster`` and centroid ``distance``, and store the scaling and centroids."""
    players, scaling = style_vectors(events)
    centroids = _initial_centroids(players, num_clusters)
    assignments, means = (
        _refine_clusters(players, centroids, num_clusters)
        if centroids
        else (players.withColumn("cluster", lit(0)), [])
    )
    with store.publish() as draft:
        draft.notes.update(scaling=scaling, centres=means)
    distance = get(_centroid_distances(means), col("cluster")).cast("double")
    return assignments.select(
        "player_id", "event_count", "cluster", distance.alias("distance")
    )


def similar_players(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each qualifying player's exact ``k`` nearest neighbours by style vector."""
    players, _ = style_vectors(events)
    neighbours = nearest_neighbours(
        players.select(col("player_id").alias("id"), "vector"), len(FEATURES), k
    )
    return neighbours.toDF("player_id", "place", "similar_id", "distance")
